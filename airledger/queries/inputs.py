"""Input helpers shared by the query modules."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.records import validate_staged_records
from airledger.runtime import scratch_dir
from airledger.sources.dataset import read_table_for_parsing, read_table, table_path
from airledger.sources.play_log import copy_play_log
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse


def copy_warehouse(spark: SparkSession, data_dir: str, *table_names: str) -> Warehouse:
    """Copy the given dataset tables into a scratch warehouse."""
    tables = {name: read_table(spark, data_dir, name) for name in table_names}
    return Warehouse(spark, scratch_dir(spark, "warehouse")).copy_in(**tables)


def copy_log(spark: SparkSession, data_dir: str) -> Table:
    """Copy the dataset's play log into a scratch table."""
    return copy_play_log(
        spark,
        table_path(spark, data_dir, "play_log"),
        f"{scratch_dir(spark, 'log')}/log",
    )


def read_validated_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and validate the dataset's staged rows, adding their parsed values."""
    return validate_staged_records(
        read_table_for_parsing(spark, data_dir, "staged_plays")
    )
