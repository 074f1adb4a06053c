"""Readers for a dataset, which is a folder of named input tables.

A table is either plain Parquet at ``<name>.parquet`` or managed by this library at ``<name>``, so
a warehouse can also be read as a dataset.
"""

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.runtime import repartition_small_scan
from airledger.sources.folder import Folder
from airledger.sources.song_table import SongTable
from airledger.sources.table import Table

SCHEMAS = {
    "station_list": schemas.STATION_LIST,
    "station_formats": schemas.STATION_FORMATS,
    "landed_pages": schemas.LANDED_PAGES,
    "pages": schemas.WEB_PAGES,
    "play_log": schemas.PLAY_LOG,
    "staged_plays": schemas.STAGING,
    "artist": schemas.ARTIST,
    "song": schemas.SONG,
    "play": schemas.PLAY,
}


def table_path(spark: SparkSession, data_dir: str, name: str) -> str:
    for candidate in (f"{name}.parquet", name):
        if (location := Folder(spark, data_dir) / candidate).exists():
            return location.path
    raise FileNotFoundError(f"{data_dir} has no table {name}")


def open_table(spark: SparkSession, data_dir: str, name: str) -> Table:
    """Open an input table with its declared schema. Each ``read`` returns a snapshot of its current rows."""
    path = table_path(spark, data_dir, name)
    return (
        SongTable(spark, path) if name == "song" else Table(spark, path, SCHEMAS[name])
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return open_table(spark, data_dir, name).read()


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_table_for_parsing(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table of raw text, repartitioning small inputs so that parsing uses every core."""
    rows = read_table(spark, data_dir, name)
    return repartition_small_scan(rows, rows.columns[0])
