"""The play log: an append-only table of JSON records with sequence numbers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airledger import schemas
from airledger.functions.payload import encode_payload
from airledger.operators.ordering import assign_sequence
from airledger.runtime import small_tasks, repartition_small_scan
from airledger.sources.table import MicroBatch, Table

_ORIGIN_COLUMN_TYPES = {"page_id": "bigint", "pos": "int"}


def log_table(spark: SparkSession, path: str) -> Table:
    return Table(spark, path, schemas.PLAY_LOG, id_column="seq")


def _read_records(spark: SparkSession, path: str) -> DataFrame:
    log = log_table(spark, path)
    if not log.folder.exists():
        raise FileNotFoundError(path)
    return log.read()


def scan_play_log(spark: SparkSession, path: str) -> DataFrame:
    """Read all records from a log; the ``seq`` column defines their order."""
    return repartition_small_scan(_read_records(spark, path), "seq")


def copy_play_log(spark: SparkSession, source_path: str, target_path: str) -> Table:
    """Initialize a log from another log or from a plain Parquet table of ``seq`` and ``payload``."""
    log = log_table(spark, target_path)
    with small_tasks(spark):
        log.replace(_read_records(spark, source_path))
    return log


def append_play_log(
    records: DataFrame,
    order_by: Sequence[str],
    log: Table,
    source: MicroBatch | None = None,
) -> int:
    """Atomically append text records, creating the log if needed, and return the row count.

    Records get consecutive sequence numbers after the log's maximum ``seq``, sorted by ``order_by``.
    """
    sequenced_df = assign_sequence(
        records, order_by, "seq", after=log.summary().last_id or 0
    )
    origin_defaults = {
        name: lit(None).cast(dtype)
        for name, dtype in _ORIGIN_COLUMN_TYPES.items()
        if name not in records.columns
    }
    return log.append(
        sequenced_df.withColumns({"payload": encode_payload(), **origin_defaults}),
        source,
    )
