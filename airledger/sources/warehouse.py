"""The warehouse tables maintained by the load job, stored under one root directory."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    count_distinct,
    greatest,
    spark_partition_id,
    to_date,
)

from airledger import schemas
from airledger.operators.joins import anti_join_stored
from airledger.runtime import run_concurrently, small_tasks
from airledger.sources.song_table import SongTable
from airledger.sources.staging import FolderStaging, Staging
from airledger.sources.table import Table

_FILES_PER_DATE_OR_TASK = 4
_MIN_ROWS_PER_FILE = 20_000


def with_scan_date(plays: DataFrame) -> DataFrame:
    """Add ``scan_date``, the play table's partition column."""
    return plays.withColumn("scan_date", to_date("scantime"))


def _avoids_small_files(plays: DataFrame) -> bool:
    """Return whether writing by scan date without a shuffle would avoid creating many small files."""
    rows_by_file = plays.select(
        spark_partition_id().alias("task"), "scan_date"
    ).groupBy("task", "scan_date")
    n_tasks_and_dates = count_distinct("task") + count_distinct("scan_date")
    max_files = greatest(
        n_tasks_and_dates * _FILES_PER_DATE_OR_TASK, F.sum("count") / _MIN_ROWS_PER_FILE
    )
    return rows_by_file.count().agg(count("*") <= max_files).first()[0]


def quarantine_table(spark: SparkSession, path: str) -> Table:
    """Return the table of rejected records and their rejection reasons."""
    return Table(spark, path, schemas.QUARANTINE)


class Warehouse:
    """The ``artist``, ``song`` and ``play`` tables, plus the staging, quarantine and audit tables.

    ``play`` is partitioned by scan date. Scan time is part of a play's key, so a load only needs to
    deduplicate its records against the partitions for their scan dates.
    """

    def __init__(self, spark: SparkSession, path: str, staging: Staging | None = None):
        self.spark, self.path = spark, str(path)
        self.artist = Table(spark, f"{path}/artist", schemas.ARTIST, id_column="id")
        self.song = SongTable(spark, f"{path}/song")
        self.play = Table(
            spark,
            f"{path}/play",
            f"{schemas.PLAY}, scan_date DATE",
            id_column="id",
            partition_by="scan_date",
        )
        self.staging = staging or FolderStaging(spark, f"{path}/staged_plays")
        self.quarantine = quarantine_table(spark, f"{path}/quarantine")
        self.audit = Table(spark, f"{path}/audit", schemas.AUDIT, id_column="run")

    def set_aside(self, rejected_df: DataFrame) -> int:
        """Quarantine rejected records, skipping those already stored, and return the number added."""
        if self.quarantine.summary().n_rows:
            rejected_df = anti_join_stored(
                rejected_df, self.quarantine.read(), ["seq", "payload"]
            )
        return self.quarantine.append(rejected_df)

    def copy_in(
        self,
        *,
        artist: DataFrame | None = None,
        song: DataFrame | None = None,
        play: DataFrame | None = None,
        staged_plays: DataFrame | None = None,
    ) -> "Warehouse":
        """Import the given tables from an existing warehouse as is, preserving ids and any invalid data."""
        copies = [
            (self.artist.replace, artist),
            (self.song.replace, song),
            (self._copy_plays, play),
            (self.staging.load, staged_plays),
        ]
        with small_tasks(self.spark):
            run_concurrently(
                self.spark,
                *[partial(write, df) for write, df in copies if df is not None],
            )
        return self

    def _copy_plays(self, plays: DataFrame) -> None:
        plays_with_date = with_scan_date(plays)
        self.play.replace(
            plays_with_date, gathered=_avoids_small_files(plays_with_date)
        )
