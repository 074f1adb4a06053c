"""The load job: merge log records into the artist, song and play tables.

Each step commits its table atomically and inserts only missing rows, so the load is idempotent:
an interrupted load can safely be rerun, and reloading existing records changes nothing.
"""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, to_date, when

from airledger import schemas
from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators import dimensions, plays
from airledger.operators.records import (
    validate_log_records,
    rejected_records,
    typed_records,
    valid_records,
)
from airledger.runtime import (
    run_concurrently,
    materialize,
    write_with_metrics,
    partition_values,
    create_small_df,
    small_tasks,
)
from airledger.sources.play_log import scan_play_log
from airledger.sources.song_table import SongTable
from airledger.sources.staging import Staging
from airledger.sources.table import MicroBatch, Table
from airledger.sources.warehouse import Warehouse, with_scan_date

logger = logging.getLogger(__name__)


class InvalidRecords(ValueError):
    """Raised in strict mode when records fail validation, before anything is written."""


class LoadCounts(NamedTuple):
    """Row counts for each step of a load. ``found`` always equals ``rejected`` plus ``plays``."""

    cleared: int
    found: int
    pushed: int
    rejected: int
    artists: int
    songs: int
    plays: int
    linked: int
    duplicates: int


class Batch(NamedTuple):
    """Validated, materialized records with the statistics used to plan the load steps."""

    checked: DataFrame
    n_records: int
    n_valid: int
    scan_dates: list[str]

    @property
    def readable(self) -> DataFrame:
        return self.checked.filter(~col("corrupt"))

    @property
    def valid(self) -> DataFrame:
        return valid_records(self.checked)

    @property
    def rejected(self) -> DataFrame:
        return rejected_records(self.checked)


def prepare_batch(validated: DataFrame, *, strict: bool = False) -> Batch:
    """Materialize validated records and collect their metrics. With ``strict``, raise if any is invalid."""
    rejected_payload = when(~col("valid"), col("payload"))
    with small_tasks(validated.sparkSession):
        materialized, metrics = write_with_metrics(
            materialize,
            validated.withColumn("payload", rejected_payload),
            n_records=count("*"),
            n_valid=count_if("valid"),
            scan_dates=partition_values(to_date("scanned_at")),
        )
    batch = Batch(
        materialized,
        metrics["n_records"],
        metrics["n_valid"],
        metrics["scan_dates"].split(),
    )
    if strict and batch.n_valid < batch.n_records:
        first_rejected = batch.rejected.orderBy("seq").first()
        raise InvalidRecords(
            f"{batch.n_records - batch.n_valid} of {batch.n_records} records cannot be loaded; "
            f"the first is seq {first_rejected.seq}: {first_rejected.reason}"
        )
    return batch


def insert_artists(
    records: DataFrame, artist_table: Table, source: MicroBatch | None = None
) -> int:
    """Insert one row per new artist name and return the number inserted."""
    existing_artists = dimensions.referenced_artists(artist_table.read(), records)
    return artist_table.append(
        dimensions.new_artists(
            records, existing_artists, artist_table.summary().last_id or 0
        ),
        source,
    )


def insert_songs(validated: DataFrame, warehouse: Warehouse) -> int:
    """Insert songs for new content ids, without artist ids, and return the number inserted.

    This step depends only on the content id, so only records with an invalid one are quarantined.
    """
    warehouse.set_aside(rejected_records(validated.filter(col("song_id").isNull())))
    return warehouse.song.append(
        dimensions.new_songs(typed_records(validated), warehouse.song.read())
    )


def link_songs(
    records: DataFrame, song_table: SongTable, artist: DataFrame
) -> tuple[DataFrame, int]:
    """Backfill missing artist ids. Return the songs with a ``linked`` flag, and the number linked."""
    credits = dimensions.first_credits(records, artist)
    songs = materialize(dimensions.backfill_artist_ids(song_table.read(), credits))
    n_linked = song_table.link(songs.filter("linked"))
    logger.info("linked %d songs in %s", n_linked, song_table.folder.path)
    return songs, n_linked


def find_new_plays(batch: Batch, play_table: Table) -> DataFrame:
    """Return the batch's plays missing from the table, with new ids. Reads only its scan date partitions."""
    missing = plays.missing_plays(
        batch.valid, play_table.read_partitions(batch.scan_dates), batch.n_valid
    )
    return with_scan_date(
        plays.assign_surrogate_ids(missing, play_table.summary().last_id or 0)
    )


def merge_plays(batch: Batch, warehouse: Warehouse) -> DataFrame:
    """Insert the batch's new plays and return them. Existing rows are unchanged."""
    new_plays = find_new_plays(batch, warehouse.play)
    warehouse.set_aside(batch.rejected)
    n_inserted = warehouse.play.append(new_plays, deduplicated=True)
    logger.info("merged %d plays into %s", n_inserted, warehouse.path)
    return new_plays


def _dedup_by_scan_date(play_table: Table) -> DataFrame:
    """Return the first stored row for each key, clustered by scan date."""
    return with_scan_date(
        plays.dedup_stored_plays(
            play_table.read().drop("scan_date"), play_table.summary().n_rows
        )
    )


def remove_duplicate_plays(play_table: Table) -> int:
    """Rewrite the table with the first row of each key and return the number of rows removed."""
    summary, n_removed = play_table.summary(), 0
    if not summary.deduplicated:
        with small_tasks(play_table.spark):
            n_removed = summary.n_rows - play_table.replace(
                _dedup_by_scan_date(play_table), deduplicated=True, gathered=True
            )
    logger.info("removed %d duplicate plays from %s", n_removed, play_table.folder.path)
    return n_removed


def _upsert_dimensions(
    records: DataFrame, warehouse: Warehouse, source: MicroBatch | None
) -> tuple[int, int, int]:
    """Insert artists, then insert and link songs. Return the counts of new artists, new songs and linked songs."""
    records, song_table = (
        materialize(dimensions.first_song_artist_occurrences(records)),
        warehouse.song,
    )
    n_artists, existing_songs = run_concurrently(
        warehouse.spark,
        lambda: insert_artists(records, warehouse.artist, source),
        lambda: materialize(
            dimensions.referenced_songs(song_table.read().drop("title"), records)
        ),
    )
    records = materialize(
        dimensions.new_or_unlinked_song_records(records, existing_songs)
    )
    # Every record's artist is stored by now, so each referenced song without an artist id gets linked.
    artists = dimensions.referenced_artists(warehouse.artist.read(), records)
    credits = materialize(dimensions.first_credits(records, artists))
    inserts, updates = (
        dimensions.backfill_artist_ids(unlinked, credits)
        for unlinked in (
            dimensions.new_songs(records, existing_songs),
            dimensions.unlinked_songs(existing_songs),
        )
    )
    n_inserted, n_updated = run_concurrently(
        warehouse.spark,
        lambda: song_table.append(inserts, source),
        lambda: song_table.link(updates, source),
    )
    return n_artists, n_inserted, n_inserted + n_updated


def _merge_and_dedup_plays(
    batch: Batch,
    play_table: Table,
    source: MicroBatch | None,
    unstored: DataFrame | None,
) -> int:
    """Merge the batch's plays, deduplicate by key and return the number of duplicates."""
    summary = play_table.summary()
    new_plays = find_new_plays(batch, play_table) if unstored is None else unstored
    if summary.deduplicated:
        return batch.n_valid - play_table.append(new_plays, source, deduplicated=True)
    # An externally created table may contain duplicates, so its first load does a one-time rewrite.
    all_plays = _dedup_by_scan_date(play_table).unionByName(
        new_plays.select(*play_table.columns).hint("rebalance", "scan_date")
    )
    return (
        summary.n_rows
        + batch.n_valid
        - play_table.replace(all_plays, source, deduplicated=True, gathered=True)
    )


def refresh_warehouse(
    log: DataFrame,
    warehouse: Warehouse,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
    source: MicroBatch | None = None,
) -> LoadCounts:
    """Load log records and append the row counts to the audit table.

    Invalid records are quarantined; with ``strict`` they fail the load before anything is
    written. A full load overwrites the quarantine table, while a micro-batch appends to it.
    """
    return load_batch(
        prepare_batch(validate_log_records(log, year), strict=strict), warehouse, source
    )


def load_batch(
    batch: Batch,
    warehouse: Warehouse,
    source: MicroBatch | None = None,
    *,
    unstored: DataFrame | None = None,
) -> LoadCounts:
    """Write a prepared batch to the warehouse; this is the write phase of :func:`refresh_warehouse`.

    Each table records the result of a micro-batch, so a retried micro-batch reports the same counts.
    Pass the result of :func:`find_new_plays` as ``unstored`` if it has already been computed.
    """
    write_quarantine = (
        warehouse.quarantine.append if source else warehouse.quarantine.replace
    )
    # A micro-batch has its own SparkSession, so configure both sessions.
    with small_tasks(warehouse.spark), small_tasks(batch.checked.sparkSession):
        n_duplicates, (n_artists, n_songs, n_linked), staging_result, _ = (
            run_concurrently(
                warehouse.spark,
                lambda: _merge_and_dedup_plays(batch, warehouse.play, source, unstored),
                lambda: _upsert_dimensions(batch.valid, warehouse, source),
                lambda: warehouse.staging.load(batch.readable, source),
                lambda: write_quarantine(batch.rejected, source),
            )
        )
    counts = LoadCounts(
        cleared=staging_result.n_removed,
        found=batch.n_records,
        pushed=staging_result.n_written,
        rejected=batch.n_records - batch.n_valid,
        artists=n_artists,
        songs=n_songs,
        plays=batch.n_valid,
        linked=n_linked,
        duplicates=n_duplicates,
    )
    run_id = (warehouse.audit.summary().last_id or 0) + 1
    audit_rows = [(run_id, step, n_rows) for step, n_rows in counts._asdict().items()]
    warehouse.audit.append(
        create_small_df(warehouse.spark, audit_rows, schemas.AUDIT).coalesce(1), source
    )
    logger.info("load %d of %s: %s", run_id, warehouse.path, counts)
    return counts


def run_load(
    spark: SparkSession,
    log_path: str,
    warehouse_path: str,
    *,
    year: Year = DEFAULT_YEAR,
    strict: bool = False,
    staging: Staging | None = None,
) -> LoadCounts:
    """Load the full log at ``log_path`` into the warehouse, creating the warehouse if needed."""
    warehouse = Warehouse(spark, warehouse_path, staging)
    return refresh_warehouse(
        scan_play_log(spark, log_path), warehouse, year=year, strict=strict
    )
