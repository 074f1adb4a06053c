"""Bring back plays that a load rejects for a bad content id or a bad date.

The id is taken from the one stored song with the record's title and artist, and the date from the
scan's clock. Play dates take their year from the scan throughout.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    lit,
    make_dt_interval,
    to_date,
    when,
)

from airledger import schemas
from airledger.analytics.airings import with_artist_names
from airledger.functions.clock import at_minute, span
from airledger.operators import plays
from airledger.operators.joins import find_hot_keys, lookup, salted_lookup
from airledger.operators.records import validate_log_records
from airledger.plans.load import prepare_batch
from airledger.runtime import materialize, write_with_metrics, partition_values
from airledger.schemas import PLAY_KEY
from airledger.sources.play_log import scan_play_log
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse, with_scan_date

logger = logging.getLogger(__name__)

_TRACK_KEY = ["tracktitle", "trackartist"]


def recovered_records_table(warehouse: Warehouse) -> Table:
    """Return the table of records recovered by the last run; ``fields`` lists the repaired fields."""
    return Table(warehouse.spark, f"{warehouse.path}/mended", schemas.RECOVERED_RECORDS)


def _unambiguous_ids(
    rejected: DataFrame, song: DataFrame, artist: DataFrame
) -> DataFrame:
    """Map each non-empty title and artist to its content id as ``matched_id``, or null if ambiguous."""
    titles = rejected.filter("song_id IS NULL AND tracktitle <> ''").select(
        col("tracktitle").alias("title")
    )
    return (
        with_artist_names(lookup(song, titles.distinct(), "title", "semi"), artist)
        .filter(col("artist_name") != "")
        .groupBy(
            col("title").alias("tracktitle"), col("artist_name").alias("trackartist")
        )
        .agg(
            when(F.min("contentid") == F.max("contentid"), F.min("contentid")).alias(
                "matched_id"
            )
        )
    )


def _nearest_day(minute_of_day: Column, scanned_at: Column) -> Column:
    """Return the date that puts ``minute_of_day`` closest to the scan time; ties use the earlier date."""
    return to_date(
        scanned_at
        - make_dt_interval(mins=minute_of_day)
        + span(hours=12, microseconds=-1)
    )


def repair_records(
    rejected: DataFrame, song: DataFrame, artist: DataFrame
) -> DataFrame:
    """Return each rejected record's ``outcome`` and, if recovered, its play key and repaired ``fields``."""
    id_lookup = _unambiguous_ids(rejected, song, artist)
    matched = salted_lookup(
        rejected,
        id_lookup,
        _TRACK_KEY,
        find_hot_keys(rejected, _TRACK_KEY),
        "left",
        salt_by=["seq"],
    )
    minute = col("played_minute")
    scanned_at = col("scanned_at")
    play_date = coalesce(
        "played_on", when(col("playtime") != "", _nearest_day(minute, scanned_at))
    )
    play_key = (
        scanned_at,
        col("station"),
        coalesce("song_id", "matched_id"),
        at_minute(play_date, minute),
    )
    is_recovered = (
        play_key[0].isNotNull() & play_key[2].isNotNull() & play_key[3].isNotNull()
    )
    invalid_fields = when(col("played_on").isNull(), "playdate"), when(
        col("song_id").isNull(), "contentid"
    )
    outcome = (
        when(col("corrupt"), "corrupt")
        .when(is_recovered, "recovered")
        .otherwise("unresolved")
    )
    return matched.select(
        "seq",
        outcome.alias("outcome"),
        *[
            when(is_recovered, value).alias(name)
            for name, value in zip(PLAY_KEY, play_key, strict=True)
        ],
        when(is_recovered, array_compact(array(*invalid_fields))).alias("fields"),
    )


def run_recover(spark: SparkSession, log_path: str, warehouse_path: str) -> DataFrame:
    """Insert recovered plays that are not already in the warehouse or among the valid log records.

    Overwrites the quarantine table with the unrecovered records. Returns the output of
    :func:`repair_records` with an ``added`` flag. The log is not modified, and a rerun adds no plays.
    """
    warehouse = Warehouse(spark, warehouse_path)
    batch = prepare_batch(
        validate_log_records(scan_play_log(spark, log_path), year=None)
    )
    outcomes = repair_records(
        batch.checked.filter("NOT valid"),
        warehouse.song.read(),
        warehouse.artist.read(),
    )
    outcomes, metrics = write_with_metrics(
        materialize, outcomes, dates=partition_values(to_date("scantime"))
    )
    recovered = outcomes.filter("outcome = 'recovered'")

    existing = warehouse.play.read_partitions(metrics["dates"].split())
    missing = plays.missing_plays(
        recovered, existing.select(*PLAY_KEY).union(batch.valid.select(*PLAY_KEY))
    )
    new_plays = plays.assign_surrogate_ids(
        missing, warehouse.play.summary().last_id or 0
    )
    n_recovered = recovered_records_table(warehouse).replace(recovered)
    n_added = warehouse.play.append(with_scan_date(new_plays), deduplicated=True)
    n_quarantined = warehouse.quarantine.replace(
        batch.rejected.join(recovered, "seq", "anti")
    )
    logger.info(
        "recovered %d records, added %d plays, left %d in quarantine",
        n_recovered,
        n_added,
        n_quarantined,
    )
    added_flags = new_plays.select("seq", lit(True).alias("added"))
    return outcomes.join(added_flags, "seq", "left").fillna({"added": False})
