"""Integrity checks and log reconciliation for the warehouse, which enforces no constraints."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    to_date,
    when,
    zeroifnull,
)

from airledger.functions.clock import span
from airledger.schemas import PLAY_KEY


def reconcile_log_warehouse(records: DataFrame, play: DataFrame) -> DataFrame:
    """Count distinct plays in the log only, the warehouse only or both, per station and scan date."""
    log_keys = records.select(*PLAY_KEY, lit(True).alias("from_log"))
    warehouse_keys = play.select(*PLAY_KEY, lit(False).alias("from_log"))
    in_log = col("in_log")
    in_play = col("in_play")
    return (
        log_keys.unionByName(warehouse_keys)
        .groupBy(*PLAY_KEY)
        .agg(
            bool_or("from_log").alias("in_log"),
            bool_or(~col("from_log")).alias("in_play"),
        )
        .groupBy("station", to_date("scantime").alias("scan_date"))
        .agg(
            count_if(in_log & in_play).alias("n_both"),
            count_if(~in_play).alias("n_log_only"),
            count_if(~in_log).alias("n_play_only"),
        )
    )


def warehouse_integrity(
    artist: DataFrame, song: DataFrame, play: DataFrame
) -> DataFrame:
    """Return one row per integrity check, with its checked and failed row counts."""
    contentid = col("contentid")
    artistid = col("artistid")
    n_rows = col("n")
    plays_per_key = play.groupBy(*PLAY_KEY).agg(count("*").alias("n"))
    in_future = col("playtime") > col("scantime") + span(hours=12)
    plays_per_id = plays_per_key.groupBy("contentid").agg(
        F.sum(n_rows).alias("n"),
        count("*").alias("n_keys"),
        F.sum(when(contentid.isNull() | col("playtime").isNull(), n_rows)).alias(
            "n_incomplete"
        ),
        F.sum(when(in_future, n_rows)).alias("n_in_future"),
    )
    songs_per_id = song.groupBy("contentid").agg(count("*").alias("n_songs"))
    songs_per_artist = song.groupBy("artistid").agg(count("*").alias("n_songs"))
    n_songs = col("n_songs")
    artist_flag = when(col("id").isNotNull(), 1)

    content_id_checks = _tally(
        plays_per_id.join(songs_per_id, "contentid", "full"),
        song_repeated_id=(n_songs, n_songs - 1),
        song_unplayed=(n_songs, when(n_rows.isNull(), n_songs)),
        play_null_field=(n_rows, col("n_incomplete")),
        play_unknown_song=(
            n_rows,
            when(contentid.isNotNull() & n_songs.isNull(), n_rows),
        ),
        play_duplicate=(n_rows, n_rows - col("n_keys")),
        play_in_future=(n_rows, col("n_in_future")),
    )
    artist_id_checks = _tally(
        songs_per_artist.join(artist.select("id"), artistid == col("id"), "full"),
        artist_unused=(artist_flag, when(n_songs.isNull(), 1)),
        song_unlinked=(n_songs, when(artistid.isNull(), n_songs)),
        song_unknown_artist=(
            n_songs,
            when(artistid.isNotNull() & artist_flag.isNull(), n_songs),
        ),
    )
    name_checks = _tally(
        artist.groupBy("name").agg(count("*").alias("n")),
        artist_blank_name=(n_rows, when(coalesce("name", lit("")) == "", n_rows)),
        artist_repeated_name=(n_rows, when(col("name").isNotNull(), n_rows - 1)),
    )
    return reduce(
        DataFrame.unionByName, (name_checks, artist_id_checks, content_id_checks)
    )


def _tally(group_counts: DataFrame, **checks: tuple[Column, Column]) -> DataFrame:
    """Sum each check's checked and failed row counts over ``group_counts`` in a single pass."""
    totals = [
        struct(
            lit(name).alias("check_name"),
            zeroifnull(F.sum(n_checked)).alias("n_checked"),
            zeroifnull(F.sum(n_failed)).alias("n_bad"),
        )
        for name, (n_checked, n_failed) in checks.items()
    ]
    return group_counts.agg(array(*totals).alias("checks")).select(inline("checks"))
