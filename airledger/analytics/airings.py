"""Shared report transformations: deduplicate plays into airings and join song metadata.

Overlapping scans and repeated loads create duplicates, so counting plays would overstate airplay.
An airing is a distinct combination of station, content id and play time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    lit,
    sequence,
    struct,
    to_date,
)

from airledger.functions.clock import at_minute, hour_start, span
from airledger.operators.joins import find_hot_keys, long_tail_lookup, salted_lookup
from airledger.schemas import AIRING_KEY


def get_timed_plays(play: DataFrame) -> DataFrame:
    """Return plays with a non-null content id and play time."""
    return play.filter(col("contentid").isNotNull() & col("playtime").isNotNull())


def get_distinct_airings(play: DataFrame) -> DataFrame:
    """Deduplicate plays to one row per airing."""
    return get_timed_plays(play).select(*AIRING_KEY).distinct()


def count_airings(play: DataFrame, *group_cols: str | Column) -> DataFrame:
    """Count distinct airings per group as ``n_airings``."""
    return (
        get_distinct_airings(play)
        .groupBy(*group_cols)
        .agg(count("*").alias("n_airings"))
    )


def build_song_catalog(song: DataFrame) -> DataFrame:
    """Return one row per content id, with the minimum title and artist id across its song rows."""
    return song.groupBy("contentid").agg(
        F.min("title").alias("title"), F.min("artistid").alias("artistid")
    )


def get_artist_names(artist: DataFrame) -> DataFrame:
    """Return a lookup table of ``artistid`` and ``artist_name``."""
    return artist.select(col("id").alias("artistid"), col("name").alias("artist_name"))


def with_artist_names(
    songs: DataFrame, artist: DataFrame, hot_keys: Sequence[int] | None = None
) -> DataFrame:
    """Add ``artist_name``, null if no artist matches. A null ``artistid`` is salted like any other hot key."""
    hot_keys = find_hot_keys(songs, ["artistid"]) if hot_keys is None else hot_keys
    return salted_lookup(
        songs,
        get_artist_names(artist),
        ["artistid"],
        hot_keys,
        "left",
        salt_by=["contentid"],
    )


def build_song_catalog_with_artists(song: DataFrame, artist: DataFrame) -> DataFrame:
    """Return :func:`build_song_catalog` with ``artist_name`` added, null if no artist matches."""
    return with_artist_names(
        build_song_catalog(song), artist, find_hot_keys(song, ["artistid"])
    )


def with_song_metadata(
    play: DataFrame, song: DataFrame, artist: DataFrame
) -> DataFrame:
    """Enrich each play with ``has_song`` and the minimum ``title`` and ``artist_name`` for its content id."""
    song_metadata = (
        with_artist_names(song, artist)
        .groupBy("contentid")
        .agg(
            lit(True).alias("has_song"),
            *[F.min(name).alias(name) for name in ("title", "artist_name")]
        )
    )
    return long_tail_lookup(play, song_metadata, "contentid").fillna(
        {"has_song": False}
    )


def get_song_artist_links(song: DataFrame, artist: DataFrame) -> DataFrame:
    """Return ``contentid`` and ``artistid`` for songs whose artist exists in the artist table."""
    return (
        build_song_catalog(song)
        .drop("title")
        .join(get_artist_names(artist), "artistid", "semi")
    )


def aggregate_airing_scans(play: DataFrame) -> DataFrame:
    """Return each airing's lowest play id, scan count, and first and last scan times."""
    return (
        get_timed_plays(play)
        .groupBy(*AIRING_KEY)
        .agg(
            F.min("id").alias("first_id"),
            count_distinct("scantime").alias("n_scans"),
            F.min("scantime").alias("first_seen"),
            F.max("scantime").alias("last_seen"),
        )
    )


def play_history(play: DataFrame, song: DataFrame, artist: DataFrame) -> DataFrame:
    """Return every airing with its title and artist, null where unknown."""
    hot_keys = find_hot_keys(play, ["contentid"])
    enriched = salted_lookup(
        get_distinct_airings(play),
        build_song_catalog_with_artists(song, artist),
        ["contentid"],
        hot_keys,
        "left",
    )
    return enriched.select(
        *AIRING_KEY,
        to_date("playtime").alias("play_date"),
        "title",
        "artistid",
        "artist_name"
    )


def on_air_hourly(play: DataFrame, max_age_minutes: int = 15) -> DataFrame:
    """Return the song on air at the top of each hour, for every station and day with airings.

    An airing can only match the next full hour, so this as-of join reduces to an aggregation.
    """
    if not 0 <= max_age_minutes < 60:
        raise ValueError("max_age_minutes must be from 0 to 59")
    timed_plays = get_timed_plays(play)
    next_hour = hour_start(col("playtime") + span(hours=1, microseconds=-1))
    age = col("at_time") - col("playtime")
    latest_airings = (
        timed_plays.withColumn("at_time", next_hour)
        .filter(age <= span(minutes=max_age_minutes))
        .groupBy("station", "at_time")
        .agg(F.min(struct(age.alias("age"), "contentid", "playtime")).alias("latest"))
    )
    hourly_spine = (
        timed_plays.select("station", to_date("playtime").alias("day"))
        .distinct()
        .withColumn("hour", explode(sequence(lit(0), lit(23))))
        .select("station", at_minute(col("day"), col("hour") * 60).alias("at_time"))
    )
    return hourly_spine.join(latest_airings, ["station", "at_time"], "left").select(
        "station", "at_time", "latest.contentid", "latest.playtime"
    )
