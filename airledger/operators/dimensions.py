"""Derive inserts and updates for the artist and song dimensions from a batch of typed records.

The batch is deduplicated by name or id before every join, so popular songs and prolific
artists do not cause skew.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit, min_by

from airledger.operators.joins import lookup
from airledger.operators.ordering import assign_sequence


def first_song_artist_occurrences(records: DataFrame) -> DataFrame:
    """Return each distinct combination of song and artist fields with its lowest ``seq``."""
    return records.groupBy("contentid", "id_text", "tracktitle", "trackartist").agg(
        F.min("seq").alias("seq")
    )


def distinct_artists(records: DataFrame) -> DataFrame:
    """Return the artist names, deduplicated by exact match."""
    return records.select("trackartist").distinct()


def referenced_artists(artist: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored artists referenced by the records. A small batch needs only a table scan."""
    return lookup(artist, distinct_artists(records).toDF("name"), "name", "semi")


def referenced_songs(song: DataFrame, records: DataFrame) -> DataFrame:
    """Return the stored songs whose content id appears in the records."""
    return lookup(song, records.select("contentid").distinct(), "contentid", "semi")


def song_link_status(song: DataFrame) -> DataFrame:
    """Return one row per content id, flagged ``unlinked`` if any of its songs has no artist id."""
    return song.groupBy("contentid").agg(
        bool_or(col("artistid").isNull()).alias("unlinked")
    )


def new_or_unlinked_song_records(records: DataFrame, song: DataFrame) -> DataFrame:
    """Return the records whose content id is new or has a stored song without an artist."""
    linked_ids = song_link_status(song).filter(~col("unlinked")).select("contentid")
    return lookup(records, linked_ids, "contentid", "anti")


def unknown_artists(records: DataFrame, artist: DataFrame) -> DataFrame:
    """Return the records whose artist name is not in the artist table."""
    existing_names = artist.select(col("name").alias("trackartist")).distinct()
    return lookup(records, existing_names, "trackartist", "anti")


def new_artists(records: DataFrame, artist: DataFrame, last_id: int) -> DataFrame:
    """Build an artist row for each new name, assigning ids after ``last_id`` in name order."""
    new_names = unknown_artists(distinct_artists(records), artist).toDF("name")
    return assign_sequence(new_names, ["name"], "id", after=last_id).select(
        "id", "name"
    )


def distinct_songs(records: DataFrame) -> DataFrame:
    """Deduplicate songs by title and id text, so '7' and '007' remain separate rows for content id 7."""
    return records.select("contentid", "id_text", "tracktitle").distinct()


def unknown_songs(records: DataFrame, song: DataFrame) -> DataFrame:
    """Return the records with a non-null content id that is not in the song table."""
    with_id = records.filter(col("contentid").isNotNull())
    return lookup(with_id, song.select("contentid").distinct(), "contentid", "anti")


def new_songs(records: DataFrame, song: DataFrame) -> DataFrame:
    """Build song rows with a null ``artistid`` for the new content ids."""
    return unknown_songs(distinct_songs(records), song).select(
        "contentid",
        col("tracktitle").alias("title"),
        lit(None).cast("bigint").alias("artistid"),
    )


def song_artist_pairs(records: DataFrame, artist: DataFrame) -> DataFrame:
    """Inner join records to artists by name, adding the lowest matching id as ``artistid``."""
    artist_ids = artist.groupBy(col("name").alias("trackartist")).agg(
        F.min("id").alias("artistid")
    )
    return lookup(records, artist_ids, "trackartist")


def first_credits(records: DataFrame, artist: DataFrame) -> DataFrame:
    """Return each content id's ``credited_id``, taken from its earliest record with a stored artist."""
    credits = (
        records.filter(col("contentid").isNotNull())
        .groupBy("contentid", "trackartist")
        .agg(F.min("seq").alias("seq"))
    )
    pairs = song_artist_pairs(credits, artist)
    return pairs.groupBy("contentid").agg(
        min_by("artistid", "seq").alias("credited_id")
    )


def unlinked_songs(song: DataFrame) -> DataFrame:
    """Return the songs with a null ``artistid``."""
    return song.filter(col("artistid").isNull())


def backfill_artist_ids(song: DataFrame, credits: DataFrame) -> DataFrame:
    """Fill null artist ids from :func:`first_credits`; ``linked`` marks the rows that changed."""
    updates = {
        "artistid": coalesce("artistid", "credited_id"),
        "linked": col("artistid").isNull() & col("credited_id").isNotNull(),
    }
    return (
        lookup(song, credits, "contentid", "left")
        .withColumns(updates)
        .drop("credited_id")
    )
