"""Song and artist catalog reports: conflict resolution, title history, versions and aliases."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    lead,
    left,
    length,
    lit,
    nullif,
    posexplode,
    sequence,
    struct,
    substr,
    to_date,
    when,
    zeroifnull,
)

from airledger.analytics.airings import count_airings, build_song_catalog
from airledger.functions.hashing import wide_hash
from airledger.functions.text import base_title, folded_name
from airledger.operators.dimensions import unlinked_songs
from airledger.operators.graph import connected_components, build_star_edges
from airledger.runtime import repartition_for_fan_out, materialize

# Shorter names are too likely to be within one edit of a different artist's name.
MIN_FUZZY_MATCH_LENGTH = 8


def _most_voted_value(votes: Column, value: Column) -> Column:
    """Aggregate to a struct holding the non-null value with the most votes, the smallest on a tie."""
    candidate = struct(
        (-votes).alias("rank"), value.alias("text"), votes.alias("votes")
    )
    return F.min(when(value.isNotNull(), candidate))


def unlinked_song_report(song: DataFrame, play: DataFrame) -> DataFrame:
    """Return content ids with no linked artist and the number of affected plays."""
    unlinked = (
        unlinked_songs(song)
        .groupBy("contentid")
        .agg(F.min("title").alias("title"), count("*").alias("n_unlinked"))
    )
    play_stats = play.groupBy("contentid").agg(
        count("*").alias("n_plays"), F.max("scantime").alias("last_scan")
    )
    return unlinked.join(play_stats, "contentid", "left").fillna({"n_plays": 0})


def resolve_song_conflicts(records: DataFrame) -> DataFrame:
    """Select the most frequent title and artist, independently, for each content id."""
    field_values = array(
        *[nullif(name, lit("")) for name in ("tracktitle", "trackartist")]
    )
    value_counts = (
        records.select("contentid", posexplode(field_values).alias("contest", "text"))
        .groupBy("contentid", "contest", "text")
        .agg(count("*").alias("votes"))
    )
    title, artist = (when(col("contest") == pos, col("text")) for pos in (0, 1))
    return (
        value_counts.groupBy("contentid")
        .agg(
            F.sum(when(col("contest") == 0, col("votes"))).alias("n_rows"),
            _most_voted_value(col("votes"), title).alias("best_title"),
            count(title).alias("n_titles"),
            _most_voted_value(col("votes"), artist).alias("best_artist"),
            count(artist).alias("n_artists"),
        )
        .select(
            "contentid",
            "n_rows",
            col("best_title.text").alias("title"),
            coalesce("best_title.votes", lit(0)).alias("title_votes"),
            "n_titles",
            col("best_artist.text").alias("artist_name"),
            coalesce("best_artist.votes", lit(0)).alias("artist_votes"),
            "n_artists",
        )
    )


def song_title_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each content id's most frequent title per scan date."""
    daily_titles = (
        records.filter(col("tracktitle") != "")
        .groupBy("contentid", to_date("scantime").alias("day"), "tracktitle")
        .agg(count("*").alias("votes"))
        .groupBy("contentid", "day")
        .agg(_most_voted_value(col("votes"), col("tracktitle"))["text"].alias("title"))
    )
    song_window = Window.partitionBy("contentid")
    history_window = song_window.orderBy("day")
    return (
        daily_titles.withColumn(
            "changed", ~col("title").eqNullSafe(lag("title").over(history_window))
        )
        .withColumn("version", count_if("changed").over(history_window).cast("int"))
        .groupBy("contentid", "version", "title")
        .agg(F.min("day").alias("valid_from"), count("*").alias("n_days"))
        .withColumn("valid_to", lead("valid_from").over(song_window.orderBy("version")))
        .select("contentid", "version", "title", "valid_from", "valid_to", "n_days")
    )


def title_versions(song: DataFrame, play: DataFrame) -> DataFrame:
    """Return titles recorded by multiple artists, with the most aired artist for each."""
    per_artist = (
        build_song_catalog(song)
        .withColumn("base_title", base_title(col("title")))
        .filter(col("artistid").isNotNull() & (col("base_title") != ""))
        .join(count_airings(play, "contentid"), "contentid", "left")
        .groupBy("base_title", "artistid")
        .agg(count("*").alias("n_versions"), F.sum(zeroifnull("n_airings")).alias("n"))
    )
    return (
        per_artist.groupBy("base_title")
        .agg(
            F.sum("n_versions").alias("n_versions"),
            count("*").alias("n_artists"),
            F.sum("n").alias("n_airings"),
            F.min(struct(-col("n"), "artistid"))["artistid"].alias("top_artistid"),
            F.max("n").alias("top_airings"),
        )
        .filter(col("n_artists") > 1)
    )


def song_identity_groups(song: DataFrame) -> DataFrame:
    """Cluster the content ids of re-released or retitled songs, matching on artist and base title."""
    match_key = struct(base_title(col("title")).alias("title"), "artistid")
    releases = song.select(
        col("contentid").alias("node"), match_key.alias("key")
    ).filter(col("key.artistid").isNotNull() & (col("key.title") != ""))
    nodes = song.select(col("contentid").alias("node")).distinct()
    return connected_components(nodes, build_star_edges(releases)).withColumnRenamed(
        "node", "contentid"
    )


def artist_alias_groups(artist: DataFrame) -> DataFrame:
    """Cluster artists whose names differ only in case, accents, spacing or a single-character edit."""
    normalized = materialize(
        artist.select(
            col("id").alias("node"), "name", folded_name(col("name")).alias("key")
        )
    )
    name_keys = normalized.filter(col("key") != "").select("node", "key")
    spellings = (
        name_keys.filter(length("key") >= MIN_FUZZY_MATCH_LENGTH)
        .groupBy(col("key").alias("spelling"))
        .agg(F.min("node").alias("node"))
    )
    edges = build_star_edges(name_keys).union(
        build_star_edges(_single_edit_join_keys(spellings))
    )
    return normalized.join(connected_components(normalized, edges), "node").select(
        col("node").alias("id"), "name", "group_id", "group_size"
    )


def _single_edit_join_keys(spellings: DataFrame) -> DataFrame:
    """Generate join keys that two spellings share if and only if their edit distance is one.

    Each pattern has a wildcard that replaces one character or is inserted between two. Patterns are
    hashed to 128 bits so that shuffle size does not grow quadratically with name length.
    """
    pos, spelling = col("at"), col("spelling")

    def hash_pattern(suffix_offset: int) -> Column:
        return wide_hash(left(spelling, pos), substr(spelling, pos + suffix_offset))

    positions = repartition_for_fan_out(spellings, "node").withColumn(
        "at", explode(sequence(lit(0), length(spelling)))
    )
    return positions.select(
        "node", explode(array(hash_pattern(1), hash_pattern(2))).alias("key")
    )
