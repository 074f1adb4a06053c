"""Publish a warehouse in which artist aliases and re-released songs are merged.

Artists are merged first, because songs match only if their artists do. Plays are deduplicated last, because
merging songs can create duplicate plays. Null and orphaned foreign keys are left unchanged.
"""

import logging
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull, struct

from airledger import schemas
from airledger.analytics.catalog import artist_alias_groups, song_identity_groups
from airledger.operators.joins import find_hot_keys, salted_lookup, union_with_label
from airledger.operators.plays import first_play_ids, in_scan_order
from airledger.runtime import (
    run_concurrently,
    scratch_scope,
    scratch_table,
    small_tasks,
)
from airledger.sources.dataset import read_tables
from airledger.sources.folder import Folder
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse, with_scan_date

logger = logging.getLogger(__name__)


class ConsolidationResult(NamedTuple):
    """The consolidated warehouse, the mappings from old to surviving ids, and the merged rows.

    ``counted_plays`` is the warehouse's play table, read with the extra ``n_merged`` column in its files.
    """

    warehouse: Warehouse
    artist_map: Table
    song_map: Table
    merges: Table
    counted_plays: Table


def _with_surviving_id(df: DataFrame, join_key: str, id_map: DataFrame) -> DataFrame:
    """Look up ``join_key`` in ``id_map`` and add ``surviving_id``, which is null for unmatched rows."""
    lookup = id_map.withColumnRenamed("old_id", join_key)
    return salted_lookup(df, lookup, [join_key], find_hot_keys(df, [join_key]), "left")


def _surviving_songs(songs: DataFrame, song_map: DataFrame) -> DataFrame:
    """Keep one song per group, preferring one with a stored artist and a title; ``n_merged`` is the group size."""
    sort_key = struct(
        ~col("has_artist"),
        col("title") == "",
        "contentid",
        "title",
        isnull("artistid"),
        "artistid",
    )
    return (
        _with_surviving_id(songs, "contentid", song_map)
        .groupBy(col("surviving_id").alias("id"))
        .agg(F.min(sort_key).alias("best"), count("*").alias("n_merged"))
        .select(
            "id",
            col("id").alias("contentid"),
            "best.title",
            "best.artistid",
            "n_merged",
        )
    )


def run_consolidate(
    spark: SparkSession, source_path: str, target_path: str
) -> ConsolidationResult:
    """Consolidate the warehouse or dataset at ``source_path`` and write it to a separate ``target_path``."""
    if Folder(spark, source_path).uri == Folder(spark, target_path).uri:
        raise ValueError("the cleaned warehouse needs a place of its own")
    target = Warehouse(spark, target_path)
    map_tables = [
        Table(spark, f"{target_path}/{name}_map", schemas.ID_MAP)
        for name in ("artist", "song")
    ]
    table_options = {
        "id_column": target.play.id_column,
        "partition_by": target.play.partition_by,
    }
    counted_plays = Table(
        spark,
        target.play.folder.path,
        f"{target.play.schema}, n_merged BIGINT",
        **table_options,
    )
    result = ConsolidationResult(
        target,
        *map_tables,
        Table(spark, f"{target_path}/merges", schemas.MERGES),
        counted_plays,
    )
    artist, song, play = read_tables(spark, source_path, "artist", "song", "play")

    with scratch_scope(), small_tasks(spark):
        alias_groups = scratch_table(artist_alias_groups(artist))
        artist_map = alias_groups.select("id", "group_id").toDF(
            "old_id", "surviving_id"
        )
        artists = alias_groups.filter("id = group_id").withColumnRenamed(
            "group_size", "n_merged"
        )

        surviving_id = col("surviving_id")
        artist_columns = {
            "artistid": coalesce(surviving_id, "artistid"),
            "has_artist": surviving_id.isNotNull(),
        }
        song = scratch_table(
            _with_surviving_id(song, "artistid", artist_map)
            .withColumns(artist_columns)
            .drop(surviving_id)
        )
        song_groups = song_identity_groups(song).select("contentid", "group_id")
        song_map = scratch_table(song_groups.toDF("old_id", "surviving_id"))
        songs = scratch_table(_surviving_songs(song, song_map))

        # Remapping contentid can create a hot key, but only from plays that match on all other key columns.
        n_rows = play.count()
        has_hot_keys = bool(find_hot_keys(play, ["scantime", "station", "playtime"]))
        play = _with_surviving_id(play, "contentid", song_map)
        play = play.withColumn("contentid", coalesce(surviving_id, "contentid")).drop(
            surviving_id
        )
        plays = in_scan_order(
            play, n_rows, first_play_ids, hot=has_hot_keys
        ).withColumnRenamed("n_copies", "n_merged")
        plays = with_scan_date(plays).sortWithinPartitions("scan_date", "id")
        n_plays = counted_plays.replace(plays, deduplicated=True, gathered=True)

        merges = union_with_label(
            "table_name", artist=artists, song=songs, play=counted_plays.read()
        ).filter("n_merged > 1")
        n_artists, n_songs, *_ = run_concurrently(
            spark,
            partial(target.artist.replace, artists),
            partial(target.song.replace, songs),
            partial(result.artist_map.replace, artist_map),
            partial(result.song_map.replace, song_map),
            partial(result.merges.replace, merges),
        )
    logger.info(
        "%s has %d artists, %d songs and %d plays",
        target_path,
        n_artists,
        n_songs,
        n_plays,
    )
    return result
