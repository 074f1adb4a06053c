"""Recommend songs to a station based on the recent airplay of similar stations.

Stations are clustered by weighted MinHash (as in Das et al., 2007): the probability that two stations
share a peer group increases with the overlap of their recent airplay. Songs are ranked once per group,
and each station's recommendations come from its groups' ranked lists, avoiding pairwise comparisons.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    greatest,
    lit,
    ln,
    min_by,
    sequence,
    shiftrightunsigned,
    sqrt,
    when,
    xxhash64,
)

from airledger.models.features import TEST_DAYS, airings_with_age, normalize_profiles
from airledger.operators.joins import (
    find_hot_keys,
    join_in_blocks,
    lookup,
    salted_lookup,
)
from airledger.operators.ordering import rank_in_group, top_per_group
from airledger.runtime import (
    run_concurrently,
    materialize,
    write_with_metrics,
    scratch_table,
    small_tasks,
)

_HALF_LIFE_DAYS = 7
_GROUPS_PER_STATION = 8
# Every station also belongs to a low-weight global group that supplies fallback candidates.
_EVERYONE, _SAY_OF_EVERYONE = 0, 0.01
_PAGE_SIZE = 64
_DEPTH_GROWTH_FACTOR = 4
# Votes are integer multiples of this unit, so their sums do not depend on aggregation order.
_VOTE_UNIT = 1e-12
_PAIR = ["station", "contentid"]


class Recommendations(NamedTuple):
    picks: DataFrame
    metrics: dict[str, float | None]


def recommend_songs(play: DataFrame, n_picks: int = 10) -> Recommendations:
    """Recommend unaired songs for each station, holding out the last week for evaluation."""
    with small_tasks(play.sparkSession):
        return _build_recommendations(play, n_picks)


def _build_recommendations(play: DataFrame, n_picks: int) -> Recommendations:
    age = col("age")
    recency = when(
        age >= TEST_DAYS, greatest(F.pow(0.5, age / _HALF_LIFE_DAYS), lit(1e-9))
    )
    history = materialize(
        airings_with_age(play)
        .groupBy(*_PAIR)
        .agg(F.sum(recency).alias("recent"), bool_or(age < TEST_DAYS).alias("hit"))
    )
    train = history.filter(col("recent").isNotNull()).select(*_PAIR, "recent")

    def evaluate(picks: DataFrame) -> tuple[DataFrame, float | None]:
        holdout = history.filter(col("recent").isNull()).select(*_PAIR, "hit")
        picks = picks.join(holdout, _PAIR, "left").fillna({"hit": False})
        picks, metrics = write_with_metrics(
            materialize, picks, hit_rate=avg(col("hit").cast("int"))
        )
        return picks, metrics["hit_rate"]

    (picks, hit_rate), (_, baseline_hit_rate) = run_concurrently(
        play.sparkSession,
        lambda: evaluate(_recommend_from_peers(train, n_picks)),
        lambda: evaluate(_recommend_by_popularity(train, n_picks)),
    )
    picks = picks.select("station", "pick_rank", "contentid", "score", "hit")
    return Recommendations(
        picks, {"hit_rate": hit_rate, "popularity_hit_rate": baseline_hit_rate}
    )


def _count_stations_per_song(train: DataFrame) -> DataFrame:
    return train.groupBy("contentid").agg(count("*").alias("reach"))


def _recommend_from_peers(train: DataFrame, n_picks: int) -> DataFrame:
    # Widely aired songs are a weak similarity signal, so they are sampled less often.
    sampling_weight = col("recent") / sqrt("reach")

    def weighted_minhash(seed: int) -> Column:
        uniform = (
            shiftrightunsigned(xxhash64(lit(seed), "contentid"), 12) + 0.5
        ) / 2**52
        return xxhash64(lit(seed), min_by("contentid", -ln(uniform) / sampling_weight))

    group_ids = array(
        lit(_EVERYONE).cast("bigint"),
        *map(weighted_minhash, range(_GROUPS_PER_STATION))
    )
    with_reach = lookup(train, _count_stations_per_song(train), "contentid")
    assignments = with_reach.groupBy("station").agg(explode(group_ids).alias("peers"))
    group_sizes = (
        assignments.groupBy("peers")
        .agg(count("*").alias("size"))
        .filter(col("size") > 1)
    )
    memberships = materialize(lookup(assignments, group_sizes, "peers"))

    group_weight = when(col("peers") == _EVERYONE, _SAY_OF_EVERYONE).otherwise(
        1.0
    ) / col("size")
    profiles = normalize_profiles(train, sqrt("recent"))
    votes = (
        salted_lookup(
            profiles, memberships, ["station"], find_hot_keys(train, ["station"])
        )
        .groupBy("peers", "contentid")
        .agg(
            F.round(F.sum(col("weight") * group_weight) / _VOTE_UNIT)
            .cast("bigint")
            .alias("vote")
        )
    )
    picks = top_unaired_songs(
        memberships.select("station", "peers"), votes, train, n_picks
    )
    return picks.withColumn("score", col("score") * _VOTE_UNIT)


def _recommend_by_popularity(train: DataFrame, n_picks: int) -> DataFrame:
    global_group = lit(_EVERYONE).alias("peers")
    votes = _count_stations_per_song(train).select(
        global_group, "contentid", col("reach").alias("vote")
    )
    return top_unaired_songs(
        train.select("station", global_group).distinct(), votes, train, n_picks
    )


def top_unaired_songs(
    memberships: DataFrame, votes: DataFrame, aired: DataFrame, n_picks: int
) -> DataFrame:
    """Return each station's top unaired songs, ranked by the sum of its groups' integer votes.

    Uses the threshold algorithm (Fagin, Lotem and Naor, 2003), so the result matches a full aggregation.
    Each station's ranked lists are scanned to a given depth and the songs found are scored exactly. The
    depth increases until the combined votes of the next entries cannot outrank the station's last pick.
    """
    ranked_votes = rank_in_group(votes, ["peers"], [desc("vote"), "contentid"], "place")
    rankings = scratch_table(
        ranked_votes.withColumn("page", floor(col("place") / _PAGE_SIZE))
    )
    depths = aired.groupBy("station").agg((count("*") + n_picks).alias("depth"))
    groups = memberships.groupBy("station").agg(collect_list("peers").alias("groups"))
    active_stations = scratch_table(groups.join(depths, "station"))
    converged_picks = []
    while True:
        cursors = scratch_table(_next_entries(active_stations, rankings))
        picks = scratch_table(
            _top_songs_within_depth(cursors, rankings, aired, n_picks)
        )
        active_stations, metrics = write_with_metrics(
            scratch_table,
            _unconverged_stations(active_stations, cursors, picks, n_picks),
            n=count("*"),
        )
        converged_picks.append(picks.join(active_stations, "station", "anti"))
        if not metrics["n"]:
            return reduce(DataFrame.union, converged_picks)
        active_stations = active_stations.withColumn(
            "depth", col("depth") * _DEPTH_GROWTH_FACTOR
        )
        active_groups = active_stations.select(
            explode("groups").alias("peers")
        ).distinct()
        rankings = scratch_table(
            lookup(rankings, scratch_table(active_groups), "peers", "semi")
        )


def _next_entries(stations: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the first entry past ``depth`` per station and group; ``next_id`` is null if there is none."""
    entries = rankings.selectExpr(
        "peers", "place - 1 AS depth", "vote AS next_vote", "contentid AS next_id"
    )
    cursors = stations.select("station", "depth", explode("groups").alias("peers"))
    return lookup(cursors, entries, ["peers", "depth"], "left").fillna({"next_vote": 0})


def _top_songs_within_depth(
    cursors: DataFrame, rankings: DataFrame, aired: DataFrame, n_picks: int
) -> DataFrame:
    """Return the top unaired songs within each station's scan ``depth``, ranked by total votes.

    Exact scores are computed only for songs whose upper bound reaches the ``n_picks``-th best lower bound.
    """
    pages = explode(sequence(lit(0), floor(col("depth") / _PAGE_SIZE)))
    page_requests = cursors.drop("next_id").withColumn("page", pages)
    # If a song is not in a list's scanned prefix, the next entry's vote is an upper bound on its vote.
    partial_scores = scratch_table(
        join_in_blocks(page_requests, rankings, ["peers", "page"])
        .filter(col("place") <= col("depth"))
        .groupBy(*_PAIR)
        .agg(
            F.sum("vote").alias("at_least"),
            F.sum(col("vote") - col("next_vote")).alias("lead"),
        )
        .join(aired.select(*_PAIR), _PAIR, "anti")
    )
    top_lower_bounds = top_per_group(
        partial_scores.drop("lead"), ["station"], [desc("at_least")], n_picks, "place"
    )
    cutoffs = top_lower_bounds.filter(col("place") == n_picks).select(
        "station", col("at_least").alias("bar")
    )
    bounds = (
        cursors.groupBy("station")
        .agg(F.sum("next_vote").alias("unread"), collect_list("peers").alias("groups"))
        .join(cutoffs, "station", "left")
    )
    candidates = lookup(partial_scores.drop("at_least"), bounds, "station").filter(
        "bar IS NULL OR lead + unread >= bar"
    )
    vote_keys = candidates.select(*_PAIR, explode("groups").alias("peers"))
    scores = (
        lookup(vote_keys, rankings, ["peers", "contentid"])
        .groupBy(*_PAIR)
        .agg(F.sum("vote").alias("score"))
    )
    return top_per_group(
        scores, ["station"], [desc("score"), "contentid"], n_picks, "pick_rank"
    )


def _unconverged_stations(
    stations: DataFrame, cursors: DataFrame, picks: DataFrame, n_picks: int
) -> DataFrame:
    """Return the stations for which an unscanned song could still enter the top ``n_picks``.

    Ties are broken by content id. To score exactly the threshold, an unscanned song must tie with the
    next entry of every list, so its id cannot be lower than any of theirs.
    """
    thresholds = (
        cursors.filter(col("next_id").isNotNull())
        .groupBy("station")
        .agg(F.sum("next_vote").alias("threshold"), F.max("next_id").alias("lowest_id"))
    )
    last_picks = picks.filter(col("pick_rank") == n_picks)
    unconverged = thresholds.join(last_picks, "station", "left").filter(
        "score IS NULL OR score < threshold OR (score = threshold AND contentid > lowest_id)"
    )
    return stations.join(unconverged, "station", "semi")
