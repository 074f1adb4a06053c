"""Approximate metrics from mergeable sketches, used where exact results would need a large shuffle."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    to_date,
    xxhash64,
)

from airledger.analytics.airings import get_timed_plays
from airledger.functions.clock import seconds_between, week_start
from airledger.schemas import AIRING_KEY

DAILY_REACH_SCHEMA = (
    "play_date DATE, n_rows BIGINT, airings BINARY, songs BINARY, stations BINARY"
)

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / _QUANTILE_ACCURACY.
_QUANTILE_ACCURACY = 2000
# Pre-merge per-partition sketches into this many groups so that no single task merges them all.
_MERGE_GROUPS = 256


def build_daily_reach_sketches(play: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of distinct airings, songs and stations, one row per play date."""
    sketch_inputs = {
        "airings": AIRING_KEY,
        "songs": ["contentid"],
        "stations": ["station"],
    }
    # Hash first so that an empty station name is counted; a string sketch would skip it.
    sketches = [
        hll_sketch_agg(xxhash64(*columns), _REGISTER_BITS).alias(name)
        for name, columns in sketch_inputs.items()
    ]
    return (
        get_timed_plays(play)
        .groupBy(to_date("playtime").alias("play_date"))
        .agg(count("*").alias("n_rows"), *sketches)
    )


def airplay_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct airings, songs and stations per day, per week and overall from daily sketches."""
    period_starts = {
        "day": col("play_date"),
        "week": week_start("play_date"),
        "all": lit(None),
    }
    periods = [
        struct(lit(level).alias("level"), start.cast("date").alias("period_start"))
        for level, start in period_starts.items()
    ]
    estimates = [
        hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
        for name in ("airings", "songs", "stations")
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("level", "period_start")
        .agg(F.sum("n_rows").alias("n_rows"), *estimates)
    )


def scan_lag(play: DataFrame) -> DataFrame:
    """Estimate per-station percentiles of the lag in seconds from an airing to its first scan."""
    lags = (
        get_timed_plays(play)
        .groupBy(*AIRING_KEY)
        .agg(seconds_between(col("playtime"), F.min("scantime")).alias("lag"))
    )
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return lags.groupBy("station").agg(
        count("*").alias("n_airings"),
        *[quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)],
    )


def heavy_hitter_songs(
    play: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Find content ids with at least ``min_share`` of all plays, in a single pass with fixed memory.

    Count error is at most ``max_error`` times the total, and no id with a share below
    ``min_share - max_error`` is returned.
    """
    # A frequent-items sketch with m counters has an error of at most 3.5 / m of the total.
    n_counters = math.ceil(3.5 / (max_error / 2))
    top_k = math.ceil(1 / (min_share - max_error))
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {n_counters}), {top_k})"
    )
    return (
        play.filter(col("contentid").isNotNull())
        .groupBy(spark_partition_id() % _MERGE_GROUPS)
        .agg(
            expr(f"approx_top_k_accumulate(contentid, {n_counters}) AS sketch"),
            count("*").alias("n"),
        )
        # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
        .groupBy(lit("all"))
        .agg(expr(top_k_expr).alias("top"), F.sum("n").alias("n_total"))
        .select(inline("top").alias("contentid", "approx_rows"), "n_total")
        .filter(col("approx_rows") >= col("n_total") * (min_share - max_error / 2))
    )
