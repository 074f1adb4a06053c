"""Detect anomalous scans by their deviation from a per-station baseline.

The baseline is the median of each metric over the station's scans. Deviations are measured as
robust z-scores, so the outliers themselves do not distort the baseline.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    lit,
    ln,
    min_by,
    percentile_approx,
    struct,
    to_date,
    when,
)

from airledger.functions.clock import seconds_between, span
from airledger.operators.joins import find_hot_keys, lookup, salted_lookup
from airledger.operators.plays import dedup_plays
from airledger.runtime import materialize, small_tasks
from airledger.schemas import PLAY_KEY, SCAN_KEY

# Lower bound on each metric's standard deviation, for stations with very low variance.
_MIN_STDDEV = {"n_tracks": 4.0, "lag_minutes": 5.0, "novelty": 0.3}
_IQR_IN_SIGMAS = 1.349


def compute_scan_metrics(play: DataFrame) -> DataFrame:
    """Compute each scan's track count, lag since its newest track, and song novelty for the station.

    ``novelty`` is the mean surprisal, in nats, of each song airing on the station on a given day, estimated
    from its other days. ``stuck`` flags a scan whose newest track was also the newest in an earlier scan.
    """
    scan_date = to_date("scantime")
    join_keys = ["station", "contentid"]
    song_days = play.groupBy(*join_keys).agg(
        count_distinct(scan_date).alias("song_days")
    )
    station_days = play.groupBy("station").agg(
        count_distinct(scan_date).alias("station_days")
    )

    # A track that aired before midnight but was scanned after it is timestamped one day late.
    play_time = col("playtime")
    scan_time = col("scantime")
    air_time = when(
        play_time > scan_time + span(hours=12), play_time - span(days=1)
    ).otherwise(play_time)
    # The newest track should be listed first and have the latest timestamp. If an outlier timestamp
    # makes the two disagree, use the one closer to the scan time.
    first = min_by(air_time, when(play_time.isNotNull(), col("id")))
    latest = F.max(air_time)
    newest_time = when(
        F.abs(first - scan_time) < F.abs(latest - scan_time), first
    ).otherwise(latest)
    tracks = salted_lookup(play, song_days, join_keys, find_hot_keys(play, join_keys))
    if not find_hot_keys(play, SCAN_KEY):
        # Share one shuffle between both aggregations. Skewed scans need partial aggregation before the shuffle.
        tracks = tracks.repartition(*SCAN_KEY)
    scans = materialize(
        dedup_plays(tracks, carried=["song_days"])
        .groupBy(*SCAN_KEY)
        .agg(
            count("*").alias("n_tracks"),
            newest_time.alias("newest"),
            avg(ln(col("song_days") - 0.5)).alias("familiarity"),
        )
    )
    first_seen = scans.groupBy("station", "newest").agg(
        F.min("scantime").alias("first_shown")
    )
    return lookup(
        lookup(scans, first_seen, ["station", "newest"]), station_days, "station"
    ).select(
        *SCAN_KEY,
        "n_tracks",
        (seconds_between(col("newest"), scan_time) / 60).alias("lag_minutes"),
        F.round(ln("station_days") - col("familiarity"), 9).alias("novelty"),
        (scan_time > col("first_shown")).alias("stuck"),
    )


def detect_scan_anomalies(play: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Return each scan's metrics and anomaly ``score``, with a ``finding`` if it is at least ``threshold``."""
    with small_tasks(play.sparkSession):
        scans = materialize(compute_scan_metrics(play))
    baselines = scans.groupBy("station").agg(
        *[
            percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"usual_{metric}")
            for metric in _MIN_STDDEV
        ]
    )

    def robust_z_score(metric: str) -> Column:
        q1, median, q3 = (col(f"usual_{metric}")[i] for i in range(3))
        stddev = greatest((q3 - q1) / _IQR_IN_SIGMAS, lit(_MIN_STDDEV[metric]))
        return coalesce((col(metric) - median) / stddev, lit(0.0))

    lag_z_score = robust_z_score("lag_minutes")
    candidates = [
        (F.abs(robust_z_score("n_tracks")), lit("odd_length")),
        (
            F.abs(lag_z_score),
            when(col("stuck") & (lag_z_score > 0), "frozen_page").otherwise(
                "wrong_clock"
            ),
        ),
        (robust_z_score("novelty"), lit("wrong_feed")),
    ]
    top_finding = greatest(
        *[
            struct(score.alias("score"), name.alias("name"))
            for score, name in candidates
        ]
    )
    return (
        lookup(scans, baselines, "station")
        .withColumn("worst", top_finding)
        .select(
            *SCAN_KEY,
            *_MIN_STDDEV,
            "worst.score",
            when(col("worst.score") >= threshold, col("worst.name")).alias("finding"),
        )
    )
