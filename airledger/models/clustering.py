"""Discover station formats by running k-means on airplay profiles.

A profile has one dimension per song, too many for MLlib's dense centroids. MLlib therefore clusters
low-dimensional feature-hashed sketches. The assignments are then refined on the full profiles,
with the centroids stored in a table with one row per song.
"""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    pmod,
    sequence,
    signum,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from airledger.analytics.airings import count_airings
from airledger.models.features import normalize_profiles
from airledger.operators.joins import lookup
from airledger.runtime import (
    run_concurrently,
    discard,
    repartition_for_fan_out,
    materialize,
    write_with_metrics,
    scratch_table,
    create_small_df,
)

_RESULT_SCHEMA = "station STRING, n_airings BIGINT, cluster INT, distance DOUBLE"
_SKETCH_SIZE = 256
_SEEDS = (1, 2, 3)
# Refinement converges when at most this fraction of stations is closer to another cluster's centroid.
_CONVERGENCE_FRACTION = 0.01
_EPSILON = 1e-12


def cluster_stations(play: DataFrame, k: int = 5) -> DataFrame:
    """Assign each station to a ``cluster`` and compute its squared ``distance`` to the centroid.

    Results are deterministic, and clusters are numbered in order of their minimum ``station``.
    Fewer than ``k`` clusters are returned only if there are fewer than ``k`` distinct profiles.
    """
    counts = count_airings(play, "station", "contentid")
    profiles = scratch_table(normalize_profiles(counts, col("n_airings")))
    if profiles.isEmpty():
        return create_small_df(play.sparkSession, [], _RESULT_SCHEMA)

    assignments = _cluster_sketches(profiles, k)
    previous = assignments
    # Each reassignment reduces the total distance, so the loop terminates.
    while True:
        distances = _distances(profiles, assignments)
        discard(previous)
        previous = distances
        cluster_stats = _cluster_facts(distances)
        new_cluster = _next_move(cluster_stats, k)
        if new_cluster is None:
            break
        assignments = distances.select(
            "station", coalesce(new_cluster, "cluster").alias("cluster")
        )

    sorted_ids = [
        row.cluster for row in sorted(cluster_stats, key=lambda row: row.first_station)
    ]
    cluster_id = array_position(lit(sorted_ids), col("cluster")).cast("int") - 1
    return distances.select(
        "station", "n_airings", cluster_id.alias("cluster"), "distance"
    )


def _cluster_facts(distances: DataFrame) -> list[Row]:
    """Collect one row of summary statistics per cluster."""
    return (
        distances.groupBy("cluster")
        .agg(
            count("*").alias("n_stations"),
            count("nearer_cluster").alias("n_misplaced"),
            F.min("station").alias("first_station"),
            F.max(struct(F.round("distance", 12).alias("distance"), "station")).alias(
                "outlier"
            ),
        )
        .collect()
    )


def _next_move(cluster_stats: list[Row], k: int) -> Column | None:
    """Return an expression for the new cluster of each station to reassign, or None if converged."""
    empty_clusters = set(range(k)) - {row.cluster for row in cluster_stats}
    outlier = max(row.outlier for row in cluster_stats)
    if empty_clusters and outlier.distance > _EPSILON:
        return when(col("station") == outlier.station, min(empty_clusters))
    misassigned_fraction = sum(row.n_misplaced for row in cluster_stats) / sum(
        row.n_stations for row in cluster_stats
    )
    return (
        col("nearer_cluster") if misassigned_fraction > _CONVERGENCE_FRACTION else None
    )


def _cluster_sketches(profiles: DataFrame, k: int) -> DataFrame:
    """Assign clusters from the lowest-cost k-means run on signed feature hashes, which roughly preserve distances."""
    spark = profiles.sparkSession
    song_hash = xxhash64("contentid")
    # Round off floating-point error so that proportional counts produce identical sketches.
    value = F.round(F.sum(signum(song_hash) * col("n_airings")) / F.max("length"), 9)
    bucket = pmod(song_hash, lit(_SKETCH_SIZE)).cast("int")
    bucket_values = profiles.groupBy("station", bucket.alias("at")).agg(
        value.alias("value")
    )
    bucket_map = map_from_entries(collect_list(struct("at", "value"))).alias("cells")
    dense_features = transform(
        sequence(lit(0), lit(_SKETCH_SIZE - 1)),
        lambda i: coalesce(try_element_at("cells", i), lit(0.0)),
    )
    # MLlib samples initial centroids by position, so partitioning and row order must be deterministic.
    sketches = materialize(
        repartition_for_fan_out(bucket_values, "station")
        .groupBy("station")
        .agg(bucket_map)
        .sortWithinPartitions("station")
        .select("station", array_to_vector(dense_features).alias("features"))
    )
    # The block solver fails when there are fewer distinct points than clusters.
    estimators = [
        KMeans(k=k, seed=seed, solver="row", predictionCol="cluster") for seed in _SEEDS
    ]
    fit_jobs = [partial(estimator.fit, sketches) for estimator in estimators]
    best_model = min(
        run_concurrently(spark, *fit_jobs),
        key=lambda model: round(model.summary.trainingCost, 6),
    )
    return scratch_table(best_model.transform(sketches).select("station", "cluster"))


def _distances(profiles: DataFrame, assignments: DataFrame) -> DataFrame:
    """Compute each station's exact squared ``distance`` to its centroid, and its ``nearer_cluster`` if any."""
    cluster_sizes = dict(assignments.groupBy("cluster").count().collect())
    members = lookup(profiles, assignments, "station")
    cluster = col("cluster")

    def mean_weight(i: int) -> Column:
        return (
            F.sum(when(cluster == i, col("weight")).otherwise(0)) / cluster_sizes[i]
        ).alias(f"mean_{i}")

    centroids = members.groupBy("contentid").agg(*map(mean_weight, cluster_sizes))
    squared_norm_exprs = {
        f"mean_{i}": F.sum(col(f"mean_{i}") ** 2) for i in cluster_sizes
    }
    centroids, squared_norms = write_with_metrics(
        scratch_table, centroids, **squared_norm_exprs
    )

    def distance_to(i: int) -> Column:
        dot = F.sum(col("weight") * col(f"mean_{i}"))
        return greatest(1 - 2 * dot + squared_norms[f"mean_{i}"], lit(0.0))

    current_distance = coalesce(
        *[when(cluster == i, distance_to(i)) for i in cluster_sizes]
    )
    candidates = [
        struct(distance_to(i).alias("distance"), lit(i).alias("cluster"))
        for i in cluster_sizes
    ]
    nearest = array_min(array(*candidates))
    distances = scratch_table(
        lookup(members, centroids, "contentid")
        .groupBy("station", "cluster")
        .agg(
            F.sum("n_airings").alias("n_airings"),
            current_distance.alias("distance"),
            when(
                nearest["distance"] < current_distance - _EPSILON, nearest["cluster"]
            ).alias("nearer_cluster"),
        )
    )
    discard(centroids)
    return distances
