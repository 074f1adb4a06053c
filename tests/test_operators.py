"""Test the generic operators against brute-force results on inputs with hot keys and long graph paths."""

import random
from collections import Counter, defaultdict
from itertools import combinations, pairwise

import numpy as np
import pytest
from pyspark.sql.functions import col, desc, expr, greatest, lit, spark_partition_id

from airledger import schemas
from airledger.operators import graph, itemsets, ordering, overlap
from airledger.operators.itemsets import frequent_pairs_and_triples
from airledger.operators.joins import (
    find_hot_keys,
    join_in_blocks,
    lookup,
    anti_join_stored,
    salted_lookup,
)
from airledger.operators.overlap import overlapping_pairs
from airledger.operators.pagerank import page_rank
from airledger.operators.plays import dedup_plays
from airledger.runtime import create_small_df
from tests.helpers import (
    get_final_plan,
    find_connected_components,
    minute,
    collect_sorted_rows,
    count_rows_per_partition,
    spark_settings,
)

NO_BROADCAST_AND_EARLY_SKEW = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def make_skewed_rows(spark, n_rows):
    """Create a skewed DataFrame in which a third of the rows have key 0."""
    return spark.range(n_rows, numPartitions=8).withColumn(
        "key", expr("if(id % 3 = 0, 0, id % 1000)")
    )


def test_sequences_and_ranks_are_consecutive_across_partitions(spark, many_partitions):
    df = make_skewed_rows(spark, 3000)
    sorted_rows = sorted(df.collect(), key=lambda row: (row.key, -row.id))
    numbered_df = ordering.assign_sequence(df, ["key", desc("id")], "n", after=2**40)
    assert collect_sorted_rows(numbered_df, "n", "id") == list(
        enumerate((row.id for row in sorted_rows), 2**40 + 1)
    )
    assert (
        max(
            size
            for _, size in numbered_df.groupBy(spark_partition_id()).count().collect()
        )
        < 600
    )

    ranked_df = ordering.rank_in_group(df, ["key"], [desc("id")], "n").filter(
        "key IN (0, 1)"
    )
    expected = [
        *enumerate((row.id for row in sorted_rows if row.key == 0), 1),
        (1, 1001),
        (2, 1),
    ]
    assert collect_sorted_rows(ranked_df, "n", "id") == sorted(expected)


def test_previous_time_spans_days_without_events(spark):
    times = {"a": [minute(n) for n in (0, 1, 1439, 1440, 9000)], "b": [minute(5000)]}
    rows = [(key, ts) for key in times for ts in times[key]]
    events = create_small_df(spark, rows, "k STRING, t TIMESTAMP_NTZ")
    expected = [
        (key, ts, prev_ts)
        for key in times
        for prev_ts, ts in pairwise([None, *times[key]])
    ]
    assert (
        collect_sorted_rows(ordering.with_previous_time(events, "k", "t")) == expected
    )


def test_top_per_group_applies_limit_before_shuffle(spark):
    top_df = ordering.top_per_group(
        make_skewed_rows(spark, 100), ["key"], ["id"], 2, "n"
    )
    assert "Partial" in get_final_plan(top_df).split("Exchange")[1]


def test_lookup_against_aggregate_uses_skew_join(spark):
    df = make_skewed_rows(spark, 60_000)
    with spark_settings(spark, NO_BROADCAST_AND_EARLY_SKEW):
        assert "skew=true" in get_final_plan(
            lookup(df, df.groupBy("key").count(), "key", "left")
        )


def test_salting_distributes_hot_keys_without_changing_results(spark, many_partitions):
    df = make_skewed_rows(spark, 30_000).withColumn(
        "key", expr("if(id % 10 = 1, NULL, key)")
    )
    key_counts = (
        df.filter("id % 1000 <> 7").groupBy(col("key").cast("int").alias("key")).count()
    )
    hot_keys = find_hot_keys(df, ["key"])
    assert len(hot_keys) == 2
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        salted_df = salted_lookup(df, key_counts, ["key"], hot_keys, "left")
        assert (
            max(n for _, n in salted_df.groupBy(spark_partition_id()).count().collect())
            < 5000
        )
        assert collect_sorted_rows(salted_df) == collect_sorted_rows(
            lookup(df, key_counts, "key", "left")
        )


def test_small_batch_anti_join_does_not_shuffle_stored_table(spark):
    batch = create_small_df(spark, [(5,), (-5,)], "id BIGINT")
    unmatched_df = anti_join_stored(batch, spark.range(3_000_000), ["id"])
    assert "SortMergeJoin" not in get_final_plan(unmatched_df)
    assert collect_sorted_rows(unmatched_df) == [(-5,)]


def test_dedup_by_airing_key_keeps_one_play_per_airing(spark):
    rows = [
        (5, minute(9), "a", 7, None),
        (6, minute(1), "a", 7, None),
        (7, minute(1), "a", 8, None),
    ]
    play = create_small_df(spark, rows, schemas.PLAY)
    assert collect_sorted_rows(dedup_plays(play)) == rows
    assert collect_sorted_rows(dedup_plays(play, schemas.AIRING_KEY)) == [
        rows[0],
        rows[2],
    ]


def test_connected_components_handles_long_paths_and_large_star_graphs(spark):
    rng = random.Random(3)
    edges = [
        *pairwise(range(1500)),
        *[(2000, leaf) for leaf in range(1501, 2000)],
        (2500, 2500),
    ]
    edges += [
        (rng.randrange(2001, 2400), rng.randrange(2001, 2400)) for _ in range(200)
    ]
    nodes = spark.range(2600).toDF("node")
    components = graph.connected_components(
        nodes, create_small_df(spark, edges, "a BIGINT, b BIGINT")
    )
    expected = [
        (node, min(group), len(group))
        for node, group in find_connected_components(range(2600), edges).items()
    ]
    assert collect_sorted_rows(components) == expected


def test_hops_to_root_uses_shortest_path(spark):
    edges = [*pairwise("mzbyacxw"), ("w", "z"), ("q", "p")]
    hops_df = graph.hops_to_root(create_small_df(spark, edges, "a STRING, b STRING"))
    hops = {"a": 0, "y": 1, "c": 1, "b": 2, "x": 2, "z": 3, "w": 3, "m": 4}
    assert collect_sorted_rows(hops_df) == sorted(
        [("p", "p", 0), ("q", "p", 1), *[(n, "a", k) for n, k in hops.items()]]
    )


@pytest.mark.parametrize(
    "links",
    [[(0, 1)], [(0, 1), (1, 0)], [*pairwise(range(30)), (29, 20), (3, 30)]],
    ids=["dead end", "balanced", "chain into a loop"],
)
def test_page_rank_matches_stationary_distribution(spark, links):
    n = max(map(max, links)) + 1
    out_degree = Counter(node for node, _ in links)
    transitions = [(node, target, 1 / out_degree[node]) for node, target in links]
    transition_matrix = np.array(
        [[1 / n if node not in out_degree else 0.0 for node in range(n)]] * n
    )
    for node, target, probability in transitions:
        transition_matrix[target, node] = probability
    expected = np.linalg.solve(
        np.eye(n) - 0.85 * transition_matrix, np.full(n, 0.15 / n)
    )

    transitions_df = create_small_df(
        spark, transitions, "node BIGINT, target BIGINT, probability DOUBLE"
    )
    scores = [
        score
        for _, score in collect_sorted_rows(
            page_rank(spark.range(n).toDF("node"), transitions_df)
        )
    ]
    assert np.abs(scores - expected).sum() < 1e-6


@pytest.mark.parametrize("least_ratio", [0, 0.33])
def test_overlaps_are_exact_despite_pruning_frequent_items(spark, least_ratio):
    rng = random.Random(5)
    weights = [1 / rank for rank in range(1, 121)]
    sets = [
        set(rng.choices(range(120), weights, k=rng.randint(1, 60))) for _ in range(80)
    ]
    sets += [sets[0], sets[0], sets[1], sets[1] | {500}, {900}, {900}]
    expected = [
        (a, b, len(sets[a] & sets[b]), len(sets[a]), len(sets[b]))
        for a, b in combinations(range(len(sets)), 2)
        if len(sets[a] & sets[b]) >= max(3, (len(sets[a]) + len(sets[b])) / 4)
    ]
    members = [(owner, item) for owner, items in enumerate(sets) for item in items]
    pairs = overlapping_pairs(
        create_small_df(spark, members, "owner INT, item INT"),
        least_shared=lambda a, b: greatest(lit(3), (a + b) / 4),
        smallest_partner=lambda size: size * least_ratio,
    )
    assert len(expected) > 50
    assert collect_sorted_rows(pairs) == expected


@pytest.mark.parametrize("n_oversized", [2, 9])
def test_frequent_itemset_counts_include_oversized_baskets(spark, n_oversized):
    rng = random.Random(9)
    baskets = [rng.sample(range(14), rng.randint(1, 6)) for _ in range(150)]
    baskets += [[item] for item in range(90) for _ in range(8)]
    baskets += [rng.sample(range(90), 70 if i < 2 else 35) for i in range(n_oversized)]
    counts = defaultdict(int)
    for basket in baskets:
        for size in (1, 2, 3):
            for items in combinations(sorted(basket), size):
                counts[items] += 1
    expected = [
        (list(items), n, [counts[item,] for item in items])
        for items, n in counts.items()
        if len(items) > 1 and n >= 8
    ]
    members = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    itemsets_df = frequent_pairs_and_triples(
        create_small_df(spark, members, "basket INT, item INT"), 8
    )
    assert {len(items) for items, *_ in expected} == {2, 3}
    assert collect_sorted_rows(itemsets_df) == sorted(expected)


@pytest.fixture
def largest_shares(spark, monkeypatch):
    """Record the fraction of output rows in the largest partition of each large block join."""
    shares = []

    def join_spy(*args):
        joined_df = join_in_blocks(*args)
        if sum(partition_sizes := count_rows_per_partition(joined_df)) > 100_000:
            shares.append(max(partition_sizes) / sum(partition_sizes))
        return joined_df

    for module in (overlap, itemsets):
        monkeypatch.setattr(module, "join_in_blocks", join_spy)
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield shares


def test_near_duplicate_set_join_is_distributed_across_tasks(spark, largest_shares):
    members = spark.range(1500).selectExpr(
        "id AS owner", "explode(array(-1, -2, -3, id)) AS item"
    )
    pairs = overlapping_pairs(members, lambda a, b: lit(3))
    assert collect_sorted_rows(pairs.groupBy("n_shared").count()) == [
        (3, 1500 * 1499 // 2)
    ]
    assert 0 < max(largest_shares) < 0.3


def test_large_basket_join_is_distributed_across_tasks(spark, largest_shares):
    large_baskets = spark.range(3).selectExpr(
        "id AS basket", "explode(sequence(id * 1200, id * 1200 + 1202)) item"
    )
    singleton_baskets = spark.range(4000).selectExpr("id + 3 AS basket", "id AS item")
    actual = collect_sorted_rows(
        frequent_pairs_and_triples(large_baskets.union(singleton_baskets), 2), "items"
    )
    overlaps = [range(1200, 1203), range(2400, 2403)]
    expected = [
        (list(items),)
        for shared_items in overlaps
        for n in (2, 3)
        for items in combinations(shared_items, n)
    ]
    assert actual == sorted(expected)
    assert 0 < max(largest_shares) < 0.3
