from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from airledger.llm.sharding import assign_shards, permute, row_number_at, write_shards
from airledger.runtime import scratch_table
from tests.helpers import collect_sorted_rows, count_rows_per_partition
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    table,
    with_conflicting_columns,
)


@pytest.mark.parametrize("n_rows", [1, 2, 3, 5, 64, 65, 9802])
def test_permutation_is_bijective_and_round_trips(spark, n_rows):
    permuted_df = spark.range(n_rows).withColumn(
        "place", permute(col("id"), n_rows, seed=3)
    )
    rows = collect_sorted_rows(
        permuted_df.withColumn(
            "back", permute(col("place"), n_rows, seed=3, inverse=True)
        )
    )
    assert sorted(position for _, position, _ in rows) == list(range(n_rows))
    assert all(row_id == restored_id for row_id, _, restored_id in rows)


def test_permutation_stays_in_range_beyond_32_bits(spark):
    n_rows = 10**12 + 1
    permuted_df = spark.range(0, n_rows, 10**9).withColumn(
        "place", permute(col("id"), n_rows)
    )
    rows = collect_sorted_rows(
        permuted_df.withColumn("back", permute(col("place"), n_rows, inverse=True))
    )
    assert all(
        0 <= position < n_rows and restored_id == row_id
        for row_id, position, restored_id in rows
    )


def test_permutation_is_uncorrelated_with_ids_and_other_seeds(spark):
    permutations_df = spark.range(5000).select(
        "id", *[permute(col("id"), 5000, seed) for seed in (0, 1)]
    )
    ids, seed0_order, seed1_order = np.array(collect_sorted_rows(permutations_df)).T
    correlations = np.corrcoef(
        [ids, seed0_order, seed1_order, np.roll(seed0_order, 1)]
    ) - np.eye(4)
    assert np.abs(correlations).max() < 0.05


def test_shards_are_balanced_and_contiguous_regardless_of_partitioning(
    spark, many_partitions
):
    rows = [(n * n - 50, f"text {n}") for n in range(100)] + [
        (None, text) for text in EDGE_CASE_TEXTS
    ]
    documents_df = table(spark, [*rows, *[(3, "repeated")] * 3, (3, "x" * 10**6)])
    sharded = collect_sorted_rows(
        assign_shards(documents_df, 7), "shard", "slot", "row_number", "doc_id", "text"
    )
    assert collect_sorted_rows(assign_shards(documents_df, 7)) == collect_sorted_rows(
        assign_shards(documents_df.repartition(6), 7)
    )

    sizes = Counter(shard for shard, *_ in sharded)
    assert sorted(sizes.values()) == [16] * 5 + [17] * 2
    slots = [(shard, slot) for shard in range(7) for slot in range(sizes[shard])]
    assert [row[:2] for row in sharded] == slots
    ids = [row[3] for row in sorted(sharded, key=lambda row: row[2])]
    assert ids == [
        *sorted(ids[: -len(EDGE_CASE_TEXTS)]),
        *[None] * len(EDGE_CASE_TEXTS),
    ]


def test_row_number_at_inverts_shard_assignment(spark):
    sharded_df = assign_shards(make_documents(spark, ["x"] * 50), 4, seed=9)
    actual_df = sharded_df.select(
        "doc_id", row_number_at(col("shard"), col("slot"), 50, 4, seed=9)
    )
    assert collect_sorted_rows(actual_df) == [(n, n) for n in range(50)]


def test_written_shards_are_in_slot_order(spark, tmp_path, many_partitions):
    write_shards(
        assign_shards(make_documents(spark, ["x"] * 90), 3), str(tmp_path / "out")
    )
    for shard in range(3):
        files = sorted((tmp_path / "out" / f"shard={shard}").glob("part-*"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(30))


def test_preserves_extra_columns_and_handles_empty_input(spark):
    documents_df = with_conflicting_columns(
        make_documents(spark, EDGE_CASE_TEXTS)
    ).withColumn("SHARD", lit("old"))
    sharded_df = assign_shards(documents_df, 24)
    assert_columns_preserved(sharded_df.collect())
    assert "SHARD" not in sharded_df.columns
    assert collect_sorted_rows(assign_shards(table(spark, []), 24)) == []


def test_duplicate_rows_are_numbered_across_multiple_partitions(spark, many_partitions):
    duplicates_df = spark.range(4000, numPartitions=8).selectExpr(
        "CAST(NULL AS BIGINT) AS doc_id", "'same' AS text"
    )
    materialized_df = scratch_table(duplicates_df)
    sharded_df = assign_shards(materialized_df, 4)
    assert max(count_rows_per_partition(sharded_df)) <= 2000
    assert collect_sorted_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(4) for slot in range(1000)
    ]
