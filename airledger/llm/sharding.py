"""Deterministically shuffle a corpus into shards of equal row count.

Rows are numbered by id, and a seeded permutation maps each row number to its shuffled position.
Positions are assigned to shards round-robin, so shard and slot can be computed directly from the row
number, and vice versa.
"""

from math import isqrt

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    asc_nulls_last,
    col,
    lit,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    when,
    xxhash64,
)

from airledger.llm.documents import IsolatedColumnView, bind, integer_divide
from airledger.operators.ordering import assign_sequence

_FEISTEL_ROUNDS = 8


def permute(index: Column, n_rows: int, seed: int = 0, inverse: bool = False) -> Column:
    """Apply a seeded permutation of the range 0 to ``n_rows - 1``, or its inverse if ``inverse`` is set.

    Uses a Feistel network over the smallest square domain covering the range (Black and Rogaway, 2002).
    Cycle walking reapplies the network until the result is in range, which takes at most as many
    iterations as the domain has out-of-range values.
    """
    radix = isqrt(max(n_rows - 1, 0)) + 1
    rounds = lit(sorted(range(_FEISTEL_ROUNDS), reverse=inverse))

    def hash_half(half: Column, round_index: Column) -> Column:
        return pmod(xxhash64(lit(seed).cast("long"), round_index, half), lit(radix))

    def apply_round(value: Column, round_index: Column) -> Column:
        left = integer_divide(value, radix)
        right = value % radix
        if inverse:
            return pmod(right - hash_half(left, round_index), lit(radix)) * radix + left
        return right * radix + (left + hash_half(right, round_index)) % radix

    def apply_feistel(value: Column) -> Column:
        return aggregate(rounds, value, apply_round)

    def cycle_walk(value: Column) -> Column:
        iterations = array_repeat(
            lit(True), when(value < n_rows, 0).otherwise(radix * radix - n_rows)
        )
        return aggregate(
            iterations,
            value,
            lambda acc, _: when(acc < n_rows, acc).otherwise(apply_feistel(acc)),
        )

    return bind(apply_feistel(index.cast("long")), cycle_walk)


def row_number_at(
    shard: Column, slot: Column, n_rows: int, n_shards: int, seed: int = 0
) -> Column:
    """Compute the ``row_number`` that :func:`assign_shards` maps to a shard and slot, without a table lookup."""
    return permute(slot.cast("long") * n_shards + shard, n_rows, seed, inverse=True)


def assign_shards(documents: DataFrame, n_shards: int, seed: int = 0) -> DataFrame:
    """Add ``row_number`` (by ``doc_id``, from 0), ``shard`` and ``slot`` (consecutive from 0) to every row.

    Shard sizes differ by at most one row, and the result is independent of input partitioning. Null
    ids sort last. Ties on id are broken by a hash of the row, and duplicate rows get distinct
    positions. Text is passed through unchanged and may be null, long or absent. Empty input produces
    empty output. Existing columns with the same names as the added columns are overwritten.
    """
    if n_shards < 1:
        raise ValueError("there must be at least one shard")
    view = IsolatedColumnView(documents, "doc_id")
    row_hash = xxhash64(to_json(struct(*view.rows.columns)))
    # Identical rows are interchangeable, so the source partition can safely break ties and spread them across tasks.
    with_partition_id = view.rows.withColumn("origin", spark_partition_id())
    sort_keys = [asc_nulls_last("doc_id"), row_hash, "origin"]
    numbered = assign_sequence(with_partition_id, sort_keys, "row_number", after=-1)
    permuted = numbered.withColumn(
        "place", permute(col("row_number"), numbered.count(), seed)
    )
    shard_columns = {
        "shard": (col("place") % n_shards).cast("int"),
        "slot": integer_divide(col("place"), n_shards),
    }
    return view.restore(
        permuted.withColumns(shard_columns), "row_number", "shard", "slot"
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write Parquet partitioned by ``shard``, with rows in slot order when files are read in name order.

    A large shard is written by multiple tasks.
    """
    sharded.orderBy("shard", "slot").write.partitionBy("shard").parquet(path)
