"""Join strategies for skewed keys."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    call_function,
    ceil,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
    zeroifnull,
)

from airledger.runtime import repartition_for_fan_out, write_with_metrics, scratch_table

_MAX_HOT_KEYS = 100
_SKETCH_COUNTERS = 700
_SALT_BUCKETS = 256
_BLOCK_ROWS = 256
_MAX_FREQUENT_KEYS = 10_000


def lookup(
    rows: DataFrame, per_key: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a lookup table with one row per key, using null-safe equality.

    Adaptive query execution (AQE) broadcasts ``per_key`` if it is small at runtime, and otherwise
    splits skewed partitions. Splitting requires both sides to come directly from a shuffle. The
    null-safe join key ensures this, whereas a plain join to an aggregate on the same key does not.
    """
    keys = [keys] if isinstance(keys, str) else keys
    key_aliases = {key: f"_{key}_matched" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return rows.join(per_key.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return hashes of the keys with roughly 1% or more of the rows, using a fixed-size sketch.

    Keys with no more rows than salt buckets are excluded, as replicating their lookup row would cost more.
    """
    top_k = call_function(
        "approx_top_k", xxhash64(*keys), lit(_MAX_HOT_KEYS), lit(_SKETCH_COUNTERS)
    )
    key_counts, n_rows = rows.agg(top_k, count("*")).first()
    return [
        key
        for key, n in key_counts
        if n * _MAX_HOT_KEYS >= n_rows and n > _SALT_BUCKETS
    ]


def find_hot_keys_from_counts(
    counts: DataFrame, keys: Sequence[str], count_column: str
) -> list[int]:
    """Return hot key hashes like :func:`find_hot_keys`, using precomputed counts in ``count_column``."""
    top_keys = (
        counts.filter(col(count_column) > _SALT_BUCKETS)
        .orderBy(desc(count_column))
        .limit(_MAX_HOT_KEYS)
    )
    return [key for (key,) in top_keys.select(xxhash64(*keys)).collect()]


def salted_lookup(
    rows: DataFrame,
    per_key: DataFrame,
    keys: Sequence[str],
    hot: Sequence[int],
    how: str = "inner",
    salt_by: Sequence[str] | None = None,
) -> DataFrame:
    """Run a :func:`lookup`, salting the keys from :func:`find_hot_keys` to spread them across tasks.

    Intended for the largest joins. AQE detects skew by compressed size, and rows sharing a key
    compress so well that it splits them too late or too coarsely. The salt is a hash of the
    ``salt_by`` columns, or of all columns by default.
    """
    # Hashes are type-dependent, so the join key types must match on both sides.
    per_key = per_key.withColumns(
        {key: col(key).cast(rows.schema[key].dataType) for key in keys}
    )
    is_hot = xxhash64(*keys).isin(list(hot))
    salt = when(
        is_hot, pmod(F.hash(*(salt_by or rows.columns)), lit(_SALT_BUCKETS))
    ).otherwise(0)
    all_salts = explode(sequence(lit(0), when(is_hot, _SALT_BUCKETS - 1).otherwise(0)))
    salted = rows.withColumn("_salt", salt)
    replicated = per_key.withColumn("_salt", all_salts)
    return lookup(salted, replicated, [*keys, "_salt"], how).drop("_salt")


def long_tail_lookup(rows: DataFrame, per_key: DataFrame, key: str) -> DataFrame:
    """Run a left :func:`lookup` that shuffles only rows with rare keys. ``rows`` is read three times.

    A key is frequent if it accounts for at least 1 in 10,000 rows. There can be at most 10,000 such keys,
    so they are handled with a broadcast join. The remaining keys are too rare to cause skew.
    """
    counts, metrics = write_with_metrics(
        scratch_table, rows.groupBy(key).count(), n_rows=zeroifnull(F.sum("count"))
    )
    frequent_keys = counts.filter(
        col("count") * _MAX_FREQUENT_KEYS >= metrics["n_rows"]
    ).select(key)
    per_key = scratch_table(per_key, bulky=True)
    frequent_lookup = scratch_table(lookup(frequent_keys, per_key, key, "left"))
    rare_rows = lookup(rows, broadcast(frequent_lookup.select(key)), key, "anti")
    return lookup(rows, broadcast(frequent_lookup), key).unionByName(
        lookup(rare_rows, per_key, key, "left")
    )


def join_in_blocks(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on keys that may be skewed on both sides. Each side is read twice.

    Rows of a skewed key are hashed into blocks of a few hundred, and each pair of blocks becomes a
    separate join key. AQE cannot handle this fan-out because it only sees input size, not output size.
    """
    keys, sides = list(keys), ("_left", "_right")
    tagged = union_with_label(
        "_side", _left=left.select(*keys), _right=right.select(*keys)
    )
    block_counts = [
        ceil(count_if(col("_side") == side) / _BLOCK_ROWS).alias(f"_n{side}")
        for side in sides
    ]
    skewed_keys = scratch_table(
        tagged.groupBy(*keys).agg(*block_counts).filter("_n_left > 1 OR _n_right > 1")
    )

    def assign_blocks(rows: DataFrame, this_side: str, other_side: str) -> DataFrame:
        n_blocks, n_other_blocks = (
            greatest(f"_n{side}", lit(1)) for side in (this_side, other_side)
        )
        block_id = pmod(xxhash64(*rows.columns), n_blocks).alias(this_side)
        other_block_ids = explode(sequence(lit(0), n_other_blocks - 1)).alias(
            other_side
        )
        replicated = lookup(rows, skewed_keys, keys, "left").select(
            *rows.columns, block_id, other_block_ids
        )
        return repartition_for_fan_out(replicated, *keys, *sides)

    return (
        assign_blocks(left, *sides)
        .join(assign_blocks(right, *sides[::-1]), [*keys, *sides])
        .drop(*sides)
    )


def union_with_label(label_column: str, **tables: DataFrame) -> DataFrame:
    """Union tables by column name, storing each table's name in ``label_column``. Missing columns are null."""
    labelled = [
        rows.withColumn(label_column, lit(name)) for name, rows in tables.items()
    ]
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), labelled)


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return batch rows missing from a much larger table. The batch's ``keys`` must be unique and non-null.

    An anti join cannot broadcast its left side, so it would always shuffle the large table. Running
    a semi join first lets Spark scan that table without a shuffle when the batch is small at runtime.
    """
    keys = list(keys)
    matches = lookup(stored.select(*keys), batch.select(*keys), keys, "semi")
    return batch.join(matches.distinct(), keys, "anti")
