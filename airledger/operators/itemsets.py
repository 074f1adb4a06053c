"""Mine exact frequent pairs and triples with Apriori (Agrawal and Srikant, 1994).

MLlib's FP-growth cannot limit itemsets to three items, so a repeating playlist makes it enumerate
every subset of an hour's songs. This implementation only extends itemsets that are already frequent.

A basket is never collected into a single row or task: block joins generate its pairs and then
extend the frequent pairs to triples.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, col, count

from airledger.operators.joins import (
    find_hot_keys_from_counts,
    find_hot_keys,
    join_in_blocks,
    lookup,
    salted_lookup,
)
from airledger.runtime import scratch_table


def frequent_pairs_and_triples(members: DataFrame, min_baskets: int) -> DataFrame:
    """Find itemsets of size two or three that occur in at least ``min_baskets`` baskets.

    ``members`` holds distinct ``(basket, item)`` rows. Returns ``items`` in ascending order, the
    itemset's support count ``n_baskets``, and each item's own support count in ``item_baskets``.
    """
    frequent_items = scratch_table(
        members.groupBy("item")
        .agg(count("*").alias("n"))
        .filter(col("n") >= min_baskets)
    )

    def find_frequent_itemsets(occurrences: DataFrame, *item_columns: str) -> DataFrame:
        counts = occurrences.groupBy(*item_columns).agg(count("*").alias("n_baskets"))
        return scratch_table(counts.filter(col("n_baskets") >= min_baskets))

    members = scratch_table(
        salted_lookup(
            members, frequent_items, ["item"], find_hot_keys(members, ["item"]), "semi"
        )
    )
    left_items, right_items = (
        members.select("basket", col("item").alias(name)) for name in "ab"
    )
    basket_pairs = join_in_blocks(left_items, right_items, ["basket"]).filter("a < b")
    pairs = find_frequent_itemsets(basket_pairs, "a", "b")

    hot_pairs = find_hot_keys_from_counts(pairs, ["a", "b"], "n_baskets")
    basket_pairs = scratch_table(
        salted_lookup(basket_pairs, pairs, ["a", "b"], hot_pairs, "semi")
    )
    basket_triples = join_in_blocks(
        basket_pairs, basket_pairs.withColumnRenamed("b", "c"), ["basket", "a"]
    )
    candidates = lookup(
        basket_triples.filter("b < c"),
        pairs.select("a", "b").toDF("b", "c"),
        ["b", "c"],
        "semi",
    )
    triples = find_frequent_itemsets(candidates, "a", "b", "c")

    itemsets = pairs.unionByName(triples, allowMissingColumns=True)
    for name in "abc":
        itemsets = itemsets.join(frequent_items.toDF(name, f"n_{name}"), name, "left")
    return itemsets.select(
        array_compact(array("a", "b", "c")).alias("items"),
        "n_baskets",
        array_compact(array("n_a", "n_b", "n_c")).alias("item_baskets"),
    )
