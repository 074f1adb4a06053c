"""Exact set similarity join that avoids comparing every pair of sets with an item in common.

Three optimizations limit the fan-out from frequent items:

* Items with identical owners are collapsed into a single weighted item.
* Candidate generation skips a set's most frequent items, provided those alone cannot meet the overlap
  threshold, and pairs whose sizes differ too much (prefix and length filters: Bayardo, Ma and Srikant, 2007).
* Candidates that cannot meet the threshold even if all skipped items match are pruned. Skipped items
  are then verified for the remaining candidates only, so all counts are exact.

Any remaining fan-out, such as among many near-duplicate sets, is distributed across tasks by block joins.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.functions.hashing import fingerprint
from airledger.operators.joins import find_hot_keys, join_in_blocks, lookup
from airledger.operators.ordering import assign_sequence
from airledger.runtime import materialize, scratch_table

# Items with at most this many owners are cheaper to join on than to verify afterwards.
_RARE_ITEM_MAX_OWNERS = 8
# Fraction of the required overlap that a set may skip; the remainder is used to prune weak candidates.
_SKIP_FRACTION = 0.75
_NO_SKIP_THRESHOLD = 2**62
# Items with at most this many owners have their owners collected into an array.
_LISTED_CROWD = 256
_PARTNER_ALIASES = {"owner": "partner"} | {
    name: f"partner_{name}" for name in ("number", "size", "skips")
}


def overlapping_pairs(
    members: DataFrame,
    least_shared: Callable[[Column, Column], Column],
    smallest_partner: Callable[[Column], Column] = lambda size: lit(1),
) -> DataFrame:
    """Find pairs of owners that share at least ``least_shared(smaller size, larger size)`` items.

    ``members`` holds distinct ``(owner, item)`` rows and is read several times, so checkpoint it.
    ``least_shared`` must be positive and non-decreasing in both sizes. ``smallest_partner`` optionally
    maps a set's size to the minimum size of a matching set. Returns ``owner_a`` < ``owner_b``,
    ``n_shared`` and the two set sizes ``n_a`` and ``n_b``.
    """
    sizes = members.groupBy("owner").agg(count("*").alias("size"))
    owners = scratch_table(assign_sequence(sizes, ["size", "owner"], "number"))
    shared_items = materialize(lookup(_weighted_shared_items(members), owners, "owner"))
    size = col("size")
    smaller_thresholds, larger_thresholds = (
        scratch_table(
            _compute_skip_thresholds(shared_items, least_shared(partner_size, size))
        )
        for partner_size in (size, smallest_partner(size))
    )

    def with_skips(df: DataFrame, thresholds: DataFrame) -> DataFrame:
        joined = lookup(df, thresholds, "owner", "left").fillna(
            {"skip_from": _NO_SKIP_THRESHOLD, "n_skipped": 0}
        )
        return joined.withColumn("skips", struct("skip_from", "n_skipped", "number"))

    is_skipped = col("crowd") >= col("skip_from")
    smaller_items = with_skips(shared_items, smaller_thresholds)
    larger_items = with_skips(shared_items, larger_thresholds)
    smaller_prefix = smaller_items.filter(~is_skipped).select(
        "item", "weight", "number", "size", "skips"
    )
    larger_prefix = larger_items.filter(~is_skipped).select(
        "item", "number", "size", "skips"
    )

    # Any shared item missed by the prefix join was skipped by the set with the lower skip threshold.
    min_overlap = least_shared(size, col("partner_size"))
    skips = least("skips", "partner_skips")
    # Most candidates are false positives, so shuffle numeric ids and join the owners back after pruning.
    candidate_ids = (
        join_in_blocks(
            smaller_prefix, larger_prefix.withColumnsRenamed(_PARTNER_ALIASES), ["item"]
        )
        .filter((col("number") < col("partner_number")) & (size >= min_overlap))
        .groupBy(
            "number",
            "partner_number",
            (min_overlap - skips["n_skipped"]).alias("enough"),
        )
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") >= col("enough"))
    )
    smaller, larger = (
        with_skips(owners, thresholds).select(*_PARTNER_ALIASES)
        for thresholds in (smaller_thresholds, larger_thresholds)
    )
    pair_columns = ["owner", "partner", "size", "partner_size"]
    candidates = materialize(
        lookup(
            lookup(candidate_ids, smaller, "number"),
            larger.withColumnsRenamed(_PARTNER_ALIASES),
            "partner_number",
        ).select(*pair_columns, "number", "weight", skips.alias("skips"))
    )
    uses_owner_skips = col("skips.number") == col("number")
    skipping_owner = when(uses_owner_skips, col("owner")).otherwise(col("partner"))
    other_owner = when(uses_owner_skips, col("partner")).otherwise(col("owner"))
    unverified_pairs = candidates.filter("skips.n_skipped > 0").select(
        *pair_columns,
        skipping_owner.alias("skipper"),
        other_owner.alias("other"),
        "skips.skip_from",
    )
    skipped_items = smaller_items.filter(is_skipped).selectExpr(
        "owner AS skipper", "item", "crowd", "weight"
    )
    skipped_matches = (
        join_in_blocks(unverified_pairs, skipped_items, ["skipper"])
        .filter(is_skipped)
        .join(
            shared_items.select(col("owner").alias("other"), "item"),
            ["other", "item"],
            "semi",
        )
    )
    verified_pairs = (
        candidates.select(*pair_columns, "weight")
        .unionByName(skipped_matches.select(*pair_columns, "weight"))
        .groupBy(*pair_columns)
        .agg(F.sum("weight").alias("n_shared"))
        .filter(col("n_shared") >= min_overlap)
    )
    is_ordered = col("owner") < col("partner")
    return verified_pairs.select(
        least("owner", "partner").alias("owner_a"),
        greatest("owner", "partner").alias("owner_b"),
        "n_shared",
        when(is_ordered, size).otherwise(col("partner_size")).alias("n_a"),
        when(is_ordered, col("partner_size")).otherwise(size).alias("n_b"),
    )


def _weighted_shared_items(members: DataFrame) -> DataFrame:
    """Return memberships of shared items, collapsing items with identical owners into one weighted item.

    A single shuffle by item drops unshared items and collects the owners of the rest. Hot items bypass
    this shuffle; they and other items with many owners are compared by fingerprint instead.
    """
    is_hot = xxhash64("item").isin(find_hot_keys(members, ["item"]))
    is_frequent = col("crowd") > _LISTED_CROWD
    owner_lists = materialize(
        members.filter(~is_hot)
        .withColumn("crowd", count("*").over(Window.partitionBy("item")))
        .filter(col("crowd") > 1)
        .groupBy("item", "crowd", when(is_frequent, col("owner")).alias("unlisted"))
        .agg(sort_array(collect_list("owner")).alias("owners"))
    )
    infrequent_members = (
        owner_lists.filter(~is_frequent)
        .groupBy("owners")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
        .select(
            explode("owners").alias("owner"),
            "item",
            F.size("owners").alias("crowd"),
            "weight",
        )
    )
    frequent_members = owner_lists.filter(is_frequent).selectExpr(
        "unlisted AS owner", "item"
    )
    members_to_fingerprint = frequent_members.unionByName(
        members.filter(is_hot).select("owner", "item")
    )
    return infrequent_members.unionByName(
        _weighted_by_fingerprint(members_to_fingerprint)
    )


def _weighted_by_fingerprint(members: DataFrame) -> DataFrame:
    """Compute :func:`_weighted_shared_items` in constant space per item, at the cost of a second shuffle."""
    representatives = scratch_table(
        members.groupBy("item")
        .agg(fingerprint("owner").alias("owners"))
        .filter(col("owners.size") > 1)
        .groupBy("owners")
        .agg(F.min("item").alias("item"), count("*").alias("weight"))
        .select("item", col("owners.size").alias("crowd"), "weight")
    )
    return lookup(members, representatives, "item")


def _compute_skip_thresholds(shared_items: DataFrame, min_overlap: Column) -> DataFrame:
    """Return, per owner, the minimum frequency at which items are skipped and the number skipped.

    The window has one row per distinct frequency, and n input rows yield at most about sqrt(2n) of those.
    """
    by_frequency = (
        shared_items.filter(col("crowd") > _RARE_ITEM_MAX_OWNERS)
        .groupBy("owner", "size", "crowd")
        .agg(F.sum("weight").alias("weight"))
    )
    frequency_window = Window.partitionBy("owner").orderBy(desc("crowd"))
    return (
        by_frequency.withColumn("n_skipped", F.sum("weight").over(frequency_window))
        .filter(col("n_skipped") <= min_overlap * _SKIP_FRACTION)
        .groupBy("owner")
        .agg(F.min("crowd").alias("skip_from"), F.max("n_skipped").alias("n_skipped"))
    )
