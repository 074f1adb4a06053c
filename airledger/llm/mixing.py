"""Mix sources to target weights by entropy balancing (Hainmueller, 2012).

Each document gets a sampling rate: its expected number of copies in the mix. Among all rates that meet
each source's target word count, those closest in relative entropy to a uniform rate are

    rate = min(max_copies, uniform_rate * exp(tilt * size))

with one tilt per source. The tilts minimise the convex dual of that problem and are found by Newton's
method. Longer documents contribute more to their source's total, so their rates are adjusted more.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    greatest,
    least,
    lit,
    log,
    log1p,
    nullif,
    raise_error,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    try_divide,
    when,
    xxhash64,
)

from airledger.llm.documents import IsolatedColumnView, with_document_key, split_words
from airledger.operators.joins import find_hot_keys, lookup, salted_lookup
from airledger.operators.ordering import assign_sequence
from airledger.runtime import (
    discard,
    write_with_metrics,
    scratch_table,
    with_columns_once,
)

_TOLERANCE = 1e-6
_PRIORITY_BITS = 48
_BAND_BITS = 8


@dataclass(frozen=True)
class MixConfig:
    """Mix settings: target ``share`` times the corpus word count, with at most ``max_copies`` per document."""

    share: float = 1.5
    max_copies: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.share <= self.max_copies:
            raise ValueError("share must be positive and at most max_copies")

    def rate(self) -> Column:
        tilted_rate = self.share * exp(col("tilt") * col("size"))
        return (
            when((col("size") == 0) | (col("target") == 0), 0.0)
            .when(
                col("target") >= self.max_copies * col("source_size"), self.max_copies
            )
            .otherwise(least(tilted_rate, lit(self.max_copies)))
        )

    def priority(self) -> Column:
        """Return a sampling priority that is in the lower half of its range with probability ``rate % 1``."""
        uniform = (
            shiftrightunsigned(xxhash64("doc_hash", lit(self.seed)), 12) + 0.5
        ) / 2.0**52
        fraction = col("rate") % 1
        numerator = uniform * (1 - fraction)
        return when(
            fraction > 0,
            floor(
                numerator / (numerator + (1 - uniform) * fraction) * 2**_PRIORITY_BITS
            ),
        )


def assign_cyclic_weights(
    documents: DataFrame, weight_cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = assign_sequence(
        documents.select("source").distinct(), [asc_nulls_last("source")], "at", -1
    )
    weight = lit([float(value) for value in weight_cycle])[
        (col("at") % len(weight_cycle)).cast("int")
    ]
    return sources.select("source", weight.alias("weight"))


def _with_targets(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Allocate target word counts by weight, redistributing any source's shortfall to the others by weight."""
    max_words = (config.max_copies * col("source_size")).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = max_words <= words_per_weight * col("weight")
        remaining_words = config.share * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_ratio = sources.agg(
            try_divide(remaining_words, F.sum(when(~is_capped, col("weight"))))
        ).first()[0]
        if next_ratio is None or next_ratio <= words_per_weight:
            return sources.withColumn(
                "target", least(max_words, words_per_weight * col("weight"))
            )
        words_per_weight = next_ratio


def _newton_step(
    size_histogram: DataFrame, tilts: DataFrame, config: MixConfig
) -> DataFrame:
    """Aggregate each source's gradient and curvature, and update its tilt unless converged (``settled``).

    The step is computed on the log of the uncapped word count, which is nearly linear in the tilt. If it
    would leave the bracket from ``low`` to ``high``, fall back to bisection.
    """
    expected_words = col("n_documents") * col("size") * config.rate()
    uncapped_words = when(config.rate() < config.max_copies, expected_words)
    source_totals = (
        lookup(size_histogram, tilts, "source")
        .groupBy("source", "source_size", "target", "tilt", "low", "high")
        .agg(
            (F.sum(expected_words) - col("target")).alias("gradient"),
            F.sum(uncapped_words).alias("uncapped"),
            F.sum(uncapped_words * col("size")).alias("curvature"),
        )
    )
    tilt, gradient = col("tilt"), col("gradient")
    low = when(gradient < 0, tilt).otherwise(col("low"))
    high = when(gradient > 0, tilt).otherwise(col("high"))
    newton = tilt + log1p(try_divide(-gradient, "uncapped")) * try_divide(
        "uncapped", "curvature"
    )
    converged = F.abs(gradient) <= _TOLERANCE * col("target")
    next_tilt = (
        when(converged, tilt)
        .when((low < newton) & (newton < high), newton)
        .otherwise((low + high) / 2)
    )
    updates = {"tilt": next_tilt, "low": low, "high": high, "settled": converged}
    return source_totals.withColumns(updates).drop("gradient", "uncapped", "curvature")


def _solve_tilts(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Solve for each source's ``tilt`` and return it with ``source_size`` and ``target``.

    Documents with the same source and size share a rate, so the solver iterates on a size histogram.
    """
    size_histogram = scratch_table(
        doc_sizes.groupBy("source", "size").agg(count("*").alias("n_documents"))
    )
    n_words = col("n_documents") * col("size")
    sources = size_histogram.groupBy("source").agg(
        F.sum(n_words).alias("source_size"),
        F.min(nullif("size", lit(0))).alias("shortest"),
        F.max("size").alias("longest"),
        try_divide(F.sum(n_words * col("size").cast("double")), F.sum(n_words)).alias(
            "typical"
        ),
    )
    out_of_range = ~col("weight").between(0, sys.float_info.max)
    weight = when(out_of_range, raise_error("a weight is out of range")).otherwise(
        col("weight")
    )
    weights = weights.groupBy("source").agg(
        F.sum(weight).cast("double").alias("weight")
    )
    weighted_sources = scratch_table(
        lookup(sources, weights, "source", "left").fillna(0, "weight")
    )
    sources = _with_targets(weighted_sources, config)

    # The tilt at which documents of the given size would be sampled at exactly their source's target rate.
    def tilt_for_size(size_col: str) -> Column:
        log_ratio = log(try_divide("target", config.share * col("source_size")))
        return coalesce(try_divide(log_ratio, size_col), lit(0.0))

    bounds = (tilt_for_size("shortest"), tilt_for_size("longest"))
    initial_state = {
        "tilt": tilt_for_size("typical"),
        "low": least(*bounds),
        "high": greatest(*bounds),
    }
    tilts = sources.withColumns(initial_state)
    previous_table = weighted_sources
    while True:
        next_tilts = _newton_step(size_histogram, tilts, config)
        tilts, metrics = write_with_metrics(
            scratch_table, next_tilts, n_unsettled=count_if(~col("settled"))
        )
        discard(previous_table)
        previous_table = tilts
        if not metrics["n_unsettled"]:
            discard(size_histogram)
            return tilts.select("source", "source_size", "target", "tilt")


def _narrow_priority_ranges(
    doc_rates: DataFrame, ranges: DataFrame, shift: int, hot_keys: Sequence[int]
) -> DataFrame:
    """Split each source's priority range into bands and keep the last that starts short of the target."""
    running_total = F.sum("offered").over(Window.partitionBy("source").orderBy("low"))
    return (
        salted_lookup(
            doc_rates,
            ranges.drop("offered"),
            ["source"],
            hot_keys,
            salt_by=["doc_hash"],
        )
        .filter("priority BETWEEN low AND high")
        .groupBy("source", "missing", shiftright("priority", shift))
        .agg(
            F.min("priority").alias("low"),
            F.max("priority").alias("high"),
            F.sum("size").alias("offered"),
        )
        .withColumn("missing", col("missing") - (running_total - col("offered")))
        .filter("missing > 0")
        .groupBy("source")
        .agg(F.max(struct("low", "high", "missing", "offered")).alias("band"))
        .select("source", "band.*")
    )


def _find_priority_cutoffs(doc_rates: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Find each source's highest ``priority`` to round up (``cutoff``) and its word shortfall (``missing``).

    Uses Pareto sampling (Rosén, 1997): rates are rounded up in priority order as long as that moves
    the source closer to its target. To avoid sorting each source, aggregate over successively narrower
    priority bands to locate the document at which the target is reached.
    """
    shortfall = col("target") - F.sum(floor("rate") * col("size"))
    full_range = lit(0).alias("low"), lit(2**_PRIORITY_BITS).alias("high")
    totals = doc_rates.groupBy("source", "target").agg(
        shortfall.alias("missing"), *full_range
    )
    ranges = scratch_table(totals.drop("target"))
    n_unresolved = count_if(col("low") < col("high"))
    for shift in range(_PRIORITY_BITS - _BAND_BITS, -1, -_BAND_BITS):
        next_ranges, metrics = write_with_metrics(
            scratch_table,
            _narrow_priority_ranges(doc_rates, ranges, shift, hot_keys),
            n_open=n_unresolved,
        )
        discard(ranges)
        ranges = next_ranges
        if not metrics["n_open"]:
            break
    overshoots = col("offered") >= 2 * col("missing")
    shortfall = col("missing") - when(overshoots, 0).otherwise(col("offered"))
    cutoff = col("low") - overshoots.cast("int")
    return ranges.select("source", cutoff.alias("cutoff"), shortfall.alias("missing"))


def _plan_rounding(doc_rates: DataFrame, hot_keys: Sequence[int]) -> DataFrame:
    """Return each source's ``cutoff`` and the priority of one ``exception`` whose rounding is flipped.

    A long document at the cutoff can leave a large rounding error. The exception is the document that
    reduces the error most, or null if none does.
    """
    cutoffs = _find_priority_cutoffs(doc_rates, hot_keys)
    shortfall = col("missing")
    word_delta = when(col("priority") <= col("cutoff"), -col("size")).otherwise(
        col("size")
    )
    exceptions = (
        salted_lookup(
            doc_rates.filter("priority IS NOT NULL"),
            cutoffs,
            ["source"],
            hot_keys,
            salt_by=["doc_hash"],
        )
        .filter(
            F.abs(shortfall - word_delta)
            < F.abs(shortfall) - _TOLERANCE * col("target")
        )
        .groupBy("source", "missing", "priority")
        .agg(F.abs(shortfall - F.sum(word_delta)).alias("gap"))
        .filter("gap < abs(missing)")
        .groupBy("source")
        .agg(F.min(struct("gap", "priority"))["priority"].alias("exception"))
    )
    return lookup(cutoffs.drop("missing"), exceptions, "source", "left")


def mix_sources(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size`` (word count), ``source_size``, ``target``, ``rate`` and integer ``copies`` to each row.

    ``weights`` has ``source`` and ``weight`` columns; sources with a missing or null weight are not
    sampled. Each source ends up within half of one of its documents of its target, and the result is
    deterministic. Null is treated as a regular source. Null or blank texts get zero copies. Duplicate rows
    all count and are rounded together. See :mod:`.documents` for how other columns are handled.
    """
    view = IsolatedColumnView(documents, "doc_id", "text", "source")
    sized_docs = with_columns_once(
        with_document_key(view.rows), size=size(split_words("text")).cast("long")
    )
    doc_sizes = scratch_table(sized_docs.select("source", "size", "doc_hash"))
    hot_keys = find_hot_keys(doc_sizes, ["source"])

    def with_rates(df: DataFrame, source_params: DataFrame) -> DataFrame:
        joined = salted_lookup(
            df, source_params, ["source"], hot_keys, salt_by=["doc_hash"]
        )
        return joined.withColumn("rate", config.rate()).withColumn(
            "priority", config.priority()
        )

    tilts = _solve_tilts(doc_sizes, weights, config)
    plan = scratch_table(
        lookup(
            tilts,
            _plan_rounding(with_rates(doc_sizes, tilts), hot_keys),
            "source",
            "left",
        )
    )
    discard(doc_sizes)
    rounded_up = (col("priority") <= col("cutoff")) != col("priority").eqNullSafe(
        col("exception")
    )
    copies = floor("rate") + when(rounded_up, 1).otherwise(0)
    mixed = with_rates(sized_docs, plan).withColumn("copies", copies.cast("int"))
    return view.restore(mixed, "size", "source_size", "target", "rate", "copies")


def resample(
    documents: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Repeat each row by its ``copies`` from :func:`mix_sources`, returning only the input columns."""
    view = IsolatedColumnView(documents, "doc_id", "text", "source")
    mixed = mix_sources(view.rows, weights, config)
    return view.restore(
        mixed.withColumn("copy", explode(array_repeat(lit(True), "copies")))
    )
