"""Deduplicate long exact substrings across a corpus using suffix arrays (Lee et al., 2022).

The suffix array of a large corpus does not fit on one machine, so byte windows are partitioned into
shards by an anchor that identical windows share. Windows with a unique anchor are not routed to a shard.
Each shard is suffix-sorted independently by external induced sorting to identify duplicates. Anchors
are used only for partitioning, so hash collisions affect performance but not correctness.

Windows with a hot anchor are spread across multiple shards. The first occurrences from each shard are
compared in a further pass with longer anchors, until no hot anchors remain.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    lag,
    length,
    lit,
    log2,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm import windows
from airledger.llm.documents import (
    KEY_COLUMNS,
    IsolatedColumnView,
    integer_divide,
    to_utf8,
    with_document_key,
)
from airledger.llm.induced_sort import MAX_DEPTH
from airledger.llm.spill import MemoryBudget
from airledger.operators.joins import find_hot_keys_from_counts, salted_lookup
from airledger.runtime import (
    discard,
    freeing_shuffles,
    write_with_metrics,
    scratch_table,
)

_PIECE_KEY_COLUMNS = [*KEY_COLUMNS, "start"]
_PIECE_KEY_SCHEMA = "doc_order BIGINT, doc_hash BIGINT, start BIGINT"


@dataclass(frozen=True)
class ShardingConfig:
    """Partitioning settings, which do not affect the result.

    Each shard holds up to roughly ``shard_bytes`` of text and is sorted within the ``memory`` budget.
    An anchor is considered hot if it occurs more than ``crowd`` times.
    """

    shard_bytes: int = 16 << 20
    crowd: int = 128
    memory: MemoryBudget = MemoryBudget()


class _RoutingPass(NamedTuple):
    """Settings for one pass. Each route receives windows from up to roughly ``crowd`` copies of ``region_bytes``."""

    anchor_bytes: int
    region_bytes: int
    crowd: int


def _plan_routing_passes(width: int, hot_threshold: int) -> Iterator[_RoutingPass]:
    """Yield settings per pass. Short anchors are fewer; long ones distinguish windows that only share a phrase.

    Later passes process only frequent passages, so they use small regions. The hot anchor threshold
    keeps growing, which guarantees termination even with hash collisions.
    """
    yield _RoutingPass(max(width // 4, min(width, 16)), 20 * width, hot_threshold)
    yield _RoutingPass(width - width // 8, width // 4 + 1, hot_threshold)
    while True:
        hot_threshold *= 2
        yield _RoutingPass(width, width // 4 + 1, hot_threshold)


def _compute_routes(
    pieces: DataFrame, width: int, settings: _RoutingPass
) -> tuple[DataFrame, int]:
    """Return the ``routes`` of candidate duplicate windows per piece, and the total number of candidates.

    All windows sharing an anchor are routed by one region containing that anchor. Anchors within a
    duplicated passage select the same region, so the passage is not split across shards.
    """
    anchor_bytes, region_bytes, hot_threshold = settings
    anchors = pieces.mapInArrow(
        partial(windows.find_anchors, width=width, anchor_bytes=anchor_bytes),
        f"{_PIECE_KEY_SCHEMA}, offset BIGINT, n_windows BIGINT, n_places BIGINT, anchor BIGINT",
    )
    region = col("doc_hash").bitwiseXOR(
        integer_divide(col("start") + col("offset"), region_bytes)
    )
    shared_anchors = scratch_table(
        anchors.groupBy("anchor")
        .agg(
            count("*").alias("n_runs"),
            F.min(region).alias("home"),
            F.sum("n_places").alias("n_places"),
        )
        .filter("n_places > 1")
        .drop("n_places")
    )
    is_hot = col("n_runs") > hot_threshold
    hot_keys = find_hot_keys_from_counts(
        shared_anchors.filter(is_hot), ["anchor"], "n_runs"
    )

    # Round up to a power of two so that neighbouring anchors usually get the same number of salt buckets.
    n_salt_buckets = F.pow(2, ceil(log2(ceil(col("n_runs") / hot_threshold)))).cast(
        "long"
    )
    route = xxhash64("home", n_salt_buckets, pmod(xxhash64(region), n_salt_buckets))
    run = struct("offset", "n_windows", route.alias("route"), is_hot.alias("crowded"))
    routes = (
        salted_lookup(anchors.drop("n_places"), shared_anchors, ["anchor"], hot_keys)
        .groupBy(*_PIECE_KEY_COLUMNS)
        .agg(
            sort_array(collect_set(run)).alias("routes"),
            F.sum("n_windows").alias("n_windows"),
        )
    )
    routes, metrics = write_with_metrics(
        scratch_table, routes, n_windows=F.sum("n_windows")
    )
    discard(shared_anchors)
    return routes, metrics["n_windows"] or 0


def _with_routes(pieces: DataFrame, routes: DataFrame) -> DataFrame:
    """Deduplicate pieces and join them to their routes, shuffling the text only once.

    For whole documents ``start`` is constant, so Spark would optimise it out of the grouping key but not
    the join key, causing a second shuffle. Both keys use a value derived from ``start`` instead.
    """
    piece_id = col("doc_hash").bitwiseXOR(col("start")).alias("piece")
    join_keys = [*KEY_COLUMNS, "piece"]
    return (
        pieces.select("*", piece_id)
        .dropDuplicates(join_keys)
        .join(routes.select(*KEY_COLUMNS, piece_id, "routes"), join_keys)
    )


def _merge_spans(repeats: DataFrame) -> DataFrame:
    """Merge each document's adjacent or overlapping byte ranges into a sorted ``spans`` array."""
    window_spec = Window.partitionBy(*KEY_COLUMNS).orderBy("start")
    stop = col("start") + col("size")
    return (
        repeats.withColumn("after_gap", col("start") > lag(stop).over(window_spec))
        .withColumn("span", count_if("after_gap").over(window_spec))
        .groupBy(*KEY_COLUMNS, "span")
        .agg(F.min("start").alias("start"), F.max(stop).alias("stop"))
        .groupBy(*KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("start", "stop"))).alias("spans"))
    )


def _find_repeated_spans(
    pieces: DataFrame, width: int, sharding: ShardingConfig
) -> DataFrame:
    """Return the duplicate byte ``spans`` for each document that has any."""
    min_shards = int(pieces.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pass_results = []
    for settings in _plan_routing_passes(width, sharding.crowd):
        routes, n_windows = _compute_routes(pieces, width, settings)
        shards = (
            _with_routes(pieces, routes)
            .mapInArrow(
                partial(windows.cut_routes, width=width),
                f"{_PIECE_KEY_SCHEMA}, data BINARY, route BIGINT, crowded BOOLEAN",
            )
            .repartition(
                max(min_shards, n_windows // sharding.shard_bytes + 1), "route"
            )
            .sortWithinPartitions(*_PIECE_KEY_COLUMNS)
        )
        classified = shards.mapInArrow(
            partial(windows.judge_shard, width=width, memory=sharding.memory),
            f"{_PIECE_KEY_SCHEMA}, data BINARY, size BIGINT, repeated BOOLEAN",
        )
        classified, metrics = write_with_metrics(
            scratch_table, classified, n_undecided=count_if(~col("repeated"))
        )
        discard(routes)
        pass_results.append(classified)
        if not metrics["n_undecided"]:
            break
        pieces = classified.filter("NOT repeated").select(*_PIECE_KEY_COLUMNS, "data")

    return _merge_spans(reduce(DataFrame.union, pass_results).filter("repeated"))


def _iter_retained_segments(data: pa.Array, removed: pa.Array) -> Iterator[list[bytes]]:
    """Yield the byte segments outside the removed spans for each row."""
    for row_data, row_spans in zip(data, removed, strict=True):
        text_bytes, spans = row_data.as_py(), row_spans.as_py()
        starts, stops = [0, *(span["stop"] for span in spans)], [
            *(span["start"] for span in spans),
            None,
        ]
        yield [
            text_bytes[start:stop] for start, stop in zip(starts, stops, strict=True)
        ]


def find_repeats(
    documents: DataFrame, width: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Add ``removed`` (duplicate byte spans of the UTF-8 ``text``) and ``kept`` (remaining bytes) to every row.

    A byte is removed if it belongs to a ``width``-byte substring that also occurs earlier in the same
    text or in an earlier document. Substrings never cross document boundaries, may overlap their earlier
    occurrence, and are matched against the original input. Spans are maximal ``[start, stop)`` ranges.
    Null text is treated as empty, and text shorter than ``width`` is kept unchanged. See
    :mod:`.documents` for how duplicate rows, null ids and other columns are handled.
    """
    if not 1 <= width <= MAX_DEPTH:
        raise ValueError(f"width must be between 1 and {MAX_DEPTH}")

    @arrow_udf("binary")
    def remove_spans(data: pa.Array, removed: pa.Array) -> pa.Array:
        return pa.array(
            map(b"".join, _iter_retained_segments(data, removed)),
            pa.binary(),
            size=len(data),
        )

    view = IsolatedColumnView(documents, "doc_id", "text")
    keyed = with_document_key(view.rows)
    full_texts = keyed.select(
        *KEY_COLUMNS, lit(0).cast("long").alias("start"), to_utf8("text").alias("data")
    )
    with freeing_shuffles(documents.sparkSession):
        spans = _find_repeated_spans(
            full_texts.filter(length("data") >= width), width, sharding
        )
    with_spans = keyed.join(spans, KEY_COLUMNS, "left").withColumn(
        "removed", coalesce("spans", array())
    )
    return view.restore(
        with_spans.withColumn("kept", remove_spans(to_utf8("text"), "removed")),
        "removed",
        "kept",
    )


def remove_repeats(
    documents: DataFrame, width: int = 100, sharding: ShardingConfig = ShardingConfig()
) -> DataFrame:
    """Remove the spans found by :func:`find_repeats` from each ``text``, preserving nulls.

    A multi-byte character split by a span boundary is dropped entirely.
    """

    @arrow_udf("string")
    def decode_retained_text(data: pa.Array, removed: pa.Array) -> pa.Array:
        texts = (
            "".join(part.decode(errors="ignore") for part in parts)
            for parts in _iter_retained_segments(data, removed)
        )
        return pa.array(texts, pa.string(), size=len(data))

    view = IsolatedColumnView(documents, "doc_id", "text")
    deduplicated_text = when(
        col("text").isNotNull(), decode_retained_text(to_utf8("text"), "removed")
    )
    return view.restore(
        find_repeats(view.rows, width, sharding).withColumn("text", deduplicated_text)
    )
