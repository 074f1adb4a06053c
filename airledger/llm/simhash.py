"""Group near-duplicate documents by the Hamming distance of their SimHash fingerprints (Charikar, 2002).

Each fingerprint is split into segments and embedded as a vector of per-segment bit counts. Flipping a
bit changes one coordinate by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. A grid-based range join generates all candidate pairs,
which are then verified by exact Hamming distance.
"""

from functools import reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrow_udf,
    bit_count,
    call_function,
    col,
    concat,
    count_if,
    explode_outer,
    flatten,
    format_string,
    greatest,
    least,
    lit,
    sequence,
    struct,
    transform,
    xxhash64,
)

from airledger.llm.documents import (
    KEY_COLUMNS,
    IsolatedColumnView,
    to_utf8,
    with_document_key,
)
from airledger.operators.graph import connected_components
from airledger.operators.joins import find_hot_keys, lookup, salted_lookup
from airledger.runtime import repartition_for_fan_out, write_with_metrics, scratch_table

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_BITS = 64
_SEED = 42
_SHINGLES_PER_BATCH = 1 << 15
_SEGMENT_BITS = (4, 2, 1)
_CELL_CAPACITY = 32


def _simhash(text: bytes, shingle_words: int) -> int:
    tokens = text.lower().split()
    shifted = [
        islice(tokens, offset, None)
        for offset in range(min(shingle_words, len(tokens)))
    ]
    hashes = map(
        xxhash.xxh64_intdigest,
        map(b" ".join, zip(*shifted, strict=False)),
        repeat(_SEED),
    )
    bit_counts = np.zeros(_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: each bit is set if it is set in more than half of the XXH64 shingle hashes.

    Only ASCII letters are lowercased, and every occurrence of a shingle is counted. Text shorter than
    a shingle is treated as a single shingle. Text with no words hashes to zero.
    """

    @arrow_udf("long")
    def simhash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_simhash(value.as_py(), shingle_words) for value in texts], pa.int64()
        )

    return simhash_texts(to_utf8(text))


def _coordinate(point: Column, shift: Column, segment_bits: int) -> Column:
    return call_function("shiftrightunsigned", point, shift).bitwiseAND(
        (1 << segment_bits) - 1
    )


def _shifts(segment_bits: int) -> Column:
    return sequence(lit(0), lit(_BITS - 1), lit(segment_bits))


def embed_fingerprint(fingerprint: Column, segment_bits: int) -> Column:
    """Embed a fingerprint as a grid point packed into a long, replacing each segment with its bit count."""

    def add_count(point: Column, shift: Column) -> Column:
        count = bit_count(_coordinate(fingerprint, shift, segment_bits)).cast("long")
        return point.bitwiseOR(call_function("shiftleft", count, shift))

    return aggregate(_shifts(segment_bits), lit(0).cast("long"), add_count)


def manhattan_distance(left: Column, right: Column, segment_bits: int) -> Column:
    """Compute the Manhattan distance between two packed grid points."""

    def add_abs_diff(total: Column, shift: Column) -> Column:
        return total + F.abs(
            _coordinate(left, shift, segment_bits)
            - _coordinate(right, shift, segment_bits)
        )

    return aggregate(_shifts(segment_bits), lit(0).cast("long"), add_abs_diff)


def _cells_within_radius(point: Column, radius: int, segment_bits: int) -> Column:
    """Return an array of the grid cells within Manhattan distance ``radius`` of a point."""

    def get_neighbourhood(cell: Column) -> Column:
        def get_axis_neighbours(shift: Column) -> Column:
            count = _coordinate(cell, shift, segment_bits)
            adjacent_counts = (
                greatest(count - 1, lit(0)),
                least(count + 1, lit(segment_bits)),
            )
            masks = [
                call_function("shiftleft", count.bitwiseXOR(adjacent), shift)
                for adjacent in adjacent_counts
            ]
            return array(*[cell.bitwiseXOR(mask) for mask in masks])

        return concat(
            array(cell), flatten(transform(_shifts(segment_bits), get_axis_neighbours))
        )

    cells = array(point)
    for _ in range(radius):
        cells = array_distinct(flatten(transform(cells, get_neighbourhood)))
    return cells


def _find_shared_cells(
    fingerprints: DataFrame, radius: int, segment_bits: int
) -> DataFrame:
    """Explode each fingerprint into one row per ``cell`` within ``radius``; keep cells with multiple fingerprints."""
    cell_members = (
        repartition_for_fan_out(fingerprints, "bits")
        .withColumn("point", embed_fingerprint(col("bits"), segment_bits))
        .withColumn(
            "cell",
            explode_outer(_cells_within_radius(col("point"), radius, segment_bits)),
        )
        .drop("point")
    )
    shared_cells = (
        cell_members.groupBy("cell")
        .agg(F.count("*").alias("n_visitors"))
        .filter("n_visitors > 1")
    )
    return lookup(cell_members, shared_cells, "cell").withColumn(
        "point", embed_fingerprint(col("bits"), segment_bits)
    )


def find_hamming_pairs(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_capacity: int = _CELL_CAPACITY,
) -> DataFrame:
    """Find all distinct fingerprint pairs ``bits < other_bits`` within Hamming distance ``max_distance``.

    Any two points within that distance share a cell midway between them. Cells with more than
    ``cell_capacity`` fingerprints are excluded from the self-join, and their fingerprints are retried
    with shorter segments, so no pairs are missed. The final grid uses one-bit segments, which bounds a
    cell's size by its neighbourhood. Cost grows steeply with ``max_distance``, which should be 4 or less.
    """
    pair_dfs, radius = [], (max_distance + 1) // 2
    for segment_bits in _SEGMENT_BITS:
        is_oversized = (col("n_visitors") > cell_capacity) & lit(segment_bits > 1)
        cell_members = _find_shared_cells(fingerprints, radius, segment_bits)
        cell_members, metrics = write_with_metrics(
            scratch_table, cell_members, n_crowded=count_if(is_oversized)
        )
        candidates = cell_members.filter(~is_oversized).select("cell", "bits", "point")
        pair_dfs.append(
            candidates.join(
                candidates.toDF("cell", "other_bits", "other_point"), "cell"
            )
            .filter("bits < other_bits")
            .filter(
                manhattan_distance(col("point"), col("other_point"), segment_bits)
                <= max_distance
            )
            .filter(
                bit_count(col("bits").bitwiseXOR(col("other_bits"))) <= max_distance
            )
            .select("bits", "other_bits")
        )
        if not metrics["n_crowded"]:
            break
        fingerprints = cell_members.filter(is_oversized).select("bits").distinct()
    return reduce(DataFrame.union, pair_dfs).distinct()


def _hash_documents(documents: DataFrame, shingle_words: int) -> DataFrame:
    keyed = with_document_key(documents.select("doc_id", "text"))
    return scratch_table(
        keyed.select(
            *KEY_COLUMNS, "doc_id", simhash("text", shingle_words).alias("bits")
        )
    )


def _group_fingerprints(hashed: DataFrame, max_distance: int) -> DataFrame:
    """Return each distinct fingerprint (``bits``) with its ``first`` document and ``group_id``.

    Fingerprints are deduplicated before the search, so exact duplicates generate no candidate pairs.
    """
    fingerprints = scratch_table(
        hashed.groupBy("bits").agg(F.min(struct(*KEY_COLUMNS, "doc_id")).alias("first"))
    )
    edges = find_hamming_pairs(fingerprints.select("bits"), max_distance)
    groups = connected_components(fingerprints.select(col("bits").alias("node")), edges)
    return fingerprints.join(
        groups.select(col("node").alias("bits"), "group_id"), "bits"
    )


def _select_representatives(members: DataFrame) -> DataFrame:
    return members.groupBy("group_id").agg(F.min("first").alias("leader"))


def find_near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return the ``doc_id``, hexadecimal ``fingerprint`` and ``component_id`` of each row.

    Fingerprints within Hamming distance ``max_distance`` are connected. ``component_id`` is the smallest
    id in the connected component, and is null only if all its ids are null. Null and blank texts have
    fingerprint zero and are matched normally; long texts are not truncated. Duplicate rows are
    preserved, other columns are ignored, and empty input produces empty output.
    """
    hashed = _hash_documents(documents, shingle_words)
    members = scratch_table(_group_fingerprints(hashed, max_distance))
    components = lookup(members, _select_representatives(members), "group_id").select(
        "bits", col("leader.doc_id").alias("component_id")
    )
    return salted_lookup(
        hashed, components, ["bits"], find_hot_keys(hashed, ["bits"])
    ).select(
        "doc_id", format_string("%016x", "bits").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the first document, per group from :func:`find_near_duplicate_groups`.

    See :mod:`.documents` for how ties, null ids and other columns are handled.
    """
    view = IsolatedColumnView(documents, "doc_id", "text")
    keyed = with_document_key(view.rows)
    hashed = _hash_documents(view.rows, shingle_words)
    representatives = _select_representatives(
        _group_fingerprints(hashed, max_distance)
    ).select("leader.*")
    # Deduplicate hot keys before the join to avoid skew: all copies of a row would go to a single task.
    is_hot = xxhash64(*KEY_COLUMNS).isin(find_hot_keys(hashed, KEY_COLUMNS))
    candidates = keyed.filter(~is_hot).union(
        keyed.filter(is_hot).dropDuplicates(KEY_COLUMNS)
    )
    return view.restore(
        candidates.join(representatives, KEY_COLUMNS, "semi").dropDuplicates(
            KEY_COLUMNS
        )
    )
