"""Bottom-k fingerprints: the smallest hashes of a text's word shingles (Broder, 1997).

A sketch is an ascending array of at most ``k`` distinct non-negative hashes. A sketch with fewer than
``k`` hashes covers every shingle, so its estimates are exact. Otherwise the relative standard error is
about ``1 / sqrt(k)``. Sketches can only be compared or merged if they were built with the same ``k``
and shingle length.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    conv,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    lpad,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from airledger.llm.documents import IsolatedColumnView, bind, index_range, split_words
from airledger.operators.ordering import top_per_group
from airledger.runtime import with_columns_once

SKETCH_SIZE = 128
SHINGLE_WORDS = 5

_HEX_DIGITS = 15
_HASH_RANGE = 16**_HEX_DIGITS


def _bottom_k(hashes: Column, k: int) -> Column:
    return F.slice(sort_array(array_distinct(hashes)), 1, k)


def _shingle_hashes(tokens: Column, shingle_words: int) -> Column:
    def hash_shingle(start: Column) -> Column:
        shingle = [get(tokens, start + offset) for offset in range(shingle_words)]
        return xxhash64(*shingle).bitwiseAND(_HASH_RANGE - 1)

    n_shingles = greatest(
        size(tokens) - (shingle_words - 1), least(size(tokens), lit(1))
    )
    return transform(index_range(n_shingles), hash_shingle)


def sketch(
    text: Column | str, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute the bottom-k sketch of a text.

    A text shorter than ``shingle_words`` produces one shingle, or none if it has no words.
    """
    if k < 2 or shingle_words < 1:
        raise ValueError(
            "a sketch needs at least two hashes, and a shingle at least one word"
        )
    return _bottom_k(
        bind(split_words(text), lambda tokens: _shingle_hashes(tokens, shingle_words)),
        k,
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into a sketch of the union of their shingles."""
    return _bottom_k(concat(left, right), k)


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches; 1 if both are empty."""

    def overlap_ratio(sample: Column) -> Column:
        intersection = array_intersect(sample, array_intersect(left, right))
        return coalesce(try_divide(size(intersection), size(sample)), lit(1.0))

    return bind(merge_sketches(left, right, k), overlap_ratio)


def estimate_containment(
    query: Column, reference: Column, k: int = SKETCH_SIZE
) -> Column:
    """Estimate the fraction of ``query`` shingles contained in ``reference``; 1 if ``query`` is empty.

    If ``reference`` is full, membership can only be tested up to its largest hash. The result is null
    if the query text is so much shorter that none of its hashes fall in that range.
    """

    def overlap_ratio(sample: Column) -> Column:
        return try_divide(size(array_intersect(sample, reference)), size(sample))

    threshold = coalesce(get(reference, k - 1), lit(_HASH_RANGE))
    sample = bind(
        threshold, lambda max_hash: F.filter(query, lambda value: value <= max_hash)
    )
    return when(size(query) == 0, 1.0).otherwise(bind(sample, overlap_ratio))


def estimate_distinct_shingles(hashes: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles with the k-minimum-values (KMV) estimator."""
    estimate = (k - 1) * float(_HASH_RANGE) / (get(hashes, k - 1) + 1)
    return coalesce(estimate, size(hashes).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """Serialize a sketch to a string with 15 hexadecimal digits per hash."""
    return array_join(
        transform(hashes, lambda value: lpad(F.hex(value), _HEX_DIGITS, "0")), ""
    )


def sketch_from_hex(fingerprint: Column) -> Column:
    """Parse a sketch serialized by :func:`sketch_to_hex`."""
    hex_hashes = regexp_extract_all(fingerprint, lit(f".{{{_HEX_DIGITS}}}"), 0)
    return transform(hex_hashes, lambda value: conv(value, 16, 10).cast("long"))


def fingerprint_documents(
    documents: DataFrame, k: int = SKETCH_SIZE, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Add the ``sketch`` of each ``text`` and its estimated distinct shingle count, ``n_shingles``.

    Rows are processed independently, without a shuffle, so ids and duplicates do not matter. A null or
    blank text gets an empty sketch. Existing columns with either output name are replaced.
    """
    view = IsolatedColumnView(documents, "text")
    sketched = with_columns_once(view.rows, sketch=sketch("text", k, shingle_words))
    with_counts = sketched.withColumn(
        "n_shingles", estimate_distinct_shingles(col("sketch"), k)
    )
    return view.restore(with_counts, "sketch", "n_shingles")


def merge_sketches_by_key(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Group by ``keys`` and merge the ``sketch`` column, e.g. over a book's pages or an entire source.

    Each task emits at most ``k`` hashes per key. Null keys form a group; null sketches count as empty.
    """
    hashes = sketches.select(
        struct(*keys).alias("key"), explode_outer("sketch").alias("hash")
    ).distinct()
    return (
        top_per_group(hashes, ["key"], [asc_nulls_last("hash")], k, "rank")
        .groupBy("key")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("key.*", "sketch")
    )
