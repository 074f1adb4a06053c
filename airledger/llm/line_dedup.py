"""Deduplicate blocks of lines across a corpus, such as footers, menus and copied sections.

Texts are split into content-defined chunks by :mod:`.line_chunks`. Chunk hashes identify candidate
duplicates, and only those candidates are shuffled in full and verified byte for byte.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    flatten,
    inline,
    length,
    lit,
    sequence,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from airledger.llm.documents import (
    KEY_COLUMNS,
    IsolatedColumnView,
    integer_divide,
    to_utf8,
    with_document_key,
)
from airledger.llm.line_chunks import ChunkingConfig, get_nonblank_lines, remove_lines
from airledger.operators.joins import find_hot_keys_from_counts, salted_lookup
from airledger.runtime import (
    discard,
    freeing_shuffles,
    scratch_table,
    with_columns_once,
)

# Encode each span as one integer, start * _RADIX + stop, since set operations on structs take quadratic time.
_RADIX = 2**31 - 1
_CHUNK_HASHES_TYPE = pa.list_(pa.struct({"span": pa.int64(), "hash": pa.int64()}))
_CHUNK_BYTES_TYPE = pa.list_(pa.struct({"span": pa.int64(), "chunk": pa.binary()}))


def _hash_chunks(config: ChunkingConfig) -> Column:
    """Return an array with the ``span`` and ``hash`` of every chunk of ``text``."""

    def hash_row(text: pa.Scalar) -> list[tuple[int, int]]:
        return [
            (start * _RADIX + stop, digest)
            for start, stop, digest in config.hashed_spans(text.as_py())
        ]

    @arrow_udf(from_arrow_type(_CHUNK_HASHES_TYPE))
    def hash_chunks(texts: pa.Array) -> pa.Array:
        return pa.array(map(hash_row, texts), _CHUNK_HASHES_TYPE, size=len(texts))

    return hash_chunks(to_utf8("text"))


def _extract_chunks() -> Column:
    """Return an array pairing each span in ``spans`` with its ``chunk`` of bytes from ``text``."""

    def extract_row(text: pa.Scalar, spans: pa.Scalar) -> list[tuple[int, bytes]]:
        lines = get_nonblank_lines(text.as_py())
        return [
            (span, b"\n".join(lines[slice(*divmod(span, _RADIX))]))
            for span in spans.as_py()
        ]

    @arrow_udf(from_arrow_type(_CHUNK_BYTES_TYPE))
    def extract_chunks(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(
            map(extract_row, texts, spans), _CHUNK_BYTES_TYPE, size=len(texts)
        )

    return extract_chunks(to_utf8("text"), "spans")


def _remove_duplicate_lines() -> Column:
    """Remove the ``repeated`` lines from ``text``. Texts without duplicates never leave the JVM."""

    def clean_row(text: pa.Scalar, line_indices: pa.Scalar) -> bytes | None:
        return (
            remove_lines(text.as_py(), set(line_indices.as_py()))
            if text.is_valid
            else None
        )

    @arrow_udf("string")
    def remove_duplicate_lines(texts: pa.Array, line_indices: pa.Array) -> pa.Array:
        return pa.array(
            map(clean_row, texts, line_indices), pa.string(), size=len(texts)
        )

    affected_text = when(col("repeated").isNotNull(), to_utf8("text"))
    return coalesce(remove_duplicate_lines(affected_text, "repeated"), "text")


def _with_candidate_spans(documents: DataFrame, config: ChunkingConfig) -> DataFrame:
    """Materialize the rows with the ``spans`` of chunks whose hash is not unique (null if there are none)."""
    chunks = scratch_table(documents.select(*KEY_COLUMNS, inline(_hash_chunks(config))))
    dup_hashes = scratch_table(
        chunks.groupBy("hash").agg(count("*").alias("n")).where("n > 1")
    )
    spans = scratch_table(
        salted_lookup(
            chunks,
            dup_hashes.drop("n"),
            ["hash"],
            find_hot_keys_from_counts(dup_hashes, ["hash"], "n"),
        )
        .groupBy(*KEY_COLUMNS)
        .agg(collect_set("span").alias("spans"))
    )
    discard(chunks, dup_hashes)
    with_spans = scratch_table(documents.join(spans, KEY_COLUMNS, "left"), bulky=True)
    discard(spans)
    return with_spans


def _find_duplicate_lines(candidates: DataFrame) -> DataFrame:
    """Return each document's ``repeated`` line indices: those in a chunk identical to an earlier chunk.

    Chunks are grouped by their bytes; the hash only speeds up the sort. Partial aggregation reduces each
    task's copies of a chunk to one row before the shuffle, so frequent chunks do not cause skew.
    """
    first_occurrences = (
        candidates.select(*KEY_COLUMNS, inline(_extract_chunks()))
        .groupBy(xxhash64("chunk"), "chunk")
        .agg(F.min(struct(*KEY_COLUMNS, "span")).alias("first"))
        .select("first.*")
        .groupBy(*KEY_COLUMNS)
        .agg(collect_list("span").alias("firsts"))
    )
    dup_spans = array_except("spans", coalesce("firsts", array()))
    line_indices = transform(
        dup_spans,
        lambda span: sequence(integer_divide(span, _RADIX), span % _RADIX - 1),
    )
    return (
        candidates.select(*KEY_COLUMNS, "spans")
        .dropDuplicates(KEY_COLUMNS)
        .join(first_occurrences, KEY_COLUMNS, "left")
        .where("firsts IS NULL OR size(firsts) < size(spans)")
        .select(*KEY_COLUMNS, array_distinct(flatten(line_indices)).alias("repeated"))
    )


def remove_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Remove chunks from each ``text`` that already occur earlier in it or in an earlier document.

    Every row is returned, with ``n_removed_lines`` and ``n_removed_bytes`` added. Chunks are matched on
    the original input, ignoring blank lines, and the first occurrence of any line in the corpus is kept.
    A fully duplicated text becomes empty. Null texts and texts too short to form a chunk are unchanged.
    See :mod:`.documents` for the handling of duplicate rows, null ids and other columns.
    """
    view = IsolatedColumnView(documents, "doc_id", "text")
    with freeing_shuffles(documents.sparkSession):
        with_spans = _with_candidate_spans(with_document_key(view.rows), config)
        candidates = with_spans.where("spans IS NOT NULL")
        dup_lines = scratch_table(_find_duplicate_lines(candidates))

    metrics = {
        "n_removed_lines": size(coalesce("repeated", array())).cast("long"),
        "n_removed_bytes": (length(to_utf8("text")) - length(to_utf8("rest"))).cast(
            "long"
        ),
    }
    deduplicated = with_columns_once(
        candidates.join(dup_lines, KEY_COLUMNS, "left"), rest=_remove_duplicate_lines()
    )
    cleaned = deduplicated.withColumns({**metrics, "text": col("rest")})
    unchanged = with_spans.where("spans IS NULL").withColumns(
        dict.fromkeys(metrics, lit(0))
    )
    return view.restore(cleaned, *metrics).union(view.restore(unchanged, *metrics))


def drop_repeated_chunks(
    documents: DataFrame, config: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Apply :func:`remove_repeated_chunks`, drop the rows it empties, and keep only the input columns."""
    view = IsolatedColumnView(documents, "doc_id", "text")
    cleaned = remove_repeated_chunks(view.rows, config)
    return view.restore(cleaned.where("n_removed_lines = 0 OR text <> ''"))
