"""Pack documents into as few training sequences as possible, splitting only those that are too long.

A single plan is built for the corpus from its histogram of piece lengths: dominant sets are fixed
first, and best-fit decreasing packs the rest. Pieces are then joined to the plan by length and rank.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
    xxhash64,
)

from airledger.llm.documents import IsolatedColumnView, integer_divide
from airledger.llm.packing_plan import Placement, plan_packing
from airledger.llm.tokens import TokenizerConfig, tokenize_documents
from airledger.operators.ordering import assign_sequence
from airledger.runtime import scratch_table, create_small_df


def _build_placement_table(pieces: DataFrame, capacity: int) -> DataFrame:
    """Build one row per placement with the ``first_rank`` and ``last_rank`` of its pieces, longest first."""
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    rows, rank = [], 0
    for placement in sorted(plan_packing(histogram, capacity), key=lambda p: -p.length):
        n_pieces = placement.n_sequences * placement.per_sequence
        rows.append((*placement, rank, rank + n_pieces - 1))
        rank += n_pieces
    schema = ", ".join(
        f"{name} BIGINT" for name in (*Placement._fields, "first_rank", "last_rank")
    )
    return create_small_df(pieces.sparkSession, rows, schema)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` (contiguous from 0) to rows of ``doc_id``, ``piece`` and ``length``.

    Pieces of equal length are ordered by a hash of id and piece, so the result is deterministic. Duplicate
    rows are placed separately, and ids may be null. Raises ``ValueError`` if a length is null or not between
    1 and ``capacity``. Other columns pass through unless their names collide with the added ones.
    """
    view = IsolatedColumnView(pieces, "doc_id", "piece", "length")
    materialized = scratch_table(
        view.rows.withColumn("row", monotonically_increasing_id()), bulky=True
    )
    # Small enough to broadcast: a few runs of sequences per length, under sqrt(2 * capacity) lengths per run.
    plan = broadcast(_build_placement_table(materialized, capacity))

    sort_keys = materialized.select(
        "row", "length", xxhash64("doc_id", "piece").alias("draw")
    )
    ranked = assign_sequence(
        sort_keys, [desc("length"), "draw", "row"], "rank", after=-1
    )
    # Assign round-robin within a run so adjacent ranks, such as copies of a document, go to different sequences.
    relative_rank = col("rank") - col("first_rank")
    assignments = (
        ranked.join(plan, "length")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "row",
            (col("first_sequence") + relative_rank % col("n_sequences")).alias(
                "sequence_id"
            ),
            (
                col("first_offset")
                + integer_divide(relative_rank, col("n_sequences")) * col("length")
            ).alias("offset"),
        )
    )
    return view.restore(materialized.join(assignments, "row"), "sequence_id", "offset")


def pack_documents(
    documents: DataFrame, tokenizer_config: TokenizerConfig, capacity: int
) -> DataFrame:
    """Tokenize with :func:`.tokenize_documents` and assign each piece a ``sequence_id`` and ``offset``.

    A null or empty text yields one token, and a long text yields several pieces. Duplicate rows are packed
    separately, ids may be null, other columns are ignored, and empty input yields no pieces.
    """
    return pack_pieces(
        tokenize_documents(documents, tokenizer_config, capacity), capacity
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Aggregate pieces into one row per ``sequence_id`` with ``length``, ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "pieces", lit(b""), lambda acc, piece: concat(acc, piece["ids"])
    )
    return (
        packed.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            "length",
            token_ids.alias("ids"),
            col("pieces.doc_id").alias("doc_ids"),
            col("pieces.offset").alias("offsets"),
        )
    )
