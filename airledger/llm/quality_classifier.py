"""Train a quality classifier on labelled examples and score each document using all of its passages."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, avg, broadcast, col, length, lit, xxhash64
from pyspark.sql.pandas.types import from_arrow_type

from airledger.llm.attention import Network, train
from airledger.llm.documents import IsolatedColumnView, to_utf8, with_document_key
from airledger.llm.passages import (
    N_FEATURES,
    Passages,
    split_passages,
    extract_passage_features,
)
from airledger.llm.ragged import flatten_binary_array, iter_batch_ranges
from airledger.runtime import create_small_df, with_columns_once

_PASSAGES_PER_BATCH = 512
_MODEL_SCHEMA = (
    "layer STRING, shape ARRAY<INT>, weights ARRAY<DOUBLE>, passage_bytes INT"
)
_SCORE_TYPE = pa.struct(
    {
        "score": pa.float64(),
        "n_passages": pa.int64(),
        "key_passage": pa.int64(),
        "key_weight": pa.float64(),
    }
)


@dataclass(frozen=True)
class TrainingConfig:
    """Training sample limits and model hyperparameters.

    The sample holds at most ``max_documents`` untruncated texts, up to ``max_text_bytes`` each and
    ``max_bytes`` in total. These limits do not apply to scoring.
    """

    max_documents: int = 4000
    max_text_bytes: int = 512 << 10
    max_bytes: int = 16 << 20
    passage_bytes: int = 512
    steps: int = 1500
    seed: int = 0


def _batch_bounds(bounds: np.ndarray) -> list[np.ndarray]:
    return [
        bounds[i : i + _PASSAGES_PER_BATCH + 1]
        for i in range(0, len(bounds) - 1, _PASSAGES_PER_BATCH)
    ]


@dataclass(frozen=True)
class QualityModel:
    """A trained network and the passage length used to train it."""

    network: Network
    passage_bytes: int

    def save(self, spark: SparkSession, path: str) -> None:
        """Write one row per layer to a new Parquet directory, so later jobs can score without labels."""
        rows = [
            (layer, weights.shape, weights.ravel().tolist(), self.passage_bytes)
            for layer, weights in self.network._asdict().items()
        ]
        create_small_df(spark, rows, _MODEL_SCHEMA).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "QualityModel":
        """Load a model written by :meth:`save`."""
        rows = spark.read.schema(_MODEL_SCHEMA).parquet(path).collect()
        layers = {
            row["layer"]: np.reshape(row["weights"], row["shape"]) for row in rows
        }
        return cls(Network(**layers), rows[0]["passage_bytes"])

    def _score_bags(self, passages: Passages, start: int, stop: int) -> pa.Array:
        bounds = passages.bounds[passages.bags[start] : passages.bags[stop] + 1]
        bag_offsets = passages.bags[start : stop + 1] - passages.bags[start]
        hidden = [
            self.network.encode(extract_passage_features(passages.data, batch))
            for batch in _batch_bounds(bounds)
        ]
        pooled = self.network.pool(np.concatenate(hidden), bag_offsets)
        # Round off floating-point noise that depends on a row's position in the matrix multiplication.
        attention = pooled.attention.round(9)
        bag_sizes = np.diff(bag_offsets)
        top_passages = np.lexsort(
            (-attention, np.repeat(np.arange(len(bag_sizes)), bag_sizes))
        )[bag_offsets[:-1]]
        columns = [
            pooled.scores.round(9),
            bag_sizes,
            top_passages - bag_offsets[:-1],
            attention[top_passages],
        ]
        return pa.StructArray.from_arrays(columns, fields=list(_SCORE_TYPE))

    def score(self, texts: pa.Array) -> pa.Array:
        """Score an array of UTF-8 texts in batches of a few hundred passages."""
        passages = split_passages(*flatten_binary_array(texts), self.passage_bytes)
        scored = [
            self._score_bags(passages, *batch)
            for batch in iter_batch_ranges(passages.bags, _PASSAGES_PER_BATCH)
        ]
        return pa.chunked_array(scored, _SCORE_TYPE).combine_chunks()


def _sample_training_data(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig
) -> pa.Table:
    """Return ``data`` and ``label`` for a seeded random sample of labelled documents."""
    sort_key = xxhash64("doc_hash", lit(config.seed)).alias("draw")
    texts = with_document_key(documents.select("doc_id", "text")).select(
        "doc_id", sort_key, to_utf8("text").alias("data")
    )
    mean_labels = (
        labels.groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .dropna()
    )
    candidates = texts.select("doc_id", "draw", length("data").alias("size")).join(
        mean_labels, "doc_id"
    )

    sampled_labels = {}
    remaining_bytes = config.max_bytes
    for row in (
        candidates.distinct().orderBy("draw").limit(config.max_documents).collect()
    ):
        if row["size"] <= min(remaining_bytes, config.max_text_bytes):
            sampled_labels[row["doc_id"], row["draw"]] = row["label"]
            remaining_bytes -= row["size"]
    rows = [(*key, label) for key, label in sampled_labels.items()]
    sample = create_small_df(
        documents.sparkSession, rows, "doc_id BIGINT, draw BIGINT, label DOUBLE"
    )
    return (
        texts.join(broadcast(sample), ["doc_id", "draw"])
        .distinct()
        .toArrow()
        .sort_by("draw")
    )


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Train a quality classifier on ``labels`` (``doc_id`` and a ``label`` of 0 or 1).

    Null ids and null labels are ignored, multiple labels for an id are averaged, and documents are
    deduplicated. With no labelled documents, the model scores everything 0.5. Training is deterministic
    regardless of input partitioning.
    """
    sample = _sample_training_data(documents, labels, config)
    passages = split_passages(
        *flatten_binary_array(sample["data"].combine_chunks()), config.passage_bytes
    )
    batches = [
        np.float32(extract_passage_features(passages.data, bounds))
        for bounds in _batch_bounds(passages.bounds)
    ]
    features = np.concatenate([np.empty((0, N_FEATURES), np.float32), *batches])
    network = train(
        features, passages.bags, sample["label"].to_numpy(), config.steps, config.seed
    )
    return QualityModel(network, config.passage_bytes)


def score_documents(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` to each row: the probability that its full ``text`` is high quality.

    Also adds ``n_passages``, ``key_passage`` (zero-based index of the highest-attention passage, the
    first if tied) and ``key_weight`` (its attention weight). The score depends only on the text, so
    identical texts get the same score. A null or empty text is scored as one empty passage. Existing
    columns with these names are replaced.
    """

    @arrow_udf(from_arrow_type(_SCORE_TYPE))
    def score_texts(texts: pa.Array) -> pa.Array:
        return model.score(texts)

    view = IsolatedColumnView(documents, "text")
    scored = with_columns_once(view.rows, scored=score_texts(to_utf8("text"))).select(
        "*", "scored.*"
    )
    return view.restore(scored, *_SCORE_TYPE.names)
