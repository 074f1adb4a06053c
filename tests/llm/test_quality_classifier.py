import random

import numpy as np
import pyarrow as pa
import pytest

from airledger.llm.attention import Network
from airledger.llm.passages import split_passages, extract_passage_features
from airledger.llm.quality_classifier import (
    QualityModel,
    TrainingConfig,
    fit_quality_model,
    score_documents,
)
from airledger.llm.ragged import flatten_binary_array
from airledger.runtime import create_small_df
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id BIGINT, label INT"
TRAINING = TrainingConfig(passage_bytes=128, steps=400)


def generate_passages(seed: int, n_passages: int, bad_index: int | None) -> str:
    """Generate exactly ``n_passages`` passages of prose, uppercasing the one at ``bad_index`` if given."""
    text = generate_prose(seed, 40 * n_passages)
    passages = [text[128 * i :][:128] for i in range(n_passages)]
    return "".join(
        passage.upper() if i == bad_index else passage
        for i, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def examples(spark):
    rng = random.Random(1)
    texts = [
        generate_passages(n, 10, rng.randrange(10) if n % 2 else None)
        for n in range(200)
    ]
    return make_documents(spark, texts), create_small_df(
        spark, [(n, 1 - n % 2) for n in range(200)], LABEL_SCHEMA
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_quality_model(*examples, TRAINING)


def test_passages_cover_each_text_and_are_featurized_independently():
    texts = [
        (text or "").encode() for text in [*EDGE_CASE_TEXTS, generate_prose(1, 200), ""]
    ]
    data, offsets, bag_offsets = split_passages(
        *flatten_binary_array(pa.array(texts)), 50
    )
    passages = [
        data[start:stop].tobytes()
        for start, stop in zip(offsets, offsets[1:], strict=False)
    ]
    assert [
        b"".join(passages[start:stop])
        for start, stop in zip(bag_offsets, bag_offsets[1:], strict=False)
    ] == texts
    assert max(map(len, passages)) <= 50
    expected = [
        extract_passage_features(
            np.frombuffer(passage, np.uint8), np.array([0, len(passage)])
        )
        for passage in passages
    ]
    assert np.array_equal(
        extract_passage_features(data, offsets), np.concatenate(expected)
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = Network(
        *[rng.normal(0, 0.5, weights.shape) for weights in Network.untrained(5, rng)]
    )
    features = rng.normal(size=(7, 5))
    bag_offsets = np.array([0, 1, 4, 7])
    labels = np.array([1.0, 0.0, 1.0])

    def compute_loss(weights):
        scores = weights.pool(weights.encode(features), bag_offsets).scores
        return -np.mean(np.log(np.where(labels, scores, 1 - scores)))

    for name, gradient in (
        network.gradient(features, bag_offsets, labels)._asdict().items()
    ):
        delta = rng.normal(0, 1e-6, gradient.shape)
        plus, minus = (
            network._replace(**{name: getattr(network, name) + sign * delta})
            for sign in (1, -1)
        )
        assert (compute_loss(plus) - compute_loss(minus)) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-4
        )


def test_attention_identifies_bad_passage_in_unseen_documents(spark, model):
    cases = [
        (n, bad_index) for n in (3, 10, 40) for bad_index in (None, 0, n // 2, n - 1)
    ]
    texts = [generate_passages(1000 + i, *case) for i, case in enumerate(cases)]
    scores_df = score_documents(make_documents(spark, texts), model)
    rows = collect_sorted_rows(
        scores_df, "doc_id", "score", "n_passages", "key_passage"
    )
    for (n_passages, bad_index), (_, score, actual_count, key_passage) in zip(
        cases, rows, strict=True
    ):
        assert actual_count == n_passages
        assert (
            score > 0.9
            if bad_index is None
            else (score < 0.3 and key_passage == bad_index)
        )


def test_training_ignores_partitioning_duplicates_and_unusable_labels(
    spark, examples, model
):
    documents, labels = examples
    documents = documents.union(documents).union(
        table(spark, [(None, "no id"), (777, "no label")])
    )
    labels = labels.union(
        create_small_df(spark, [(None, 0), (777, None), (888, 0)], LABEL_SCHEMA)
    )
    retrained = fit_quality_model(
        with_conflicting_columns(documents.repartition(5)), labels, TRAINING
    )
    assert all(
        np.array_equal(a, b)
        for a, b in zip(retrained.network, model.network, strict=True)
    )


def test_scores_are_in_range_and_depend_only_on_text(spark, model):
    texts = [*EDGE_CASE_TEXTS, generate_prose(1, 100_000)]
    rows = score_documents(
        with_conflicting_columns(make_documents(spark, texts + texts[::-1])), model
    ).collect()
    assert all(0 <= row.score <= 1 for row in rows)
    assert len({(row.text or "", row.score) for row in rows}) == len(texts) - 1
    assert_columns_preserved(rows)


def test_score_is_one_half_without_training_examples(spark, examples):
    for untrained in (
        fit_quality_model(table(spark, []), examples[1]),
        fit_quality_model(*examples, TrainingConfig(max_bytes=1000)),
    ):
        assert collect_sorted_rows(
            score_documents(make_documents(spark, ["x"]), untrained), "score"
        ) == [(0.5,)]
    assert collect_sorted_rows(score_documents(table(spark, []), untrained)) == []


def test_training_batch_size_is_bounded_for_long_documents(spark, monkeypatch):
    original_gradient = Network.gradient
    batch_sizes = []

    def gradient_spy(network, features, *args):
        batch_sizes.append(len(features))
        return original_gradient(network, features, *args)

    monkeypatch.setattr(Network, "gradient", gradient_spy)
    documents = make_documents(spark, ["x " * 100_000, "Y" * 200_000, "z" * 5_000_000])
    fit_quality_model(
        documents,
        create_small_df(spark, [(0, 1), (1, 0), (2, 0)], LABEL_SCHEMA),
        TrainingConfig(steps=20),
    )
    assert max(batch_sizes) < 1500


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    model.save(spark, f"{tmp_path}/model")
    texts = pa.array([generate_passages(n, 5, n % 7).encode() for n in range(20)])
    assert QualityModel.load(spark, f"{tmp_path}/model").score(texts) == model.score(
        texts
    )
