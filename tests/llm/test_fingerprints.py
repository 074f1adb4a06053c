import pytest
from pyspark.sql.functions import col, lit

from airledger.llm import fingerprints
from airledger.llm.fingerprints import (
    fingerprint_documents,
    merge_sketches_by_key,
    sketch,
)
from airledger.runtime import create_small_df, with_columns_once
from tests.helpers import collect_sorted_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_columns_preserved,
    make_documents,
    generate_prose,
    table,
    with_conflicting_columns,
    split_words,
)


def shingles(text):
    tokens = split_words(text)
    return {tuple(tokens[i : i + 5]) for i in range(max(len(tokens) - 4, bool(tokens)))}


def compute_estimates_and_actuals(spark, pairs, k):
    """Yield the estimated and exact Jaccard similarity, containment and distinct count for each pair."""
    pairs_df = create_small_df(
        spark,
        [(i, *pair) for i, pair in enumerate(pairs)],
        "at INT, a STRING, b STRING",
    )
    sketch_a, sketch_b = col("one"), col("other")
    estimates_df = with_columns_once(
        pairs_df, one=sketch("a", k), other=sketch("b", k)
    ).select(
        "at",
        fingerprints.estimate_jaccard(sketch_a, sketch_b, k),
        fingerprints.estimate_containment(sketch_a, sketch_b, k),
        fingerprints.estimate_distinct_shingles(sketch_a, k),
    )
    for (_, *estimated), pair in zip(
        collect_sorted_rows(estimates_df), pairs, strict=True
    ):
        a, b = map(shingles, pair)
        yield estimated, [
            len(a & b) / len(a | b) if a | b else 1,
            len(a & b) / len(a) if a else 1,
            len(a),
        ]


def test_estimates_are_exact_when_all_shingles_fit_in_sketch(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(1, 40),
        generate_prose(1, 40)[:-60],
        generate_prose(1, 40).replace("\n", "  "),
    ]
    for estimated, exact in compute_estimates_and_actuals(
        spark, [(a, b) for a in texts for b in texts], 128
    ):
        assert estimated == pytest.approx(exact)


def test_estimates_for_long_texts_are_within_sampling_error(spark):
    parts = [generate_prose(n, 5000) for n in range(6)]
    pairs = [
        (" ".join(parts[:n]), " ".join(parts[m:]))
        for n, m in [(3, 3), (4, 2), (2, 0), (6, 1), (6, 0)]
    ]
    for (jaccard, containment, count), exact in compute_estimates_and_actuals(
        spark, pairs, 1024
    ):
        assert [jaccard, containment] == pytest.approx(exact[:2], abs=0.05)
        assert count == pytest.approx(exact[2], rel=0.1)


def test_containment_in_much_longer_text_can_be_null(spark):
    [(estimated, _)] = compute_estimates_and_actuals(
        spark, [("just five words right here", generate_prose(1, 50_000))], 16
    )
    assert estimated == [0, None, 1]


def test_merged_sketches_match_full_text_sketch(spark, many_partitions):
    tokens = split_words(generate_prose(1, 3000))
    parts = [(i, " ".join(tokens[i : i + 304]), None) for i in range(0, 3000, 300)]
    sketches_df = fingerprint_documents(
        table(spark, [*parts, *parts[:2], (0, None, "blank")])
    )
    [(full_sketch,)] = collect_sorted_rows(
        fingerprint_documents(make_documents(spark, [" ".join(tokens)])), "sketch"
    )
    assert len(full_sketch) == 128
    assert collect_sorted_rows(merge_sketches_by_key(sketches_df, ["source"])) == [
        (None, full_sketch),
        ("blank", []),
    ]
    partial_sketches = [
        sketch(lit(" ".join(part))) for part in (tokens[:1004], tokens[1000:])
    ]
    assert collect_sorted_rows(
        spark.range(1).select(fingerprints.merge_sketches(*partial_sketches))
    ) == [(full_sketch,)]


def test_sketch_round_trips_through_hex(spark):
    sketches_df = fingerprint_documents(
        with_conflicting_columns(
            make_documents(spark, [*EDGE_CASE_TEXTS, generate_prose(1, 900)])
        )
    )
    decoded = fingerprints.sketch_from_hex(fingerprints.sketch_to_hex(col("sketch")))
    rows = sketches_df.withColumn("back", decoded).collect()
    assert all(row.back == row.sketch == sorted(set(row.sketch)) for row in rows)
    assert_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_rows(
            merge_sketches_by_key(fingerprint_documents(table(spark, [])), ["source"])
        )
        == []
    )
