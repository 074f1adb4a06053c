import math
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from airledger.llm.languages import (
    LANGUAGE_PROFILES,
    LanguageProfile,
    count_character_classes,
    fit_language_profiles,
)
from airledger.llm.quality_rules import (
    BASE_COUNTS,
    QualityThresholds,
    jensen_shannon,
    evaluate_quality_rules,
    filter_by_quality_rules,
)
from airledger.runtime import create_small_df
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


def reference_counts(text):
    tokens = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = [tuple(tokens[i : i + 3]) for i in range(len(tokens) - 2)]
    trigram_counts = Counter(trigrams)
    repeated = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for offset in range(3)
    }
    symbols = re.findall("[#*$%&|<>]", text or "")
    return (
        len(tokens),
        len("".join(tokens)),
        len(symbols),
        len(lines) - len(set(lines)),
        len(repeated),
    )


FRAGMENTS = st.sampled_from(["a", "b", "é😀", "<#", " ", " ", "\n", "\r", "\xa0"])
TEXTS = st.lists(FRAGMENTS, max_size=60).map("".join)


@settings(max_examples=3)
@given(st.lists(TEXTS, min_size=80, max_size=80))
def test_base_counts_match_reference_implementation(spark, generated_texts):
    texts = [
        *generated_texts,
        *EDGE_CASE_TEXTS,
        generate_prose(1, 60_000),
        "again and " * 20_000,
    ]
    actual = collect_sorted_rows(
        evaluate_quality_rules(make_documents(spark, texts)), "doc_id", *BASE_COUNTS
    )
    assert actual == [
        (doc_id, *reference_counts(text)) for doc_id, text in enumerate(texts)
    ]


def test_base_rules_require_fifty_words_and_at_most_half_repeated(spark):
    words = split_words(generate_prose(1, 60))
    texts = [words[:49], words[:50], words[:45] + words[:15], words[:44] + words[:15]]
    result_df = evaluate_quality_rules(make_documents(spark, map(" ".join, texts)))
    assert collect_sorted_rows(
        result_df,
        "doc_id",
        "n_words",
        "n_repeat_words",
        "base_failed",
        "kept",
        "reason",
    ) == [
        (0, 49, 0, True, False, "too_short"),
        (1, 50, 0, False, True, None),
        (2, 60, 30, False, True, None),
        (3, 59, 30, True, False, "repetitive"),
    ]


def test_counts_characters_by_class(spark):
    counts_df = make_documents(spark, ["aé漢 \n\xa0ÉZ.,—«7²#😀\x00", None]).select(
        "doc_id", count_character_classes("text")
    )
    assert collect_sorted_rows(counts_df) == [(0, [3, 3, 2, 4, 2, 3]), (1, [0] * 6)]


def test_jensen_shannon_distance_matches_definition(spark):
    def entropy(probabilities):
        return -sum(p * math.log2(p) for p in probabilities if p)

    samples = [[2, 2, 0], [0, 0, 7], [30, 10, 60], [0, 0, 0]]
    counts_df = create_small_df(spark, enumerate(samples), "at INT, counts ARRAY<INT>")
    distances_df = counts_df.select(
        "at", jensen_shannon(col("counts"), [0.5, 0.5, 0])["distance"]
    )
    divergence = entropy([0.4, 0.3, 0.3]) - (entropy([0.3, 0.1, 0.6]) + 1) / 2
    assert [distance for _, distance in collect_sorted_rows(distances_df)] == [
        0,
        1,
        pytest.approx(math.sqrt(divergence)),
        None,
    ]


def test_accepts_prose_across_languages_and_lengths(spark):
    cases = [
        (language, n_words)
        for language in LANGUAGE_PROFILES
        for n_words in [50, 51, 60, 80, 300, 5000]
    ]
    result_df = evaluate_quality_rules(
        make_documents(spark, [generate_prose(n, n, language) for language, n in cases])
    )
    rows = collect_sorted_rows(result_df, "doc_id", "kept", "nearest_language")
    for (language, n_words), (_, passed, nearest_language) in zip(
        cases, rows, strict=True
    ):
        assert passed
        assert nearest_language == language.name or n_words < 300


def test_rejects_non_prose_unless_below_minimum_sample_size(spark):
    tokens = split_words(generate_prose(1, 400))
    non_prose = [
        " ".join(tokens).upper(),
        " | ".join(tokens),
        " ".join(f"{word}###" for word in tokens),
        " ".join(map(str, range(1000, 1400))),
        " ".join(word for word in tokens if len(word) > 5),
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            evaluate_quality_rules(make_documents(spark, non_prose)), "doc_id", "reason"
        )
    ]
    assert reasons == ["character_classes"] * 4 + ["common_words"]
    assert (
        filter_by_quality_rules(
            make_documents(spark, non_prose),
            limits=QualityThresholds(min_characters=9999, min_terms=999),
        ).count()
        == 5
    )


def test_fits_profile_for_new_language(spark):
    # A synthetic language.
    new_language = LanguageProfile("xx", (), {"ka": 0.15, "zu": 0.1, "mi": 0.1})
    documents = make_documents(
        spark, [generate_prose(n, 300, new_language) for n in range(20)]
    ).withColumn("lang", lit("xx"))
    [fitted] = fit_language_profiles(documents, ["xx", "absent"], n_words=3)
    assert fitted.word_shares == pytest.approx(new_language.word_shares, abs=0.02)
    assert sum(fitted.class_shares) == pytest.approx(1)
    assert filter_by_quality_rules(documents, LANGUAGE_PROFILES[:1]).count() == 0
    assert (
        filter_by_quality_rules(documents, [LANGUAGE_PROFILES[0], fitted]).count() == 20
    )


def test_handles_edge_cases_and_preserves_input_columns(spark):
    rows = [
        (None, generate_prose(1, 80)),
        (None, generate_prose(1, 80)),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    documents = with_conflicting_columns(table(spark, rows)).withColumn(
        "kept", lit("own value")
    )
    valid_rows = filter_by_quality_rules(documents).collect()
    assert [(row.doc_id, row.kept) for row in valid_rows] == [(None, "own value")] * 2
    assert_columns_preserved(valid_rows)
    null_text_df = evaluate_quality_rules(make_documents(spark, [None])).drop(
        "doc_id", "text", "source"
    )
    assert collect_sorted_rows(null_text_df) == [
        (0, 0, 0, 0, 0, True, False, "too_short", None, None, None)
    ]
    assert collect_sorted_rows(evaluate_quality_rules(table(spark, []))) == []
