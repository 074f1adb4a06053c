"""Reject documents that are too short, too repetitive, or unlike prose in any known language.

A text's character class and common word histograms are compared with each language profile using the
Jensen-Shannon distance, which ranges from 0 (identical) to 1 (disjoint). All metrics are computed
per row, so there is no shuffle.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_min,
    array_remove,
    col,
    concat,
    concat_ws,
    flatten,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_count,
    sequence,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from airledger.llm.documents import (
    WORD_PATTERN,
    IsolatedColumnView,
    bind,
    index_range,
    text_or_empty,
    split_words,
)
from airledger.llm.languages import (
    LANGUAGE_PROFILES,
    LanguageProfile,
    count_character_classes,
    extract_terms,
)
from airledger.runtime import with_columns_once

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_WINDOW_WORDS = 3


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for rejecting a document.

    A document fails the base rules if it has fewer than ``min_words`` words, or more than
    ``max_repeat_percent`` of them in repeated n-grams. The histogram checks apply only to samples of at
    least ``min_characters`` or ``min_terms``, and use a distance corrected for the sampling noise
    expected at that sample size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_characters: int = 100
    max_class_distance: float = 0.18
    min_terms: int = 50
    max_word_distance: float = 0.32


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return bind(lines, lambda arr: F.size(arr) - F.size(array_distinct(arr)))


def _count_repeated_ngram_words(tokens: Column) -> Column:
    """Count the words covered by trigrams that occur more than once in the text."""
    starts = index_range(F.size(tokens) - (_WINDOW_WORDS - 1))

    def ngram_at(start: Column) -> list[Column]:
        return [tokens[start + offset] for offset in range(_WINDOW_WORDS)]

    def count_covered_words(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["words"].isin(
                get(sorted_ngrams, i - 1)["words"], get(sorted_ngrams, i + 1)["words"]
            )

        def word_positions(entry: Column) -> Column:
            return sequence(entry["start"], entry["start"] + (_WINDOW_WORDS - 1))

        return F.size(
            array_distinct(
                flatten(
                    transform(F.filter(sorted_ngrams, is_duplicate), word_positions)
                )
            )
        )

    def build_entry(start: Column) -> Column:
        return struct(
            concat_ws(" ", *ngram_at(start)).alias("words"), start.alias("start")
        )

    # Distinct hashes imply distinct n-grams, so most texts can skip the sort.
    hashes = transform(starts, lambda start: xxhash64(*ngram_at(start)))
    all_distinct = F.size(array_distinct(hashes)) > F.size(tokens) - _WINDOW_WORDS
    return when(all_distinct, 0).otherwise(
        bind(sort_array(transform(starts, build_entry)), count_covered_words)
    )


def compute_base_counts(text: Column | str) -> Column:
    """Return a struct of the ``BASE_COUNTS`` metrics.

    The fields count words, code points in words, the symbols ``#*$%&|<>``, lines that contain a word and
    duplicate an earlier line, and words in repeated n-grams (including first occurrences).
    """
    text = text_or_empty(text)

    def build_counts(tokens: Column) -> Column:
        values = (
            F.size(tokens),
            length(concat_ws("", tokens)),
            regexp_count(text, lit(_SYMBOL_PATTERN)),
            _count_duplicate_lines(text),
            _count_repeated_ngram_words(tokens),
        )
        fields = zip(BASE_COUNTS, values, strict=True)
        return struct(*[value.cast("long").alias(name) for name, value in fields])

    return bind(split_words(text), build_counts)


def jensen_shannon(counts: Column, reference_probs: Sequence[float]) -> Column:
    """Compute the Jensen-Shannon distance between an array of counts and a reference distribution.

    Returns a struct of the sample ``size``, the ``distance``, and ``excess``: the distance after
    subtracting the divergence expected from sampling noise, ``(bins - 1) / (8 size ln 2)``. Both
    distances are null for an empty sample.
    """

    def kl_term(p: Column, q: Column) -> Column:
        return when(p > 0, p * log2(2 * p / (p + q))).otherwise(0.0)

    def array_sum(values: Column) -> Column:
        return aggregate(values, lit(0.0), lambda acc, x: acc + x)

    def compute_distances(observed: Column, size: Column) -> Column:
        def bin_divergence(count: Column, prob: Column) -> Column:
            return (kl_term(count / size, prob) + kl_term(prob, count / size)) / 2

        def to_distance(divergence: Column) -> Column:
            return when(size > 0, sqrt(greatest(divergence, lit(0.0))))

        sampling_bias = (len(reference_probs) - 1) / (8 * log(2) * size)
        return bind(
            when(
                size > 0,
                array_sum(
                    zip_with(
                        observed,
                        lit([float(p) for p in reference_probs]),
                        bin_divergence,
                    )
                ),
            ),
            lambda jsd: struct(
                to_distance(jsd - sampling_bias).alias("excess"),
                to_distance(jsd).alias("distance"),
                size.alias("size"),
            ),
        )

    return bind(
        counts,
        lambda observed: bind(
            array_sum(observed), lambda size: compute_distances(observed, size)
        ),
    )


def _compare_to_profiles(
    text: Column | str, languages: Sequence[LanguageProfile]
) -> Column:
    """Return an array with one struct per ``language``, holding the text's ``words`` and ``classes`` distances."""
    vocabulary = sorted(
        {word for language in languages for word in language.word_shares}
    )

    def compute_stats(terms: Column) -> Column:
        common_terms = F.filter(terms, lambda term: term.isin(vocabulary))
        return struct(
            F.size(terms).alias("n"),
            common_terms.alias("common"),
            count_character_classes(text).alias("classes"),
        )

    def compare(stats: Column, language: LanguageProfile) -> Column:
        profile_words = list(language.word_shares)
        word_probs = list(language.word_shares.values())

        def build_histogram(matches: Column) -> Column:
            n_matches = F.size(matches)
            counts = transform(
                lit(profile_words),
                lambda word: n_matches - F.size(array_remove(matches, word)),
            )
            return concat(counts, array(stats["n"] - n_matches))

        word_counts = bind(
            F.filter(stats["common"], lambda term: term.isin(profile_words)),
            build_histogram,
        )
        return struct(
            jensen_shannon(
                word_counts, [*word_probs, max(0.0, 1 - sum(word_probs))]
            ).alias("words"),
            jensen_shannon(stats["classes"], language.class_shares).alias("classes"),
            lit(language.name).alias("language"),
        )

    return bind(
        bind(extract_terms(text), compute_stats),
        lambda stats: array(*[compare(stats, lang) for lang in languages]),
    )


def evaluate_quality_rules(
    documents: DataFrame,
    languages: Sequence[LanguageProfile] = LANGUAGE_PROFILES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Add the ``BASE_COUNTS``, ``base_failed``, ``kept`` and diagnostic columns to each row.

    The diagnostics are ``nearest_language`` (by common words; ties broken by character classes, then name),
    the ``class_distance`` and ``word_distance`` to it, and the rejection ``reason``. Only ``text`` is
    read, so a wrong or null language label has no effect and duplicate rows get the same result. A
    null or empty text has zero counts and null distances, and is rejected as too short. Existing
    columns with these names are replaced.
    """
    if not languages:
        raise ValueError("documents must be compared with at least one language")
    view = IsolatedColumnView(documents, "text")
    metrics = with_columns_once(
        view.rows,
        base=compute_base_counts("text"),
        nearest=array_min(_compare_to_profiles("text", languages)),
    ).select("*", "base.*", "nearest.*")

    too_short = col("n_words") < limits.min_words
    repetitive = 100 * col("n_repeat_words") > limits.max_repeat_percent * col(
        "n_words"
    )

    def exceeds_distance(col_name: str, min_size: int, max_distance: float) -> Column:
        return (col(col_name)["size"] >= min_size) & (
            col(col_name)["excess"] > max_distance
        )

    reason = (
        when(too_short, "too_short")
        .when(repetitive, "repetitive")
        .when(
            exceeds_distance(
                "classes", limits.min_characters, limits.max_class_distance
            ),
            "character_classes",
        )
        .when(
            exceeds_distance("words", limits.min_terms, limits.max_word_distance),
            "common_words",
        )
    )
    result_columns = {
        "base_failed": too_short | repetitive,
        "kept": reason.isNull(),
        "reason": reason,
        "nearest_language": when(col("words.size") > 0, col("language")),
        "class_distance": col("classes.distance"),
        "word_distance": col("words.distance"),
    }
    return view.restore(
        metrics.withColumns(result_columns), *BASE_COUNTS, *result_columns
    )


def filter_by_quality_rules(
    documents: DataFrame,
    languages: Sequence[LanguageProfile] = LANGUAGE_PROFILES,
    limits: QualityThresholds = QualityThresholds(),
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality_rules`, with only the input columns."""
    view = IsolatedColumnView(documents, "text")
    return view.restore(
        evaluate_quality_rules(view.rows, languages, limits).filter("kept")
    )
