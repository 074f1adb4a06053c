"""Language profiles: the character class and common word frequencies of typical prose."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
)

from airledger.llm.documents import bind, text_or_empty
from airledger.operators.ordering import top_per_group
from airledger.runtime import with_columns_once

# Most frequent first: each class is counted by stripping it from the text left by the previous classes.
_CLASS_PATTERNS = {
    "letter": r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+",
    "space": r"[\s\p{Z}]+",
    "capital": r"[\p{Lu}\p{Lt}]+",
    "punctuation": r"""[.,;:'"()\p{Pd}\p{Pi}\p{Pf}。、，]+""",
    "digit": r"\p{N}+",
}
CHARACTER_CLASSES = (*_CLASS_PATTERNS, "symbol")


@dataclass(frozen=True)
class LanguageProfile:
    """Relative frequencies of ``CHARACTER_CLASSES`` among characters, and of common words among terms."""

    name: str
    class_shares: Sequence[float]
    word_shares: Mapping[str, float]


def count_character_classes(text: Column | str) -> Column:
    """Return an array with the number of code points in each of the ``CHARACTER_CLASSES``."""

    def count_matches(chars: Column, patterns: Sequence[str]) -> Column:
        if not patterns:
            return array(length(chars))
        return bind(
            regexp_replace(chars, patterns[0], ""),
            lambda rest: concat(
                array(length(chars) - length(rest)), count_matches(rest, patterns[1:])
            ),
        )

    return count_matches(text_or_empty(text), list(_CLASS_PATTERNS.values()))


def extract_terms(text: Column | str) -> Column:
    """Tokenize text into lowercase runs of letters."""
    return regexp_extract_all(lower(text_or_empty(text)), lit(r"[\p{L}\p{M}]+"), 0)


def _build_zipf_profile(name: str, top_words: str) -> LanguageProfile:
    """Build a Latin-script profile with Zipf-Mandelbrot word frequencies of ``0.1 / (rank + 0.7)``."""
    word_shares = {
        word: 0.1 / (rank + 0.7) for rank, word in enumerate(top_words.split(), 1)
    }
    return LanguageProfile(
        name, (0.775, 0.165, 0.025, 0.028, 0.005, 0.002), word_shares
    )


# The 20 most common words of each language, in descending order of frequency.
LANGUAGE_PROFILES = (
    _build_zipf_profile(
        "en", "the of and to a in is that it for was on with as be by this are at from"
    ),
    _build_zipf_profile(
        "de",
        "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als",
    ),
    _build_zipf_profile(
        "fr",
        "de la le et les des en un du une que est pour qui dans par sur au pas avec",
    ),
    _build_zipf_profile(
        "es", "de la que el en y los se del las un por con no una su para es al lo"
    ),
)


def fit_language_profiles(
    documents: DataFrame, languages: Sequence[str], n_words: int = 20
) -> list[LanguageProfile]:
    """Fit a profile for each of ``languages`` from all trusted ``documents`` with that ``lang`` label.

    Languages with no letters in the input are omitted.
    """
    texts = documents.filter(col("lang").isin(list(languages))).select("lang", "text")
    class_sums = [F.sum(col("classes")[i]) for i in range(len(CHARACTER_CLASSES))]
    totals = (
        with_columns_once(
            texts,
            classes=count_character_classes("text"),
            n_terms=size(extract_terms("text")),
        )
        .groupBy("lang")
        .agg(array(*class_sums), F.sum("n_terms"))
        .collect()
    )
    term_counts = (
        texts.select("lang", explode(extract_terms("text")).alias("term"))
        .groupBy("lang", "term")
        .count()
    )
    top_terms = top_per_group(
        term_counts, ["lang"], [desc("count"), "term"], n_words, "rank"
    ).collect()
    top_terms.sort(key=lambda row: row["rank"])
    return [
        LanguageProfile(
            language,
            tuple(n / sum(class_counts) for n in class_counts),
            {
                row["term"]: row["count"] / n_terms
                for row in top_terms
                if row["lang"] == language
            },
        )
        for language, class_counts, n_terms in sorted(totals)
        if n_terms
    ]
