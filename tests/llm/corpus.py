"""Small synthetic corpora for tests."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from airledger.llm.languages import LANGUAGE_PROFILES, LanguageProfile
from airledger.runtime import create_small_df

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, source STRING"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n\n",
    "one",
    "Two  words\n",
    "no\xa0break em\x85next\x1cfile\x00nul",
    "İSTANBUL ÉCOLE Straße ΟΔΟΣ é ́e 😀😀😀 漢字かな",
    "a a a a a a a",
    "dos\r\nline\r\ndos\r\nline\r\n",
]

# Names that collide with the operators' internal columns or that need quoting.
CONFLICTING_COLUMNS = [
    *"doc_hash doc_order size rate row place bits chunks spans base words".split(),
    *("_carried_3", "_salt", "a.b`c"),
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_prose(
    seed: object, n_words: int, language: LanguageProfile = LANGUAGE_PROFILES[0]
) -> str:
    """Generate one sentence per line from a language's common words mixed with random words."""
    rng = random.Random(str(seed))
    weights = [*language.word_shares.values(), 1 - sum(language.word_shares.values())]
    words = [
        word or "".join(rng.choices("etaoinshrdlu", k=rng.randint(3, 9)))
        for word in rng.choices([*language.word_shares, None], weights, k=n_words)
    ]
    return "\n".join(
        f"{' '.join(words[i : i + 10]).capitalize()}." for i in range(0, n_words, 10)
    )


def table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    return create_small_df(spark, [(*row, None)[:3] for row in rows], DOCUMENT_SCHEMA)


def make_documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, enumerate(texts))


def with_conflicting_columns(documents: DataFrame) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` as map columns, which can be neither hashed nor sorted."""
    return documents.select(
        "*",
        *[create_map(lit(name), lit(1)).alias(name) for name in CONFLICTING_COLUMNS],
    )


def assert_columns_preserved(rows: list, *overwritten: str) -> None:
    """Assert that the columns from :func:`with_conflicting_columns` are unchanged, except ``overwritten``."""
    assert rows
    assert all(
        row[name] == {name: 1}
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )
    assert len(set(rows[0].__fields__)) == len(rows[0])
