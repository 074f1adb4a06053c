"""Shared helpers for document operators: tokenization, document keys and pass-through columns.

A documents table has an integer ``doc_id`` and a ``text`` column. Unless an operator states otherwise:

- texts are never truncated, and a null text is treated as empty;
- an empty input returns an empty result with the usual schema;
- rows with the same id and text count as one document, and each row gets that document's result;
- documents are ordered by id, nulls last, with ties broken by a deterministic hash;
- other columns pass through unchanged, unless a result column of the same name replaces them.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    lit,
    regexp_extract_all,
    sequence,
    transform,
    when,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
KEY_COLUMNS = ["doc_order", "doc_hash"]

_MAX_INT64 = 2**63 - 1


class IsolatedColumnView:
    """Expose a table as ``rows``, with every column except ``input_columns`` given an internal alias.

    This lets an operator add intermediate columns without colliding with pass-through columns.
    """

    def __init__(self, table: DataFrame, *input_columns: str):
        self._public = {
            name if name in input_columns else f"_carried_{i}": name
            for i, name in enumerate(table.columns)
        }
        self.rows = table.toDF(*self._public)

    def restore(self, df: DataFrame, *added: str) -> DataFrame:
        """Select the table's columns under their original names, followed by the ``added`` columns."""
        columns = [
            col(alias).alias(name)
            for alias, name in self._public.items()
            if name.lower() not in added
        ]
        return df.select(*columns, *added)


def with_document_key(documents: DataFrame) -> DataFrame:
    """Add ``KEY_COLUMNS``: two non-null integers that identify and order documents."""
    return documents.withColumns(
        {
            "doc_order": coalesce(col("doc_id").cast("long"), lit(_MAX_INT64)),
            "doc_hash": xxhash64(col("doc_id").cast("long"), "text"),
        }
    )


def text_or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    return text_or_empty(text).cast("binary")


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace."""
    return regexp_extract_all(text_or_empty(text), lit(WORD_PATTERN), 0)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once even if ``func`` uses it in a loop."""
    return transform(array(value), lambda bound: func(bound))[0]


def index_range(length: Column) -> Column:
    """Return the array 0, 1, ..., ``length - 1``, or an empty array if ``length`` is not positive."""
    return when(length > 0, sequence(lit(0), length - 1)).otherwise(array())


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Return the integer quotient, exact for all 64-bit integers."""
    return call_function("div", dividend, lit(divisor))
