"""Text normalization for matching titles and artist credits."""

import string
import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import (
    length,
    lit,
    lower,
    octet_length,
    pandas_udf,
    regexp_replace,
    replace,
    substring_index,
    translate,
    trim,
    when,
)

_ASCII_SPACE = r"[ \t\n\x0B\f\r]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = length(text) == octet_length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, string.ascii_uppercase, string.ascii_lowercase)
    )


def _normalize_whitespace(text: Column) -> Column:
    return trim(regexp_replace(text, _ASCII_SPACE, " "))


def base_title(title: Column) -> Column:
    """Strip a title's parenthesized suffix, such as '(Live)', and normalize case and whitespace."""
    return _normalize_whitespace(ascii_lower(substring_index(title, "(", 1)))


def strip_accents(text: Column) -> Column:
    """Decompose to Unicode NFD and drop nonspacing marks. Uses a UDF as Spark has no built-in for NFD."""

    def strip_marks(value: str) -> str:
        if value.isascii():
            return value
        decomposed = unicodedata.normalize("NFD", value)
        return "".join(
            char for char in decomposed if unicodedata.category(char) != "Mn"
        )

    @pandas_udf("string")
    def strip_accents_udf(values: pd.Series) -> pd.Series:
        return values.map(strip_marks, na_action="ignore")

    return strip_accents_udf(text)


def folded_name(name: Column) -> Column:
    """Normalize an artist credit's accents, case and whitespace, drop a leading 'The' and expand '&'."""
    expanded = replace(ascii_lower(strip_accents(name)), lit("&"), lit("and"))
    return regexp_replace(_normalize_whitespace(expanded), r"\Athe ", "")
