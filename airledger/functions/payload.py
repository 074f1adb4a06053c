"""Serialize and strictly parse the log's JSON payloads with Spark's built-in JSON functions.

``from_json`` alone is too permissive for a log: it ignores trailing data after the first value and
coerces ``7`` to ``"7"``. Two preprocessing steps make it strict. First, every string is prefixed
with a marker that distinguishes it from other types after parsing. Second, an unmarked sentinel
object is appended to the payload. The sentinel is the second array element only if the payload was
exactly one value.
"""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    replace,
    reverse,
    split,
    struct,
    substr,
    to_json,
    transform,
    when,
)

from airledger.functions.text import ascii_lower
from airledger.schemas import JSON_KEYS

_STRING_MARKER = "="
_END_SENTINEL = "end"
_STRING_TOKEN = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
# Matches text through an unpaired surrogate escape, which we decode as U+FFFD; Spark would produce '?'.
_LONE_SURROGATE = r"(?is)\G((?:[^\\]++|\\ud[89ab]..\\ud[c-f]..|\\(?!ud[89a-f]).)*+\\u)d[89a-f]\p{XDigit}{2}"
_PLAIN_RECORD_PATTERN = (
    r"\A\{"
    + ",".join(rf'"{key}":"[^"\\\x00-\x1f]*+"' for key in JSON_KEYS.values())
    + r"\}\z"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "malformed",
}

# Characters that are valid in JSON but escaped in the log for safe embedding in HTML and scripts.
_ESCAPED_IN_LOG = "&<>\u2028\u2029"
# Control characters whose escape contains a hex letter, which Spark writes in uppercase.
_HEX_LETTER_CONTROLS = "\x0b\x0e\x0f\x1a\x1b\x1c\x1d\x1e\x1f"


def _replace_all(text: Column, replacements: Mapping[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def encode_payload() -> Column:
    """Serialize the seven record columns to a JSON payload, writing nulls as ''."""
    fields = [coalesce(name, lit("")).alias(key) for name, key in JSON_KEYS.items()]
    # Mask escaped backslashes with NUL (never unescaped in JSON) so they cannot start an escape sequence.
    replacements = {
        "\\\\": "\0",
        **{
            f"\\u{ord(char):04X}": f"\\u{ord(char):04x}"
            for char in _HEX_LETTER_CONTROLS
        },
        **{char: f"\\u{ord(char):04x}" for char in _ESCAPED_IN_LOG},
        "\0": "\\\\",
    }
    text = to_json(struct(*fields))
    return when(
        text.rlike(rf"[\\{_ESCAPED_IN_LOG}]"), _replace_all(text, replacements)
    ).otherwise(text)


def split_plain_record(payload: Column) -> Column:
    """Split a payload on quotes if it is in the canonical log format with no escapes, else return null.

    This fast path covers most payloads and takes a third of the time of full JSON parsing.
    """
    return when(payload.rlike(_PLAIN_RECORD_PATTERN), split(payload, '"'))


def get_plain_string_field(tokens: Column, key: str) -> Column:
    """Return the string value for ``key`` from the output of :func:`split_plain_record`."""
    return get(tokens, 4 * list(JSON_KEYS.values()).index(key) + 3)


def _parse_json(payload: Column, object_type: str) -> Column:
    sanitized = regexp_replace(payload, _LONE_SURROGATE, "$1fffd")
    marked = regexp_replace(sanitized, _STRING_TOKEN, f'"{_STRING_MARKER}$1')
    wrapped = concat(lit('{"items":['), marked, lit(f',{{"{_END_SENTINEL}":""}}]}}'))
    return from_json(
        wrapped, f"items ARRAY<{object_type}>, malformed STRING", _STRICT_JSON_OPTIONS
    )


def parse_record_keys(payload: Column) -> Column:
    """Parse the last value of each record key; pass the result to :func:`get_single_object`."""
    fields = ", ".join(f"`{_STRING_MARKER}{key}`: STRING" for key in JSON_KEYS.values())
    return _parse_json(payload, f"STRUCT<{fields}, `{_END_SENTINEL}`: STRING>")


def parse_all_keys(payload: Column) -> Column:
    """Parse all top-level entries, keeping duplicate keys; pass the result to :func:`get_single_object`."""
    return _parse_json(payload, "MAP<STRING, STRING>")


def get_single_object(parsed: Column) -> Column:
    """Return the parsed object, or null unless the payload was exactly one well-formed object."""
    has_sentinel = get(parsed["items"], 1)[_END_SENTINEL].isNotNull()
    return when(parsed["malformed"].isNull() & has_sentinel, get(parsed["items"], 0))


def _strip_marker(value: Column) -> Column:
    return substr(value, lit(len(_STRING_MARKER) + 1))


def is_non_string_field(record: Column, key: str) -> Column:
    """Check whether the value for ``key`` is neither a string nor null."""
    return coalesce(
        ~record[_STRING_MARKER + key].startswith(_STRING_MARKER), lit(False)
    )


def get_string_field(record: Column, key: str) -> Column:
    """Return the string value for ``key``, or null if it is missing or null."""
    return _strip_marker(record[_STRING_MARKER + key])


def get_string_entries(entries: Column) -> Column:
    """Return a parsed object's string-valued entries in reverse order, with lowercase keys."""
    string_entries = F.filter(
        map_entries(entries), lambda entry: entry["value"].startswith(_STRING_MARKER)
    )
    return transform(
        reverse(string_entries),
        lambda entry: struct(
            ascii_lower(entry["key"]).alias("key"), entry["value"].alias("value")
        ),
    )


def get_string_ignore_case(string_entries: Column, key: str) -> Column:
    """Return the first value for ``key`` (case-insensitive) from :func:`get_string_entries`, or null."""
    position = array_position(string_entries["key"], _STRING_MARKER + key.lower()).cast(
        "int"
    )
    return _strip_marker(get(string_entries["value"], position - 1))
