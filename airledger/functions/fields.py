"""Conversions between a play record's string fields and typed values.

Each parser returns null unless the entire string matches and the date or time is valid.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    date_format,
    day,
    find_in_set,
    format_string,
    least,
    lit,
    lower,
    month,
    pmod,
    regexp_extract,
    second,
    struct,
    substring,
    substring_index,
    to_date,
    try_make_timestamp_ntz,
    when,
)

from airledger.functions.clock import at_minute, span

# Pages omit the year. A load takes an int, a column, or None to infer the year nearest to each scan.
Year = int | Column | None
DEFAULT_YEAR = 2017
LEAP_YEAR = 2000

_MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# Accepted formats: 'Monday, 04-Dec-17 15:04:05 UTC', 'Monday, Dec 4', '3:05 PM' and ' +007 '.
_SCAN_TIME_PATTERN = r"(?is)\A[a-z]+, (\d\d-[a-z]{3}-\d\d \d\d:\d\d:[0-5]\d)(?: .*)?\z"
_PLAY_DATE_PATTERN = r"(?i)\A[a-z]+, ([a-z]{3}[ -]\d\d?)\z"
_CLOCK_TIME_PATTERN = r"(?i)\A((?:0?[1-9]|1[0-2]):[0-5]\d ?[ap])m\z"
_CONTENT_ID_PATTERN = r"\A *([+-]?\d+) *\z"

# Two-digit years at or above the pivot are parsed as 19xx.
_CENTURY_PIVOT = 70


def _extract_first_group(text: Column, pattern: str) -> Column:
    return regexp_extract(text, pattern, 1)


def _parse_int(text: Column, start: int, length: int = 2) -> Column:
    return substring(text, start, length).try_cast("int")


def _parse_month(text: Column, start: int) -> Column:
    """Return the month number for the abbreviation at ``start``, or 0 (an invalid month) if unknown."""
    return find_in_set(lower(substring(text, start, 3)), lit(",".join(_MONTHS)))


def format_scan_time(moment: Column) -> Column:
    """Format a UTC timestamp as RFC 850, dropping fractional seconds."""
    date_str = date_format(to_date(moment), "EEEE, dd-MMM-yy")
    time_parts = F.hour(moment), F.minute(moment), second(moment)
    return when(
        moment.isNotNull(),
        format_string("%s %02d:%02d:%02d UTC", date_str, *time_parts),
    )


def parse_scan_time(text: Column) -> Column:
    """Parse an RFC 850 scan time as ``TIMESTAMP_NTZ``, ignoring the weekday and time zone."""
    ts_str = _extract_first_group(text, _SCAN_TIME_PATTERN)
    year = (
        1900 + _CENTURY_PIVOT + pmod(_parse_int(ts_str, 8) - _CENTURY_PIVOT, lit(100))
    )
    time_parts = _parse_int(ts_str, 11), _parse_int(ts_str, 14), _parse_int(ts_str, 17)
    return try_make_timestamp_ntz(
        year, _parse_month(ts_str, 4), _parse_int(ts_str, 1), *time_parts
    )


def parse_play_date(text: Column, year: int | Column = DEFAULT_YEAR) -> Column:
    """Parse a page's date header as a date in ``year``, without validating the weekday."""
    date_str = _extract_first_group(text, _PLAY_DATE_PATTERN)
    midnight = [lit(0)] * 3
    return to_date(
        try_make_timestamp_ntz(
            lit(year), _parse_month(date_str, 1), _parse_int(date_str, 5), *midnight
        )
    )


def resolve_nearest_date(
    play_date: Column, minute_of_day: Column, scan_time: Column
) -> Column:
    """Shift a date to the year that puts the play time closest to the scan; ties use the earlier year.

    Returns null for February 29 unless a leap year puts it within 183 days of the scan.
    """

    def build_candidate(year_offset: int) -> Column:
        parts = (
            F.year(scan_time) + year_offset,
            month(play_date),
            day(play_date),
            *[lit(0)] * 3,
        )
        date = to_date(try_make_timestamp_ntz(*parts))
        distance = F.abs(at_minute(date, minute_of_day) - scan_time)
        return when(
            distance <= span(days=183),
            struct(distance.alias("distance"), date.alias("day")),
        )

    return least(*map(build_candidate, (-1, 0, 1)))["day"]


def parse_minute_of_day(text: Column) -> Column:
    """Parse a 12-hour time as minutes after midnight, treating an empty string as midnight."""
    time_str = lower(_extract_first_group(text, _CLOCK_TIME_PATTERN))
    hour = _parse_int(
        substring_index(time_str, ":", 1), 1
    ) % 12 + 12 * time_str.endswith("p").cast("int")
    minute = _parse_int(substring_index(time_str, ":", -1), 1)
    return coalesce(hour * 60 + minute, when(text == "", 0))


def parse_play_time(
    date: Column, time: Column, year: int | Column = DEFAULT_YEAR
) -> Column:
    """Combine a date header, a 12-hour time and a year into an airing's start timestamp."""
    return at_minute(parse_play_date(date, year), parse_minute_of_day(time))


def cast_content_id(text: Column) -> Column:
    """Parse a site's song ID: a 32-bit integer in ASCII digits, optionally signed and padded."""
    return (
        _extract_first_group(text, _CONTENT_ID_PATTERN).try_cast("int").cast("bigint")
    )
