"""Convert play records between JSON payloads, seven raw string fields and typed columns."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    count,
    inline,
    least,
    lit,
    make_ym_interval,
    struct,
    to_date,
    when,
    zeroifnull,
)

from airledger.functions import fields, payload
from airledger.functions.clock import at_minute, span
from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators.ordering import forward_fill
from airledger.runtime import materialize, with_columns_once
from airledger.schemas import JSON_KEYS, RECORD_FIELDS

# Maps each raw field that can fail validation to the column that validate_records parses it into.
_PARSED_COLUMN_NAMES = {
    "scantime": "scanned_at",
    "playdate": "played_on",
    "playtime": "played_minute",
    "contentid": "song_id",
}


def import_plays_json(log: DataFrame) -> DataFrame:
    """Parse each ``payload`` into the seven string fields and add a ``corrupt`` flag.

    A payload is corrupt, and its fields are null, unless it is a single well-formed JSON object whose
    record keys hold strings or null. A null or missing value becomes ''. Payloads that exceed the limits
    of Spark's JSON reader are also corrupt, even under an ignored key: over 1,000 levels of nesting or
    digits in a number, or names of over 50,000 characters.
    """
    raw_json = col("payload")
    parts = col("_pieces")
    record = col("_record")
    parsed = with_columns_once(log, _pieces=payload.split_plain_record(raw_json))
    parsed = with_columns_once(
        parsed, _parsed=when(parts.isNull(), payload.parse_record_keys(raw_json))
    )
    has_type_mismatch = reduce(
        or_, [payload.is_non_string_field(record, key) for key in JSON_KEYS.values()]
    )

    def decode_field(key: str) -> Column:
        value = coalesce(
            payload.get_plain_string_field(parts, key),
            payload.get_string_field(record, key),
            lit(""),
        )
        return when(~col("corrupt"), value)

    return (
        parsed.withColumn("_record", payload.get_single_object(col("_parsed")))
        .withColumn("corrupt", parts.isNull() & (record.isNull() | has_type_mismatch))
        .withColumns({name: decode_field(key) for name, key in JSON_KEYS.items()})
        .drop("_pieces", "_parsed", "_record")
    )


def export_plays_json(records: DataFrame) -> DataFrame:
    """Replace the seven string fields with a JSON ``payload`` in the log format."""
    return records.withColumn("payload", payload.encode_payload()).drop(*RECORD_FIELDS)


def replay_with_carry_over(log: DataFrame) -> DataFrame:
    """Decode the log, emulating a reader that reuses one record object and matches keys case-insensitively.

    Fields missing from a malformed record are forward-filled from earlier records, regardless of
    station. ``n_stale`` counts those fields, to help trace stale values in data loaded that way.
    """
    parsed = with_columns_once(log, _parsed=payload.parse_all_keys(col("payload")))
    string_entries = payload.get_string_entries(
        payload.get_single_object(col("_parsed"))
    )
    decoded = parsed.select("seq", string_entries.alias("_strings")).select(
        "seq",
        *[
            payload.get_string_ignore_case(col("_strings"), key).alias(name)
            for name, key in JSON_KEYS.items()
        ],
    )
    n_stale = reduce(add, [col(name).isNull().cast("int") for name in RECORD_FIELDS])
    return forward_fill(
        materialize(decoded.withColumn("n_stale", n_stale)), "seq", RECORD_FIELDS
    )


def fill_null_strings(staged: DataFrame) -> DataFrame:
    """Replace nulls with '' in the record's string fields, which are non-nullable."""
    return staged.fillna("", list(RECORD_FIELDS))


def validate_records(records: DataFrame, year: Year = DEFAULT_YEAR) -> DataFrame:
    """Add the parsed columns, which are null where parsing fails, and a ``valid`` flag."""
    parsed = with_columns_once(
        records,
        scanned_at=fields.parse_scan_time(col("scantime")),
        played_on=fields.parse_play_date(
            col("playdate"), fields.LEAP_YEAR if year is None else year
        ),
        played_minute=fields.parse_minute_of_day(col("playtime")),
        song_id=fields.cast_content_id(col("contentid")),
    )
    if year is None:
        played_on = col("played_on")
        scanned_at = col("scanned_at")
        nearest_date = fields.resolve_nearest_date(
            played_on, zeroifnull("played_minute"), scanned_at
        )
        # The year cannot be inferred without a scan time, but that does not make the date invalid.
        parsed = with_columns_once(
            parsed,
            played_on=when(scanned_at.isNull(), played_on).otherwise(nearest_date),
        )
    has_error = reduce(
        or_, [col(name).isNull() for name in _PARSED_COLUMN_NAMES.values()]
    )
    played_at = at_minute(col("played_on"), col("played_minute"))
    return parsed.withColumns({"played_at": played_at, "valid": ~has_error})


def validate_log_records(log: DataFrame, year: Year = DEFAULT_YEAR) -> DataFrame:
    """Decode and validate log records."""
    return validate_records(import_plays_json(log.select("seq", "payload")), year)


def validate_staged_records(staged: DataFrame, year: Year = DEFAULT_YEAR) -> DataFrame:
    """Validate staged rows, returning the same columns as :func:`validate_log_records`."""
    log_columns = {"payload": payload.encode_payload(), "corrupt": lit(False)}
    return validate_records(fill_null_strings(staged), year).withColumns(log_columns)


def typed_records(validated: DataFrame) -> DataFrame:
    """Map validated records to the warehouse column names; ``id_text`` holds the raw content id."""
    return validated.select(
        "seq",
        col("scanned_at").alias("scantime"),
        "station",
        col("song_id").alias("contentid"),
        col("played_at").alias("playtime"),
        "valid",
        "tracktitle",
        "trackartist",
        col("contentid").alias("id_text"),
    )


def valid_records(validated: DataFrame) -> DataFrame:
    """Return the typed records that passed validation."""
    return typed_records(validated).filter("valid").drop("valid")


def _validation_errors_expr() -> Column:
    def build_error(name: str) -> Column:
        return struct(lit(name).alias("field"), col(name).alias("raw_text"))

    field_errors = [
        when(col(parsed).isNull(), build_error(name))
        for name, parsed in _PARSED_COLUMN_NAMES.items()
    ]
    return when(col("corrupt"), array(build_error("payload"))).otherwise(
        array_compact(array(*field_errors))
    )


def explode_validation_errors(validated: DataFrame) -> DataFrame:
    """Return one row per record and validation error, with the ``field`` and its ``raw_text``."""
    return validated.filter(~col("valid")).select(
        "seq", inline(_validation_errors_expr())
    )


def rejected_records(validated: DataFrame) -> DataFrame:
    """Build quarantine rows for the records that failed validation."""
    reason = concat(lit("bad "), array_join(_validation_errors_expr()["field"], ", "))
    return validated.filter(~col("valid")).select(
        "seq", reason.alias("reason"), "payload"
    )


def station_titles(records: DataFrame) -> DataFrame:
    """Select the station and track title, for displaying a scrape summary."""
    return records.select("station", "tracktitle")


def list_plays(log: DataFrame) -> DataFrame:
    """List each record's ``seq``, date, time and title in log order; corrupt records have null fields."""
    # Sorting first lets the range partitioner sample raw rows instead of decoding them twice.
    sorted_log = log.select("seq", "payload").orderBy("seq")
    return import_plays_json(sorted_log).select(
        "seq", "playdate", "playtime", "tracktitle"
    )


def play_count(log: DataFrame) -> DataFrame:
    """Count the records in the log."""
    return log.agg(count("*").alias("n_records"))


def compact_records(records: DataFrame) -> DataFrame:
    """Return one row per distinct record, with its lowest ``seq``, row count and scan date."""
    return (
        records.groupBy(*RECORD_FIELDS)
        .agg(F.min("seq").alias("seq"), count("*").alias("n_copies"))
        .withColumn("scan_date", to_date(fields.parse_scan_time(col("scantime"))))
    )


def repair_play_times(records: DataFrame) -> DataFrame:
    """Correct the play times of typed records for the load's fixed year and for pages that span midnight.

    Each play time is moved to the year that puts it closest to its scan time. If it is still more than
    twelve hours after the scan, it is moved back a day, as the track aired the day before the page date.
    """
    scantime = col("scantime")
    loaded_playtime = col("loaded_playtime")
    nearest_playtime = col("_nearest")
    candidates = [
        loaded_playtime
        + make_ym_interval(F.year(scantime) + offset - F.year(loaded_playtime))
        for offset in (-1, 0, 1)
    ]
    by_distance = [
        struct(F.abs(ts - scantime).alias("distance"), ts.alias("at"))
        for ts in candidates
    ]
    is_previous_day = nearest_playtime > scantime + span(hours=12)
    return (
        records.withColumnRenamed("playtime", "loaded_playtime")
        .withColumn("_nearest", least(*by_distance)["at"])
        .select(
            "seq",
            "scantime",
            "loaded_playtime",
            when(is_previous_day, nearest_playtime - span(days=1))
            .otherwise(nearest_playtime)
            .alias("playtime"),
            (F.year(nearest_playtime) != F.year(loaded_playtime)).alias("year_changed"),
            is_previous_day.alias("day_changed"),
        )
    )
