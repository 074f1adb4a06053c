"""Queries that read, validate and append to the play log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from airledger.operators import records
from airledger.plans import log_upkeep
from airledger.queries.definitions import (
    DECODED_CTE,
    STAGED_CTE,
    RECORD_COLUMNS,
    TYPED_LOG_CTES,
)
from airledger.runtime import scratch_dir
from airledger.schemas import JSON_KEYS, RECORD_FIELDS
from airledger.sources import play_log
from airledger.sources.dataset import read_table_for_parsing, read_table, table_path


def _read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return play_log.scan_play_log(spark, table_path(spark, data_dir, "play_log"))


IMPORT_PLAYS_JSON_SQL = (
    f"WITH {DECODED_CTE} SELECT seq, corrupt, {RECORD_COLUMNS} FROM decoded"
)


def import_plays_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each log record into its seven string fields and flag corrupt records."""
    return records.import_plays_json(_read_log(spark, data_dir)).select(
        "seq", "corrupt", *RECORD_FIELDS
    )


LIST_PLAYS_SQL = (
    f"WITH {DECODED_CTE} SELECT seq, playdate, playtime, tracktitle FROM decoded"
)


def list_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the list job and return the sequence number, date, time and title of each record."""
    listing_path = f"{scratch_dir(spark, 'list')}/listing"
    return log_upkeep.run_list(
        spark, table_path(spark, data_dir, "play_log"), listing_path
    ).read()


PLAY_COUNT_SQL = "SELECT count(*) AS n_records FROM play_log"


def play_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in the log."""
    return records.play_count(read_table(spark, data_dir, "play_log"))


STATION_TITLES_SQL = (
    f"WITH {DECODED_CTE} SELECT station, tracktitle FROM decoded WHERE NOT corrupt"
)


def station_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the station and title of each log record, skipping corrupt records."""
    decoded = records.import_plays_json(_read_log(spark, data_dir))
    return records.station_titles(decoded.filter(~col("corrupt")))


VALIDATE_LOG_SQL = f"""
WITH {TYPED_LOG_CTES}, readable AS (FROM parsed WHERE NOT corrupt)
SELECT seq, 'payload' AS field, payload AS raw_text FROM parsed WHERE corrupt
UNION ALL SELECT seq, 'scantime', scantime FROM readable WHERE scanned_at IS NULL
UNION ALL SELECT seq, 'playdate', playdate FROM readable WHERE played_on IS NULL
UNION ALL SELECT seq, 'playtime', playtime FROM readable WHERE played_time IS NULL
UNION ALL SELECT seq, 'contentid', contentid FROM readable WHERE song_id IS NULL
"""


def validate_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each validation error that prevents a log record from loading, with the invalid raw value."""
    quarantine_path = f"{scratch_dir(spark, 'validate')}/quarantine"
    return log_upkeep.run_validate(
        spark, table_path(spark, data_dir, "play_log"), quarantine_path
    )


COMPACT_PLAY_LOG_SQL = f"""
WITH {TYPED_LOG_CTES}
SELECT min(seq) AS seq, scanned_at::DATE AS scan_date, count(*) AS n_copies, {RECORD_COLUMNS}
FROM parsed WHERE NOT corrupt GROUP BY ALL
"""


def compact_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a deduplicated copy of the log, partitioned by scan date, and read it back."""
    output_dir = scratch_dir(spark, "compact")
    output_paths = f"{output_dir}/records", f"{output_dir}/quarantine"
    return log_upkeep.run_compact(
        spark, table_path(spark, data_dir, "play_log"), *output_paths
    ).read()


APPEND_PLAY_LOG_SQL = f"""
WITH {DECODED_CTE}, {STAGED_CTE}
SELECT seq, false AS appended, {RECORD_COLUMNS} FROM decoded
UNION ALL
SELECT (SELECT coalesce(max(seq), 0) FROM play_log) + row_number() OVER (ORDER BY seq), true, {RECORD_COLUMNS}
FROM staged
"""


def append_play_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append another scraper's records to a copy of the log and read the whole log back."""
    log_path = f"{scratch_dir(spark, 'append')}/log"
    log = play_log.copy_play_log(
        spark, table_path(spark, data_dir, "play_log"), log_path
    )
    is_appended = (col("seq") > (log.summary().last_id or 0)).alias("appended")
    play_log.append_play_log(read_table(spark, data_dir, "staged_plays"), ["seq"], log)
    return records.import_plays_json(log.read()).select(
        "seq", is_appended, *RECORD_FIELDS
    )


_JSON_OBJECT = ", ".join(f"'{key}', {name}" for name, key in JSON_KEYS.items())
EXPORT_PLAYS_JSON_SQL = rf"""
WITH {STAGED_CTE}
SELECT seq, array_to_string([
        CASE WHEN starts_with(piece, '\u') THEN lower(piece)
             WHEN piece IN ('&', '<', '>', chr(8232), chr(8233)) THEN printf('\u%04x', unicode(piece))
             ELSE piece END
        FOR piece IN regexp_extract_all(json_object({_JSON_OBJECT})::VARCHAR, '\\u.{{4}}|\\.|.')
    ], '') AS payload
FROM staged
"""


def export_plays_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staged records as JSON lines in the log's format."""
    staged = read_table_for_parsing(spark, data_dir, "staged_plays")
    return log_upkeep.write_json_lines(staged, f"{scratch_dir(spark, 'export')}/lines")


_SUPPLIED_COLUMNS = ", ".join(
    f"arg_max(value ->> '$', id) FILTER (lower(key) = '{name}' AND type = 'VARCHAR') AS {name}"
    for name in RECORD_FIELDS
)
_FORWARD_FILLED_COLUMNS = ", ".join(
    f"coalesce(last_value({name} IGNORE NULLS) OVER (ORDER BY seq), '') AS {name}"
    for name in RECORD_FIELDS
)
REPLAY_LOG_CARRY_OVER_SQL = f"""
WITH supplied AS (
    SELECT seq, {_SUPPLIED_COLUMNS} FROM play_log, json_each(try_cast(payload AS JSON)) GROUP BY seq)
SELECT seq, {_FORWARD_FILLED_COLUMNS}, (7 - list_count([{RECORD_COLUMNS}]))::INTEGER AS n_stale
FROM play_log LEFT JOIN supplied USING (seq)
"""


def replay_log_carry_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the log leniently, forward-filling missing or malformed fields from earlier records."""
    return records.replay_with_carry_over(_read_log(spark, data_dir))
