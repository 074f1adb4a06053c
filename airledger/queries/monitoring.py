"""Scraper health and warehouse data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import integrity, scrapers, sketches
from airledger.operators.records import validate_log_records, valid_records
from airledger.queries.definitions import (
    PLAY_KEY_COLUMNS,
    TYPED_LOG_CTES,
    STATION_URL_EXPR,
)
from airledger.sources.dataset import read_table_for_parsing, read_table, read_tables


def markup_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often expected markup is missing per URL and day, to detect site changes."""
    return scrapers.markup_drift(
        read_table_for_parsing(spark, data_dir, "landed_pages")
    )


def frozen_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find consecutive scans of a URL with unchanged tracks, indicating a stale site or excessive polling."""
    return scrapers.stale_page_runs(
        read_table_for_parsing(spark, data_dir, "landed_pages")
    )


STATION_COVERAGE_SQL = f"""
SELECT url,
    CASE WHEN count(line_no) = 0 THEN 'unlisted' WHEN count(page_id) = 0 THEN 'never_scanned'
         ELSE 'scanned' END AS status,
    count(line_no) AS n_lines, count(page_id) AS n_pages,
    count(page_id) FILTER (coalesce(html, '') = '') AS n_failed,
    min(scan_ts) AS first_scan, max(scan_ts) AS last_scan
FROM (SELECT line_no, {STATION_URL_EXPR} AS url FROM station_list UNION ALL BY NAME FROM landed_pages)
GROUP BY url
"""


def station_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scan coverage per URL, flagging unscanned stations and pages that match no listed station."""
    return scrapers.station_coverage(
        *read_tables(spark, data_dir, "station_list", "landed_pages")
    )


SCAN_OVERLAP_SQL = """
WITH scans AS (
    SELECT station, scantime, list_distinct(list(contentid || '@' || playtime)) AS tracks
    FROM play GROUP BY station, scantime),
compared AS (
    SELECT *, lag(scantime) OVER w AS earlier,
        len(list_intersect(tracks, coalesce(lag(tracks) OVER w, []))) AS n_shared
    FROM scans WINDOW w AS (PARTITION BY station ORDER BY scantime))
SELECT station, scantime, date_sub('second', earlier, scantime) AS gap_seconds,
    len(tracks) AS n_tracks, n_shared, earlier IS NOT NULL AND n_shared = 0 AS possible_gap
FROM compared
"""


def scan_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the track overlap between each scan and the station's previous scan.

    No overlap suggests missed airings; full overlap suggests redundant polling.
    """
    return scrapers.scan_overlap(read_table(spark, data_dir, "play"))


STATION_CLOCK_OFFSETS_SQL = """
WITH votes AS (
    SELECT station, floor(epoch(max(playtime) - scantime) / 3600 + 0.5)::INTEGER AS vote
    FROM play WHERE abs(epoch(playtime - scantime)) <= 12 * 3600 GROUP BY station, scantime)
SELECT station, first(vote ORDER BY n DESC, vote) AS offset_hours, sum(n)::BIGINT AS n_scans,
    max(n) AS n_agreeing
FROM (SELECT station, vote, count(*) AS n FROM votes GROUP BY ALL) GROUP BY station
"""


def station_clock_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each station's offset from the scraper's clock in hours, since no time zone is stored."""
    return scrapers.station_clock_offsets(read_table(spark, data_dir, "play"))


def approx_scan_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag from airing to first scan per station, for tuning polling intervals."""
    return sketches.scan_lag(read_table(spark, data_dir, "play"))


RECONCILE_LOG_WAREHOUSE_SQL = f"""
WITH {TYPED_LOG_CTES}, in_log AS (SELECT {PLAY_KEY_COLUMNS} FROM records), in_play AS (SELECT {PLAY_KEY_COLUMNS} FROM play)
SELECT station, scantime::DATE AS scan_date, count(*) FILTER (side = 'both') AS n_both,
    count(*) FILTER (side = 'log') AS n_log_only, count(*) FILTER (side = 'play') AS n_play_only
FROM (SELECT *, 'both' AS side FROM (FROM in_log INTERSECT FROM in_play)
      UNION ALL SELECT *, 'log' FROM (FROM in_log EXCEPT FROM in_play)
      UNION ALL SELECT *, 'play' FROM (FROM in_play EXCEPT FROM in_log))
GROUP BY ALL
"""


def reconcile_log_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count plays per station and day found only in the log, only in the play table, or in both."""
    records = valid_records(
        validate_log_records(read_table_for_parsing(spark, data_dir, "play_log"))
    )
    return integrity.reconcile_log_warehouse(
        records, read_table(spark, data_dir, "play")
    )


_INTEGRITY_CHECKS = {
    "artist_blank_name": "coalesce(name, '') = ''",
    "artist_repeated_name": "name IS NOT NULL AND id > min(id) OVER (PARTITION BY name)",
    "artist_unused": "NOT EXISTS (FROM song WHERE artistid = artist.id)",
    "song_unlinked": "artistid IS NULL",
    "song_unknown_artist": "artistid IS NOT NULL AND artistid NOT IN (SELECT id FROM artist)",
    "song_repeated_id": "row_number() OVER (PARTITION BY contentid) > 1",
    "song_unplayed": "NOT EXISTS (FROM play WHERE play.contentid = song.contentid)",
    "play_null_field": "contentid IS NULL OR playtime IS NULL",
    "play_unknown_song": "contentid IS NOT NULL AND contentid NOT IN (SELECT contentid FROM song)",
    "play_duplicate": f"row_number() OVER (PARTITION BY {PLAY_KEY_COLUMNS}) > 1",
    "play_in_future": "playtime > scantime + INTERVAL 12 HOUR",
}
WAREHOUSE_INTEGRITY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{check}' AS check_name, count(*) AS n_checked, count(*) FILTER (bad) AS n_bad "
    f"FROM (SELECT {predicate} AS bad FROM {check.partition('_')[0]})"
    for check, predicate in _INTEGRITY_CHECKS.items()
)


def warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the warehouse rows that fail each uniqueness, validity and referential integrity check."""
    return integrity.warehouse_integrity(
        *read_tables(spark, data_dir, "artist", "song", "play")
    )
