"""Queries for station URLs, page parsing and the scrape job."""

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from airledger.functions import fields
from airledger.functions.selectors import Field
from airledger.operators import extraction, stations, tracks
from airledger.operators.records import import_plays_json
from airledger.plans.scrape import run_scrape
from airledger.queries.definitions import STATION_URL_EXPR
from airledger.queries.inputs import copy_log
from airledger.runtime import scratch_table, small_tasks
from airledger.schemas import RECORD_FIELDS
from airledger.sources.dataset import (
    read_table_for_parsing,
    read_table,
    read_tables,
    table_path,
)

_TRACK_COLUMNS = ("page_id", "pos", "playdate", *tracks.TRACK_FIELDS)


def _read_landed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table_for_parsing(spark, data_dir, "landed_pages")


STATION_URLS_SQL = (
    f"SELECT line_no, station, {STATION_URL_EXPR} AS url FROM station_list"
)


def station_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the page URL for each line of the station list."""
    return stations.station_urls(read_table(spark, data_dir, "station_list"))


STATION_PAGES_SQL = f"""
SELECT page_id, station, url, strftime(scan_ts, '%A, %d-%b-%y %H:%M:%S UTC') AS scantime
FROM landed_pages JOIN (SELECT DISTINCT station FROM station_list) ON url = {STATION_URL_EXPR}
"""


def station_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages a scrape would read, with the station and scan time it would log."""
    scantime = fields.format_scan_time(col("scan_ts")).alias("scantime")
    matched_pages = stations.join_station_pages(
        *read_tables(spark, data_dir, "station_list", "landed_pages")
    )
    return matched_pages.select("page_id", "station", "url", scantime)


def _in_small_batches(
    query: Callable[[SparkSession, str], DataFrame],
) -> Callable[..., DataFrame]:
    """Wrap ``query`` to materialize its result eagerly under :func:`small_tasks`.

    This limits Python workers to a few megabytes of pages at a time.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, data_dir: str) -> DataFrame:
        with small_tasks(spark):
            return scratch_table(query(spark, data_dir))

    return wrapper


@_in_small_batches
def extract_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tracks from each landed page, forward-filling missing times, titles and artists."""
    return tracks.extract_tracks(_read_landed_pages(spark, data_dir)).select(
        *_TRACK_COLUMNS
    )


@_in_small_batches
def extract_tracks_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tracks from each landed page, leaving nulls where markup is missing."""
    return tracks.extract_tracks(
        _read_landed_pages(spark, data_dir), inherit=False
    ).select(*_TRACK_COLUMNS)


@_in_small_batches
def extract_tracks_dated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tracks with the date of the preceding header, to handle pages that span midnight."""
    return tracks.extract_dated_tracks(_read_landed_pages(spark, data_dir)).select(
        "page_id", "pos", "contentid", "playtime", "page_date", "track_date", "redated"
    )


@_in_small_batches
def plays_per_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the tracks in each scan of a listed station, including scans with no tracks."""
    station_list = read_table(spark, data_dir, "station_list")
    pages = _read_landed_pages(spark, data_dir)
    track_counts = stations.join_station_pages(
        station_list, pages, parse=tracks.plays_per_page
    )
    return track_counts.select("page_id", "station", "scan_ts", "n_tracks")


@_in_small_batches
def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the article heading and ad text from arbitrary web pages."""
    selector_paths = {"heading": ("article", "h1"), "ad_text": (".ad",)}
    return extraction.page_text(
        read_table_for_parsing(spark, data_dir, "pages"), selector_paths
    ).drop("url")


@_in_small_batches
def page_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the list items from arbitrary web pages, each with its first link."""
    field_specs = {
        "item_text": Field(),
        "link_text": Field(("a",)),
        "href": Field(("a",), "href"),
    }
    items = extraction.page_records(
        read_table_for_parsing(spark, data_dir, "pages"), "li", field_specs
    )
    href = coalesce("href", when(col("link_text").isNotNull(), ""))
    return items.withColumn("href", href).drop("url")


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scrape job on a copy of the log and read back the records that it appended."""
    log = copy_log(spark, data_dir)
    last_seq = log.summary().last_id or 0
    input_paths = table_path(spark, data_dir, "station_list"), table_path(
        spark, data_dir, "landed_pages"
    )
    run_scrape(spark, *input_paths, log.folder.path)
    return import_plays_json(log.read().filter(col("seq") > last_seq)).select(
        "seq", *RECORD_FIELDS
    )
