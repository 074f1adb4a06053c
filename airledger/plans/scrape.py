"""Scrape job: parse the landed pages of listed stations and append their tracks to the play log."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.stations import DEFAULT_SITE, Site, join_station_pages
from airledger.operators.tracks import explode_tracks, with_scantime, track_lists
from airledger.runtime import materialize, small_tasks
from airledger.sources.pages import scan_page_files, scan_pages
from airledger.sources.play_log import append_play_log, log_table
from airledger.sources.stations import scan_stations
from airledger.sources.table import MicroBatch, Table

logger = logging.getLogger(__name__)

LOG_ORDER = ("scan_ts", "station", "page_id", "pos")


class ScrapeResult(NamedTuple):
    """The number of records appended by a scrape and the track count per page."""

    n_records: int
    page_counts: DataFrame


def page_counts_table(
    spark: SparkSession, log_path: str, report_path: str | None = None
) -> Table:
    """Return the table of per-page track counts at ``report_path`` (default: ``<log_path>_counts``)."""
    return Table(
        spark, report_path or f"{str(log_path).rstrip('/')}_counts", schemas.PAGE_COUNTS
    )


def read_station_pages(
    stations: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Parse listed stations' pages once, materializing a row per page with track lists and ``n_tracks``."""
    with small_tasks(pages.sparkSession):
        parsed_pages = materialize(
            join_station_pages(stations, pages, site, parse=track_lists).drop("url")
        )
    return parsed_pages.withColumnRenamed("n_records", "n_tracks")


def append_tracks_to_log(
    parsed_pages: DataFrame, log: Table, source: MicroBatch | None = None
) -> int:
    """Atomically append one record per track to the log and return the record count."""
    tracks = explode_tracks(with_scantime(parsed_pages.drop("n_tracks")))
    with small_tasks(tracks.sparkSession):
        n_records = append_play_log(tracks, LOG_ORDER, log, source)
    logger.info("logged %d records in %s", n_records, log.folder.path)
    return n_records


def run_scrape(
    spark: SparkSession,
    stations_path: str,
    pages_path: str,
    log_path: str,
    *,
    report_path: str | None = None,
    site: Site = DEFAULT_SITE,
) -> ScrapeResult:
    """Scrape a pages table into the log and append the track counts to :func:`page_counts_table`.

    Not idempotent: rerunning on the same pages appends duplicates, which the load job removes.
    """
    parsed_pages = read_station_pages(
        scan_stations(spark, stations_path), scan_pages(spark, pages_path), site
    )
    n_records = append_tracks_to_log(parsed_pages, log_table(spark, log_path))
    report = page_counts_table(spark, log_path, report_path)
    report.append(parsed_pages)
    return ScrapeResult(n_records, parsed_pages.select(*report.columns))


def ingest_page_files(
    spark: SparkSession, files_path: str, pages_path: str, site: Site = DEFAULT_SITE
) -> Table:
    """Overwrite the pages table from a directory of HTML files with one subdirectory per station."""
    pages = Table(spark, pages_path, schemas.PAGE_FILES)
    logger.info(
        "gathered %d pages", pages.replace(scan_page_files(spark, files_path, site))
    )
    return pages
