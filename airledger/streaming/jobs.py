"""Streaming scrape and load jobs. They share only the play log, so each can run independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators.stations import DEFAULT_SITE, Site
from airledger.plans.load import refresh_warehouse
from airledger.plans.scrape import (
    append_tracks_to_log,
    page_counts_table,
    read_station_pages,
)
from airledger.runtime import run_concurrently, repartition_small_scan
from airledger.sources.folder import Folder
from airledger.sources.pages import stream_pages
from airledger.sources.play_log import log_table
from airledger.sources.stations import scan_stations
from airledger.sources.table import MicroBatch
from airledger.sources.warehouse import Warehouse
from airledger.streaming.runner import start_stream


def stream_ingest(
    spark: SparkSession,
    stations_path: str,
    landing_path: str,
    log_path: str,
    progress_path: str,
    *,
    report_path: str | None = None,
    site: Site = DEFAULT_SITE,
    files_per_batch: int | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Append the tracks of newly landed pages to the log, and their counts to the page counts table.

    Each micro-batch rereads the station list, so stations can be added while the stream runs.
    """
    log = log_table(spark, log_path)
    report = page_counts_table(spark, log_path, report_path)

    def process_batch(pages: DataFrame, source: MicroBatch) -> None:
        if log.summary().includes(source) and report.summary().includes(source):
            return
        parsed_df = read_station_pages(
            scan_stations(spark, stations_path),
            repartition_small_scan(pages, "page_id"),
            site,
        )
        run_concurrently(
            spark,
            lambda: append_tracks_to_log(parsed_df, log, source),
            lambda: report.append(parsed_df, source),
        )

    page_stream = stream_pages(spark, landing_path, files_per_batch)
    return start_stream(page_stream, process_batch, progress_path, every=every)


def stream_refresh(
    spark: SparkSession,
    log_path: str,
    warehouse_path: str,
    progress_path: str,
    *,
    year: Year = DEFAULT_YEAR,
    every: str | None = None,
) -> StreamingQuery:
    """Incrementally load new log records into the warehouse. Each micro-batch is one run in the audit table."""
    warehouse = Warehouse(spark, warehouse_path)

    def process_batch(records: DataFrame, source: MicroBatch) -> None:
        # The audit entry is committed last, so its presence means the whole load completed.
        if not warehouse.audit.summary().includes(source):
            refresh_warehouse(
                repartition_small_scan(records, "seq"),
                warehouse,
                year=year,
                source=source,
            )

    log_stream = log_table(spark, log_path).read_stream(Folder(spark, progress_path))
    return start_stream(log_stream, process_batch, progress_path, every=every)
