"""Run the scrape and load jobs end to end, with an optional per-page audit."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from airledger import schemas
from airledger.analytics.airings import build_song_catalog_with_artists
from airledger.functions.fields import DEFAULT_YEAR, Year
from airledger.operators import dimensions
from airledger.operators.joins import find_hot_keys, salted_lookup, union_with_label
from airledger.operators.records import validate_log_records
from airledger.operators.stations import DEFAULT_SITE, Site
from airledger.plans.load import (
    Batch,
    LoadCounts,
    load_batch,
    prepare_batch,
    find_new_plays,
)
from airledger.plans.scrape import run_scrape
from airledger.runtime import small_tasks
from airledger.sources.play_log import log_table, scan_play_log
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse


def build_page_audit(
    page_counts: DataFrame,
    log_records: DataFrame,
    batch: Batch,
    warehouse: Warehouse,
    new_plays: DataFrame,
) -> DataFrame:
    """Compute per-page load counts for ``log_records``, comparing the batch with the current warehouse.

    Each new play, song or artist is attributed to the first valid record in the batch that contains it.
    ``new_plays`` is the result of :func:`find_new_plays` for the batch.
    """

    def get_first_occurrences(key: str) -> DataFrame:
        return batch.valid.groupBy(key).agg(F.min("seq").alias("seq"))

    outcomes = {
        "n_rejected": batch.rejected,
        "n_loaded": new_plays,
        "n_new_songs": dimensions.unknown_songs(
            get_first_occurrences("contentid"), warehouse.song.read()
        ),
        "n_new_artists": dimensions.unknown_artists(
            get_first_occurrences("trackartist"), warehouse.artist.read()
        ),
    }
    events = union_with_label(
        "effect", **{name: df.select("seq") for name, df in outcomes.items()}
    )
    page_metrics = (
        log_records.select("seq", "page_id")
        .join(events, "seq", "left")
        .groupBy("page_id")
        .agg(
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
            *[count_if(col("effect") == name).alias(name) for name in outcomes],
        )
    )
    return (
        page_counts.join(page_metrics, "page_id", "left")
        .fillna(0, list(outcomes))
        .withColumn(
            "n_duplicates", col("n_tracks") - col("n_rejected") - col("n_loaded")
        )
    )


def run_scrape_and_load(
    spark: SparkSession,
    stations_path: str,
    pages_path: str,
    log_path: str,
    warehouse_path: str,
    *,
    report_path: str | None = None,
    account_path: str | None = None,
    site: Site = DEFAULT_SITE,
    year: Year = DEFAULT_YEAR,
) -> LoadCounts:
    """Append the tracks from the landed pages to the log, then load the full log into the warehouse.

    If ``account_path`` is set, append this run's :func:`build_page_audit` output to the table at that path.
    """
    last_seq = log_table(spark, log_path).summary().last_id or 0
    scrape_result = run_scrape(
        spark, stations_path, pages_path, log_path, report_path=report_path, site=site
    )
    log = scan_play_log(spark, log_path)
    warehouse = Warehouse(spark, warehouse_path)
    batch = prepare_batch(validate_log_records(log, year))
    if not account_path:
        return load_batch(batch, warehouse)
    new_log_records = log_table(spark, log_path).read().filter(col("seq") > last_seq)
    with small_tasks(spark):
        new_plays = find_new_plays(batch, warehouse.play)
        page_audit = build_page_audit(
            scrape_result.page_counts, new_log_records, batch, warehouse, new_plays
        )
        counts = load_batch(batch, warehouse, unstored=new_plays)
        Table(spark, account_path, schemas.PAGE_AUDIT).append(page_audit)
    return counts


def enrich_plays(warehouse: Warehouse) -> DataFrame:
    """Add the title and artist to every stored play. Duplicate song rows never cause join fan-out."""
    play = warehouse.play.read()
    catalog = build_song_catalog_with_artists(
        warehouse.song.read(), warehouse.artist.read()
    )
    return salted_lookup(
        play, catalog, ["contentid"], find_hot_keys(play, ["contentid"]), "left"
    )
