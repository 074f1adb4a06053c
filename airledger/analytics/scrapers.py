"""Scraper health reports based on landed pages and stored plays."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    count_if,
    floor,
    lag,
    lit,
    min_by,
    sha2,
    size,
    struct,
    to_date,
    to_json,
    unhex,
    when,
    zeroifnull,
)

from airledger.analytics.airings import get_timed_plays
from airledger.functions.clock import seconds_between, span
from airledger.operators.ordering import assign_sequence, with_previous_time
from airledger.operators.stations import DEFAULT_SITE, Site, station_urls
from airledger.operators.tracks import TRACK_FIELDS, raw_track_lists, track_lists
from airledger.runtime import materialize
from airledger.schemas import AIRING_KEY, PLAY_KEY, SCAN_KEY

_MISSING_COUNT_FIELDS = {
    "n_no_time": "playtime",
    "n_no_title": "tracktitle",
    "n_no_artist": "trackartist",
    "n_no_id": "contentid",
}


def markup_drift(pages: DataFrame) -> DataFrame:
    """Count how often expected markup is missing, per URL and scan date."""
    n_tracks = col("n_records")
    missing_counts = [
        F.sum(n_tracks - size(array_compact(field))).alias(name)
        for name, field in _MISSING_COUNT_FIELDS.items()
    ]
    return (
        raw_track_lists(pages)
        .groupBy("url", to_date("scan_ts").alias("scan_date"))
        .agg(
            count("*").alias("n_pages"),
            count_if(n_tracks == 0).alias("n_empty_pages"),
            F.sum(n_tracks).alias("n_tracks"),
            F.sum(when(col("playdate").isNull(), n_tracks).otherwise(0)).alias(
                "n_no_date"
            ),
            *missing_counts,
        )
    )


def stale_page_runs(pages: DataFrame) -> DataFrame:
    """Find runs of consecutive scans of a URL that returned the same track list.

    Uses gaps and islands: pages are numbered in scan order, once per URL and once per URL and track
    list. The difference is constant only within a run, so no URL has to be sorted in a single task.
    """
    digest = unhex(sha2(to_json(struct(*TRACK_FIELDS)), 256))
    page_digests = materialize(
        track_lists(pages)
        .filter(col("n_records") > 0)
        .select("page_id", "url", "scan_ts", "n_records", digest.alias("digest"))
    )
    numbered = assign_sequence(page_digests, ["url", "scan_ts", "page_id"], "in_url")
    numbered = assign_sequence(numbered, ["url", "digest", "in_url"], "in_list")
    return (
        numbered.groupBy("url", "digest", (col("in_url") - col("in_list")).alias("run"))
        .agg(
            min_by("page_id", "in_url").alias("first_page_id"),
            F.min("scan_ts").alias("first_scan"),
            F.max("scan_ts").alias("last_scan"),
            count("*").alias("n_pages"),
            F.max("n_records").alias("n_tracks"),
        )
        .filter(col("n_pages") > 1)
        .select(
            "first_page_id", "url", "first_scan", "last_scan", "n_pages", "n_tracks"
        )
    )


def station_coverage(
    stations: DataFrame, pages: DataFrame, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Reconcile the station list with landed pages, reporting scan status and failed fetches per URL."""
    listed_urls = (
        station_urls(stations, site).groupBy("url").agg(count("*").alias("n_lines"))
    )
    page_stats = pages.groupBy("url").agg(
        count("*").alias("n_pages"),
        count_if(coalesce("html", lit("")) == "").alias("n_failed"),
        F.min("scan_ts").alias("first_scan"),
        F.max("scan_ts").alias("last_scan"),
    )
    status = (
        when(col("n_lines").isNull(), "unlisted")
        .when(col("n_pages").isNull(), "never_scanned")
        .otherwise("scanned")
    )
    count_cols = ["n_lines", "n_pages", "n_failed"]
    return (
        listed_urls.join(page_stats, "url", "full")
        .select("url", status.alias("status"), *count_cols, "first_scan", "last_scan")
        .fillna(0, count_cols)
    )


def scan_overlap(play: DataFrame) -> DataFrame:
    """Count the tracks in each scan that also appeared in the station's previous scan.

    A track is shared if it was last seen in that previous scan. Each window partition has one row
    per distinct scan time of an airing, so its size is bounded by time regardless of duplicate rows.
    """
    scans = with_previous_time(play.select(*SCAN_KEY).distinct(), "station", "scantime")
    last_seen = lag("scantime").over(
        Window.partitionBy(*AIRING_KEY).orderBy("scantime")
    )
    track_counts = (
        get_timed_plays(play)
        .select(*PLAY_KEY)
        .distinct()
        .withColumn("last_shown", last_seen)
        .groupBy(*SCAN_KEY, "last_shown")
        .agg(count("*").alias("n"))
    )
    previous_scan = col("previous")
    return (
        scans.join(track_counts, list(SCAN_KEY), "left")
        .groupBy(
            *SCAN_KEY,
            (col("scantime") - previous_scan).cast("bigint").alias("gap_seconds"),
        )
        .agg(
            zeroifnull(F.sum("n")).alias("n_tracks"),
            F.sum(
                when(col("last_shown") == previous_scan, col("n")).otherwise(0)
            ).alias("n_shared"),
        )
        .withColumn(
            "possible_gap", col("gap_seconds").isNotNull() & (col("n_shared") == 0)
        )
    )


def station_clock_offsets(play: DataFrame) -> DataFrame:
    """Estimate how many hours each station's clock is ahead of the scraper's, as the mode across scans."""
    scantime = col("scantime")
    max_offset = span(hours=12)
    offset_hours = floor((seconds_between(scantime, col("newest")) + 1800) / 3600).cast(
        "int"
    )
    return (
        play.filter(
            col("playtime").between(scantime - max_offset, scantime + max_offset)
        )
        .groupBy(*SCAN_KEY)
        .agg(F.max("playtime").alias("newest"))
        .groupBy("station", offset_hours.alias("vote"))
        .agg(count("*").alias("n"))
        .groupBy("station")
        .agg(
            F.min(struct(-col("n"), "vote"))["vote"].alias("offset_hours"),
            F.sum("n").alias("n_scans"),
            F.max("n").alias("n_agreeing"),
        )
    )
