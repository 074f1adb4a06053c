"""Extract tracks from "recently played" pages."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, transform

from airledger.functions.arrays import fill_forward
from airledger.functions.fields import format_scan_time
from airledger.functions.selectors import Field
from airledger.operators.extraction import explode_records, parse_pages

# CSS selectors and field definitions for a playlist page.
TRACK_SELECTOR = ".playlist-track-container"
DATE_HEADER_SELECTOR = ".playlist-date-header"
PAGE_FIELDS = {"playdate": Field((DATE_HEADER_SELECTOR, "span"))}
TRACK_FIELDS = {
    "playtime": Field((".playlist-track-time", "span")),
    "tracktitle": Field((".track-title",)),
    "trackartist": Field((".track-artist",)),
    "contentid": Field(attribute="data-contentid"),
}

_INHERITED_FIELDS = ("playtime", "tracktitle", "trackartist")


def raw_track_lists(
    pages: DataFrame, fields: Mapping[str, Field] = TRACK_FIELDS
) -> DataFrame:
    """Return one row per page with its date and an array per track field; missing markup yields null."""
    return parse_pages(pages, PAGE_FIELDS, TRACK_SELECTOR, fields)


def track_lists(
    pages: DataFrame, fields: Mapping[str, Field] = TRACK_FIELDS
) -> DataFrame:
    """Return :func:`raw_track_lists` with missing values filled to match the log format.

    A missing time, title or artist is forward-filled from the previous track on the page. A missing
    date or content id becomes ''. The arrays are filled within each row, so no shuffle is needed.
    """
    return raw_track_lists(pages, fields).withColumns(
        {
            "playdate": coalesce("playdate", lit("")),
            "contentid": transform(
                "contentid", lambda content_id: coalesce(content_id, lit(""))
            ),
            **{
                name: fill_forward(col(name))
                for name in _INHERITED_FIELDS
                if name in fields
            },
        }
    )


def explode_tracks(parsed_pages: DataFrame) -> DataFrame:
    """Explode per-page track lists into one row per track."""
    return explode_records(parsed_pages, list(TRACK_FIELDS))


def extract_tracks(pages: DataFrame, *, inherit: bool = True) -> DataFrame:
    """Extract one row per track. With ``inherit=False``, missing values stay null."""
    return explode_tracks(track_lists(pages) if inherit else raw_track_lists(pages))


def extract_dated_tracks(pages: DataFrame) -> DataFrame:
    """Extract tracks with ``track_date`` from the preceding header and ``page_date`` from the first header.

    The two differ on pages that span midnight, where the log dates the older tracks one day late.
    """
    fields = {
        "contentid": TRACK_FIELDS["contentid"],
        "playtime": TRACK_FIELDS["playtime"],
        "track_date": Field(("span",), above=DATE_HEADER_SELECTOR),
    }
    return (
        explode_records(track_lists(pages, fields), list(fields))
        .withColumnRenamed("playdate", "page_date")
        .withColumn("track_date", coalesce("track_date", "page_date"))
        .withColumn("redated", col("track_date") != col("page_date"))
    )


def plays_per_page(pages: DataFrame) -> DataFrame:
    """Count the tracks on each page as ``n_tracks``, including pages with no tracks."""
    return parse_pages(pages, {}, TRACK_SELECTOR).withColumnRenamed(
        "n_records", "n_tracks"
    )


def with_scantime(tracks: DataFrame) -> DataFrame:
    """Add ``scantime``, the page's ``scan_ts`` as a string in the log format."""
    return tracks.withColumn("scantime", format_scan_time(col("scan_ts")))
