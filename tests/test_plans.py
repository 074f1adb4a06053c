"""Tests for the physical plan properties that queries need in order to scale to large tables."""

import re

import pytest
from pyspark.sql.functions import col, expr

from airledger.operators.stations import DEFAULT_SITE, join_station_pages
from airledger.operators.tracks import track_lists
from airledger.queries import airplay, catalog, loading, log, monitoring, scraping
from tests.helpers import get_final_plan, count_rows_per_partition, spark_settings


def test_payloads_are_parsed_once_in_jvm(spark, awkward_data):
    plan = get_final_plan(monitoring.reconcile_log_warehouse(spark, awkward_data))
    assert plan.count("from_json(") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    ("query", "scanned"),
    [
        (airplay.approx_heavy_songs, {"contentid"}),
        (log.play_count, set()),
        (loading.unknown_artists, {"seq", "trackartist", "name"}),
        (monitoring.station_clock_offsets, {"scantime", "station", "playtime"}),
        (scraping.station_pages, {"page_id", "url", "scan_ts", "station"}),
    ],
)
def test_scans_prune_unused_columns(spark, awkward_data, query, scanned):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(query(spark, awkward_data))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == scanned


def test_null_filters_are_pushed_down(spark, awkward_data):
    plan = get_final_plan(airplay.collapse_airings(spark, awkward_data))
    assert "PushedFilters: [IsNotNull(contentid), IsNotNull(playtime)]" in plan


@pytest.mark.parametrize(
    "query",
    [
        airplay.on_air_hourly,
        airplay.song_spread,
        catalog.title_versions,
        monitoring.scan_overlap,
    ],
)
def test_plans_avoid_cross_joins_and_single_partition_shuffles(
    spark, awkward_data, query
):
    assert not re.search(
        "Cartesian|NestedLoop|SinglePartition",
        get_final_plan(query(spark, awkward_data)),
    )


def test_station_join_parses_html_before_shuffle_and_distributes_hot_key(
    spark, many_partitions
):
    stations = spark.range(1000).select(col("id").cast("string").alias("station"))
    pages = spark.range(4000).select(
        col("id").alias("page_id"),
        DEFAULT_SITE.url(expr("string(if(id % 2 = 0, 0, id % 1000))")).alias("url"),
        expr("concat('<p>', id)").alias("html"),
    )
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_station_pages(stations, pages, parse=track_lists)
        downstream_plan, upstream_plan = get_final_plan(joined_df).split(
            "ArrowEvalPython"
        )
        assert "Exchange" in downstream_plan
        assert "Exchange" not in upstream_plan.split("Range")[0]
        assert max(count_rows_per_partition(joined_df)) < 1000
