"""Tests for the shuffles, disk usage and per-task memory that limit each job's input size."""

import re
from pathlib import Path
from typing import NamedTuple
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, lit, spark_partition_id

from airledger import runtime, schemas
from airledger.analytics import airings, charts, networks
from airledger.models import anomalies, recommendation
from airledger.operators import dimensions, graph, joins, overlap, pagerank, plays
from airledger.operators.records import validate_staged_records
from airledger.plans import load, scrape
from airledger.queries import loading, scraping, streams
from airledger.sources.warehouse import Warehouse
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    minute,
    make_play_table,
    collect_sorted_rows,
    spark_settings,
)

SPLIT_SIZE = "spark.sql.files.maxPartitionBytes"
BATCH_SIZE = "spark.sql.execution.arrow.maxBytesPerBatch"
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Write(NamedTuple):
    path: str
    plan: str
    split_size: str
    batch_size: str
    frees_shuffles: bool


@pytest.fixture
def writes(monkeypatch):
    """Record each Parquet write in a test, with its physical plan and Spark settings."""
    recorded_writes = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path, *args, **options):
        plan = writer._df._jdf.queryExecution().executedPlan().toString()
        conf = writer._spark.conf
        sizes = conf.get(SPLIT_SIZE), conf.get(BATCH_SIZE)
        recorded_writes.append(
            Write(str(path), plan, *sizes, conf.get(SHUFFLE_CLEANUP) == "true")
        )
        original_write(writer, path, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    with runtime.scratch_scope():
        yield recorded_writes


@pytest.fixture
def no_broadcasts(spark):
    """Disable automatic broadcast joins so small tables use the same join strategy as large ones."""
    with spark_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


def get_shuffle_keys(df):
    """Run a query and return the keys of each of its shuffles."""
    matches = re.findall(r"- Exchange hashpartitioning\((.*)", get_final_plan(df))
    return [set(re.findall(r"(\w+)#", keys)) for keys in matches]


@pytest.fixture
def play(spark):
    return make_play_table(
        spark,
        [(station, i * i % 23, minute(4 * i)) for station in "ab" for i in range(30)],
    )


def test_in_waves_matches_single_job_result(spark, writes, monkeypatch):
    monkeypatch.setattr(runtime, "_WAVE_ROWS", 40)
    df = spark.range(100).select((col("id") % 10).alias("key"))
    with runtime.in_waves(
        df, "key", 100, lambda batch_df: batch_df.groupBy("key").count()
    ) as counts_df:
        assert collect_sorted_rows(counts_df) == [(key, 10) for key in range(10)]
    assert [Path(write.path.removeprefix("file:")).exists() for write in writes] == [
        False
    ] * 3


def test_page_rank_caches_edges_and_distributes_hub_edges(spark, writes, monkeypatch):
    transitions = [(0, 1, 0.5), (0, 2, 0.5), (1, 0, 1.0), (2, 0, 1.0)]
    transitions = runtime.create_small_df(
        spark, transitions, "node BIGINT, target BIGINT, probability DOUBLE"
    )
    monkeypatch.setattr(graph, "_HUB_LINKS", 1)
    scores_df = pagerank.page_rank(spark.range(3).toDF("node"), transitions)
    assert_same_rows(scores_df.collect(), [(0, 36 / 74), (1, 19 / 74), (2, 19 / 74)])
    assert {
        "InMemoryTableScan" in write.plan
        for write in writes
        if "sum((mass" in write.plan
    } == {True}


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_refresh,
        loading.load_nearest_year,
        loading.load_audit,
        loading.refresh_warehouse,
    ],
)
def test_load_shuffles_stored_plays_once(spark, awkward_data, writes, job):
    job(spark, awkward_data)
    copy_plan, rewrite_plan, *_ = [
        write.plan for write in writes if "/play/" in write.path
    ]
    assert "Exchange" not in copy_plan
    assert (
        "Exchange"
        not in rewrite_plan.partition("Exchange rangepartitioning(scantime")[0]
    )


def test_vote_lookup_skips_non_candidate_songs(spark, monkeypatch):
    lookup_row_counts = []
    original_lookup = recommendation.lookup

    def spy_lookup(rows, per_key, keys, *how):
        if keys == ["peers", "contentid"]:
            lookup_row_counts.append(rows.count())
        return original_lookup(rows, per_key, keys, *how)

    monkeypatch.setattr(recommendation, "lookup", spy_lookup)
    recommendations_df = recommendation.top_unaired_songs(
        runtime.create_small_df(spark, [("a", 0)], "station STRING, peers INT"),
        spark.range(100).selectExpr("0 AS peers", "id AS contentid", "id AS vote"),
        spark.range(50).selectExpr("'a' AS station", "id AS contentid"),
        2,
    )
    assert collect_sorted_rows(recommendations_df, "pick_rank", "contentid") == [
        (1, 99),
        (2, 98),
    ]
    assert lookup_row_counts == [2]


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(2, 1), (1000, 2)])
def test_deduplication_uses_one_shuffle_unless_keys_are_skewed(
    spark, tmp_path, writes, n_copies, n_shuffles
):
    plays_df = make_play_table(
        spark, [("a", 1, minute(0))] * n_copies + [("a", 2, minute(4))]
    )
    table = Warehouse(spark, str(tmp_path)).copy_in(play=plays_df).play
    assert load.remove_duplicate_plays(table) == n_copies - 1
    assert collect_sorted_rows(table.read(), "id") == [(0,), (n_copies,)]
    assert writes[-1].plan.count("Exchange") == n_shuffles


def test_rollup_reads_plays_in_small_splits(play, writes):
    assert collect_sorted_rows(
        charts.airplay_rollup(play).filter("level = 'all'"), "n_airings"
    ) == [(60,)]
    assert [write.split_size for write in writes] == ["16m"]


def test_scrape_uses_small_arrow_batches(spark, writes):
    stations_df = runtime.create_small_df(spark, [("a",)], "station STRING")
    # The page is synthetic test data.
    page = 1, made_up.url("a"), made_up.make_page([("1:05 PM", "Title", "Artist", "7")])
    pages_df = runtime.create_small_df(
        spark, [page], "page_id BIGINT, url STRING, html STRING"
    )
    assert collect_sorted_rows(
        scrape.read_station_pages(stations_df, pages_df), "n_tracks"
    ) == [(1,)]
    assert [
        write.batch_size for write in writes if "ArrowEvalPython" in write.plan
    ] == ["2m"]


@pytest.mark.parametrize(
    "query", [scraping.extract_tracks_dated, scraping.extract_tracks]
)
def test_track_extraction_uses_small_arrow_batches(spark, awkward_data, writes, query):
    assert query(spark, awkward_data).count()
    assert [
        write.batch_size for write in writes if "ArrowEvalPython" in write.plan
    ] == ["2m"]


def test_track_deduplication_reuses_shuffle_by_scan(play, writes):
    assert anomalies.compute_scan_metrics(play).count() == 60
    assert not [
        line
        for line in writes[0].plan.splitlines()
        if "Exchange" in line and "playtime" in line
    ]


def test_unsorted_plays_are_written_as_one_file_per_date(spark, tmp_path):
    unsorted_df = make_play_table(
        spark, [("a", 1, minute(i * 36)) for i in range(800)]
    ).repartition(20)
    table = Warehouse(spark, str(tmp_path)).copy_in(play=unsorted_df).play
    assert len(table.read().inputFiles()) == 20


def test_simulcast_pairs_read_plays_in_small_splits(play, writes):
    assert collect_sorted_rows(
        networks.simulcast_pairs(play), "station_a", "station_b", "n_shared"
    ) == [("a", "b", 30)]
    assert {write.split_size for write in writes} == {"16m"}


def test_simulcast_networks_read_plays_in_small_splits(play, writes):
    assert collect_sorted_rows(
        networks.simulcast_networks(play), "station", "network"
    ) == [("a", "a"), ("b", "a")]
    assert writes[0].split_size == "16m"


def test_song_metadata_join_does_not_shuffle_hot_keys(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(joins, "_MAX_FREQUENT_KEYS", 10)
    contentid_expr = "CASE WHEN id < 40 THEN 1 WHEN id < 60 THEN 2 WHEN id >= 97 THEN id END AS contentid"
    plays_df = spark.range(100, numPartitions=5).selectExpr(
        "id", contentid_expr, "spark_partition_id() AS task"
    )
    songs_df = runtime.create_small_df(
        spark, [(1, "B", 7), (1, "A", None), (98, "C", 7), (99, "D", 8)], schemas.SONG
    )
    enriched_df = airings.with_song_metadata(
        plays_df, songs_df, runtime.create_small_df(spark, [(7, "X")], schemas.ARTIST)
    )
    metadata_by_id = dict.fromkeys(range(40), ("A", "X", True)) | {
        98: ("C", "X", True),
        99: ("D", None, True),
    }
    expected = [
        (play_id, *metadata_by_id.get(play_id, (None, None, False)))
        for play_id in range(100)
    ]
    assert (
        collect_sorted_rows(enriched_df, "id", "title", "artist_name", "has_song")
        == expected
    )
    row_partitions = collect_sorted_rows(
        enriched_df.select("id", "task", spark_partition_id())
    )
    assert [
        play_id for play_id, before, after in row_partitions if before != after
    ] == [97, 98, 99]


def test_large_batch_aggregation_and_join_share_one_shuffle(spark, no_broadcasts):
    stored_df = make_play_table(
        spark, [("a", 1, minute(0))] * 2 + [("a", None, minute(4))]
    )
    records_df = make_play_table(
        spark, [("a", 1, minute(0))] + [("a", 2, minute(4))] * 2
    ).withColumnRenamed("id", "seq")
    large_batch_df = plays.missing_plays(records_df, stored_df)
    small_batch_df = plays.missing_plays(records_df, stored_df, 3)
    assert get_shuffle_keys(large_batch_df) == [set(schemas.PLAY_KEY)] * 2
    assert (
        collect_sorted_rows(large_batch_df)
        == collect_sorted_rows(small_batch_df)
        == [(minute(5), "a", 2, minute(4), 1, 2)]
    )


def test_scan_with_many_small_splits_is_not_repartitioned(spark, tmp_path, monkeypatch):
    monkeypatch.setitem(runtime._SMALL_TASK_SETTINGS, SPLIT_SIZE, "1k")
    spark.range(5000, numPartitions=2).write.parquet(str(tmp_path / "rows"))
    scan_df = spark.read.parquet(str(tmp_path / "rows"))
    assert runtime.repartition_small_scan(scan_df, "id") is scan_df


def test_load_looks_up_credits_only_for_new_and_unlinked_songs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        dimensions, "first_credits", credits_spy := Mock(wraps=dimensions.first_credits)
    )
    warehouse = Warehouse(spark, str(tmp_path)).copy_in(
        artist=runtime.create_small_df(spark, [(1, "Old")], schemas.ARTIST),
        song=runtime.create_small_df(
            spark, [(1, "A", 1), (2, "B", 1), (2, "C", None)], schemas.SONG
        ),
    )
    # The records are synthetic test data.
    scan_fields = "Monday, 04-Dec-17 13:10:00 UTC", "a", "Monday, Dec 4", "1:05 PM"
    staged_df = runtime.create_small_df(
        spark,
        [(n, *scan_fields, "D", "New", str(n)) for n in (1, 2, 3)],
        schemas.STAGING,
    )
    counts = load.load_batch(
        load.prepare_batch(validate_staged_records(staged_df)), warehouse
    )
    assert (counts.artists, counts.songs, counts.linked) == (1, 1, 2)
    assert collect_sorted_rows(warehouse.song.read()) == [
        (1, "A", 1),
        (2, "B", 1),
        (2, "C", 2),
        (3, "D", 2),
    ]
    assert collect_sorted_rows(credits_spy.call_args.args[0], "contentid") == [
        (2,),
        (3,),
    ]


@pytest.mark.parametrize(("max_suspects", "n_shuffled"), [(2, 22), (1, 102)])
def test_only_scans_with_candidate_duplicates_are_shuffled(
    spark, tmp_path, monkeypatch, max_suspects, n_shuffled
):
    monkeypatch.setattr(plays, "_FEW_PLAYS", 0)
    monkeypatch.setattr(plays, "_MAX_SUSPECT_SCANS", max_suspects)
    monkeypatch.setattr(
        plays, "in_scan_order", shuffle_spy := Mock(wraps=plays.in_scan_order)
    )
    unique_rows = [
        (n, minute(n // 10 * 500), "a", n % 10 or None, minute(n) if n else None)
        for n in range(100)
    ]
    duplicate_rows = [(100, *unique_rows[0][1:]), (101, *unique_rows[57][1:])]
    plays_df = runtime.create_small_df(
        spark, duplicate_rows + unique_rows, schemas.PLAY
    )
    table = Warehouse(spark, str(tmp_path)).copy_in(play=plays_df).play
    assert load.remove_duplicate_plays(table) == 2
    assert collect_sorted_rows(table.read().drop("scan_date")) == unique_rows
    assert shuffle_spy.call_args.args[0].count() == n_shuffled


@pytest.mark.parametrize("listed_crowd", [2, 256])
def test_overlap_is_exact_for_any_group_size_and_shuffles_numeric_ids(
    spark, writes, monkeypatch, listed_crowd
):
    monkeypatch.setattr(overlap, "_LISTED_CROWD", listed_crowd)
    item_sets = {
        f"s{n:03}": {
            0,
            100 + n // 12,
            200 + n // 3,
            400 + n // 2,
            600 + n // 2,
            900 + n,
        }
        for n in range(300)
    }
    memberships = [
        (owner, item) for owner, items in item_sets.items() for item in items
    ]
    memberships = runtime.create_small_df(spark, memberships, "owner STRING, item INT")
    pairs_df = overlap.overlapping_pairs(memberships, lambda smaller, larger: lit(3))
    overlap_counts = [
        (a, b, len(item_sets[a] & item_sets[b]))
        for a in item_sets
        for b in item_sets
        if a < b
    ]
    assert collect_sorted_rows(pairs_df, "owner_a", "owner_b", "n_shared") == [
        pair for pair in overlap_counts if pair[2] >= 3
    ]
    exchanges = [
        line
        for write in writes
        for line in write.plan.splitlines()
        if "Exchange hash" in line
    ]
    assert any("partner_number#" in line for line in exchanges)
    assert not any("partner#" in line for line in exchanges)
