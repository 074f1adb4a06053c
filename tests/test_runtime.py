"""Tests for intermediate result storage and job behavior on empty input."""

from types import SimpleNamespace

import pytest

from airledger.queries import airplay, catalog, loading, log, relations, streams
from airledger.runtime import (
    discard,
    scratch_dir,
    scratch_scope,
    scratch_table,
    shared_dir,
    repartition_small_scan,
)
from airledger.sources.folder import Folder


def make_fake_session(master: str, settings: dict[str, str]) -> SimpleNamespace:
    """Return a fake SparkSession that records each checkpoint directory it is given in ``checkpoints``."""
    checkpoints = []
    context = SimpleNamespace(
        master=master, getCheckpointDir=str, setCheckpointDir=checkpoints.append
    )
    return SimpleNamespace(conf=settings, sparkContext=context, checkpoints=checkpoints)


def test_cluster_uses_configured_checkpoint_dir():
    session = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared"})
    assert [shared_dir(session)] == session.checkpoints == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_dir(make_fake_session(master, {}))


def test_scratch_dirs_are_unique_and_under_shared_dir(spark):
    first, second = (scratch_dir(spark, "test") for _ in range(2))
    assert first != second
    assert first.startswith(shared_dir(spark))


def test_scratch_scope_deletes_only_its_own_tables(spark):
    def exists(df):
        return Folder(spark, df.inputFiles()[0]).exists()

    outer_df = scratch_table(spark.range(3))
    with scratch_scope():
        inner_df = scratch_table(outer_df)
    assert (exists(outer_df), exists(inner_df)) == (True, False)
    with pytest.raises(KeyError):
        discard(spark.read.parquet(*outer_df.inputFiles()))
    discard(outer_df)
    assert not exists(outer_df)


def test_only_small_scans_are_repartitioned(spark):
    cores = spark.sparkContext.defaultParallelism
    assert (
        repartition_small_scan(
            spark.range(99, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == cores
    )
    large_df = spark.range(999, numPartitions=cores + 1)
    assert repartition_small_scan(large_df, "id") is large_df


@pytest.mark.parametrize(
    "query",
    [
        loading.pages_to_warehouse,
        log.replay_log_carry_over,
        airplay.approx_heavy_songs,
        relations.song_flow_rank,
        relations.frequent_song_sets,
        relations.simulcast_networks,
        catalog.artist_alias_groups,
        streams.stream_new_airings,
        streams.stream_scan_sessions,
    ],
)
def test_empty_input_returns_empty_result(spark, empty_data, query):
    assert query(spark, empty_data).collect() == []


def test_bulky_scratch_table_stores_same_rows_in_fewer_bytes(spark):
    df = spark.range(20_000, numPartitions=1).selectExpr(
        "sha2(CAST(id AS STRING), 256) AS text"
    )
    with scratch_scope():
        default_df = scratch_table(df)
        bulky_df = scratch_table(df, bulky=True)
        assert bulky_df.collect() == default_df.collect()
        bulky_bytes, default_bytes = (
            Folder(spark, table.inputFiles()[0]).n_bytes()
            for table in (bulky_df, default_df)
        )
        assert bulky_bytes < 0.7 * default_bytes
