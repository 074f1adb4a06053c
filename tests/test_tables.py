import dataclasses

import pytest
from pyspark import TaskContext
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit, raise_error, when

from airledger.runtime import create_small_df
from airledger.sources.folder import Folder
from airledger.sources.keyed_table import KeyedTable
from airledger.sources.table import MicroBatch, Table
from tests.helpers import get_final_plan, collect_sorted_rows

SCHEMA = "id BIGINT, part INT"


@pytest.fixture
def frame(spark):
    return lambda *rows: create_small_df(spark, rows, SCHEMA)


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, tmp_path / "table", SCHEMA, id_column="id", partition_by="part")


def test_missing_table_reads_as_empty_and_is_created_on_append(table, frame):
    assert collect_sorted_rows(table.read()) == []
    assert [
        table.append(df) for df in (frame(), frame((1, 1), (5, None)), frame((3, 1)))
    ] == [0, 2, 1]
    assert collect_sorted_rows(table.read()) == [(1, 1), (3, 1), (5, None)]
    assert (table.summary().n_rows, table.summary().last_id) == (3, 5)


def test_self_overwrite_preserves_reader_snapshot(table, frame):
    table.append(frame((1, 1), (9, 2)))
    snapshot_df = table.read()
    assert table.replace(table.read().filter("id < 9")) == 1
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    assert collect_sorted_rows(snapshot_df) == [(1, 1), (9, 2)]
    assert table.summary().last_id == 9
    assert (table.clear(), collect_sorted_rows(table.read())) == (1, [])


@pytest.mark.parametrize("write", [Table.append, Table.replace])
def test_failed_write_exposes_no_partial_data(spark, tmp_path, frame, write):
    table = Table(spark, tmp_path, SCHEMA)
    table.append(frame((1, 1)))
    failing_expr = when(col("id") < 7, 0).otherwise(raise_error("last task fails"))
    with pytest.raises(PySparkException, match="last task fails"):
        write(table, spark.range(8, numPartitions=8).withColumn("part", failing_expr))
    assert collect_sorted_rows(table.read()) == [(1, 1)]


def test_failed_commit_cleans_up_temporary_files(table, frame, tmp_path, stop_at):
    with stop_at("table"), pytest.raises(InterruptedError):
        table.append(frame((1, 1)))
    assert not list((tmp_path / "table").iterdir())


def test_task_retries_do_not_duplicate_or_miscount_rows(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost midway")

    df = spark.range(100, numPartitions=4).withColumn("part", lit(0))
    table = Table(spark, tmp_path, SCHEMA)
    assert table.append(df.mapInArrow(fail_first_attempt, df.schema)) == 100
    assert collect_sorted_rows(table.read()) == collect_sorted_rows(df)


def test_micro_batch_append_is_idempotent_per_stream(table, frame):
    for batch_key in (("a", 0), ("a", 0), ("a", 1), ("a", 0), ("b", 0)):
        table.append(frame((batch_key[1], 0)), MicroBatch(*batch_key))
    assert collect_sorted_rows(table.read(), "id") == [(0,), (0,), (1,)]


def test_compaction_preserves_rows_and_metadata(table, frame):
    for batch_id in range(2):
        table.append(frame((batch_id, 0)), MicroBatch("a", batch_id), deduplicated=True)
    summary_before = table.summary()
    table.compact()
    assert table.summary() == dataclasses.replace(
        summary_before, version=2, batch=1, partitions={"0": [1]}
    )
    assert collect_sorted_rows(table.read()) == [(0, 0), (1, 0)]
    assert summary_before.deduplicated
    table.append(frame((0, 0)))
    assert not table.summary().deduplicated


def test_read_partitions_lists_only_requested_partitions(table, frame):
    for rows in ([(1, 1), (2, 2)], [(3, 1)], [(4, 2)]):
        table.append(frame(*rows))
    assert collect_sorted_rows(table.read_partitions([2, 9])) == [(2, 2), (4, 2)]
    assert "InMemoryFileIndex(2 paths)" in get_final_plan(table.read_partitions([2, 9]))
    assert collect_sorted_rows(table.read_partitions([9])) == []


def test_plain_parquet_is_read_only(table, frame):
    frame((1, 1)).write.parquet(table.folder.path)
    assert collect_sorted_rows(table.read()) == [(1, 1)]
    with pytest.raises(ValueError, match="holds other data"):
        table.replace(frame((2, 2)))


def test_conflicting_write_fails_instead_of_losing_rows(spark, tmp_path):
    for name in ("mine", "theirs"):
        (tmp_path / name).mkdir()
    with pytest.raises(FileExistsError):
        Folder(spark, tmp_path / "mine").move_to(Folder(spark, tmp_path / "theirs"))


def test_compaction_preserves_upserts_and_deletes(spark, tmp_path, frame):
    table = KeyedTable(spark, tmp_path, SCHEMA, ["id"], compact_every=2)
    table.upsert(frame((1, 0), (2, 0), (3, 0)), MicroBatch("s", 0))
    table.upsert(frame((1, None)), MicroBatch("s", 1), retired=frame((2, 0), (3, 0)))
    table.upsert(frame((3, 2), (4, 2)), MicroBatch("s", 2))
    table.upsert(frame((1, 9)), MicroBatch("s", 2))
    table.upsert(frame((4, 3)), MicroBatch("s", 3))
    assert collect_sorted_rows(table.read()) == [(1, None), (3, 2), (4, 3)]
    assert (tmp_path / "version=2").exists()


def test_compaction_rewrites_only_hot_partition(spark, tmp_path, frame):
    table = KeyedTable(
        spark, tmp_path, SCHEMA, ["part", "id"], compact_every=2, partition_by="part"
    )
    table.upsert(frame((0, 1), (0, 2)))
    for row_id in range(1, 6):
        table.upsert(frame((row_id, 2)), retired=frame((row_id - 1, 2), (row_id, 2)))
    assert collect_sorted_rows(table.read()) == [(0, 1), (5, 2)]
    assert len(table.partitions()["2"]) <= 2
    assert len(list(tmp_path.rglob("part=1"))) == 1


def test_update_supersedes_compaction_triggered_by_replay(spark, tmp_path, frame):
    def open_table(compact_every):
        return KeyedTable(
            spark, tmp_path, SCHEMA, ["part", "id"], compact_every, partition_by="part"
        )

    for batch_id in range(2):
        open_table(9).upsert(frame((batch_id, 1)), MicroBatch("s", batch_id))
    open_table(1).upsert(frame((1, 1)), MicroBatch("s", 1))
    open_table(9).upsert(frame(), MicroBatch("s", 2), retired=frame((0, 1)))
    assert collect_sorted_rows(open_table(9).read()) == [(1, 1)]
