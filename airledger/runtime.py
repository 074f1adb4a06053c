"""Execution helpers: shared scratch space, lineage truncation and parallelism.

Intermediate results are written to the shared folder set by ``spark.checkpoint.dir``, so they
survive executor loss.
"""

import tempfile
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import reduce
from threading import Lock
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    collect_set,
    inline,
    lit,
    pmod,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from airledger.sources.folder import Folder, ManagedFolder

Stored = TypeVar("Stored")

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SMALL_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "24m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.compression.codec": "zstd",
}
_WAVE_ROWS = 10_000_000
_MAX_WAVES = 8
_settings_lock = Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_scope: ContextVar[list[ManagedFolder]] = ContextVar("scratch_scope")
_table_folders: WeakKeyDictionary[DataFrame, ManagedFolder] = WeakKeyDictionary()


def shared_dir(spark: SparkSession) -> str:
    """Return the folder shared by all executors, and ensure a checkpoint directory is set.

    Only a local session may leave it unconfigured, in which case a temporary folder is used.
    """
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if context.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="airledger-"))
        checkpoint_dir = context.getCheckpointDir()
    if not context.getCheckpointDir():
        context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def _create_scratch_folder(spark: SparkSession, label: str) -> ManagedFolder:
    folder = ManagedFolder(Folder(spark, shared_dir(spark)), label)
    _scope.get([]).append(folder)
    return folder


def scratch_dir(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when its :func:`scratch_scope` or the application exits."""
    return _create_scratch_folder(spark, label).path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Track the scratch folders and tables created in this context and delete them on exit."""
    created_folders: list[ManagedFolder] = []
    token = _scope.set(created_folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at job completion instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use smaller partitions and Zstandard output for highly compressible data.

    Spark sizes partitions by compressed bytes. A play is about twenty times larger in memory than on
    disk, so default-sized tasks spill. Arrow batches are kept small because Python workers hold several
    copies of each. Settings already set on the session are not overridden. Overrides are
    reference-counted, so contexts may overlap.
    """
    with _settings_lock:
        keys = [
            key
            for key in _SMALL_TASK_SETTINGS
            if _setting_ref_counts[spark, key] or not spark.conf.get(key, None)
        ]
        for key in keys:
            spark.conf.set(key, _SMALL_TASK_SETTINGS[key])
            _setting_ref_counts[spark, key] += 1
    try:
        yield
    finally:
        with _settings_lock:
            for key in keys:
                _setting_ref_counts[spark, key] -= 1
                if not _setting_ref_counts[spark, key]:
                    del _setting_ref_counts[spark, key]
                    spark.conf.unset(key)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a reliable checkpoint, or as a scratch table inside a :func:`scratch_scope`."""
    if _scope.get(None) is not None:
        return scratch_table(rows)
    shared_dir(rows.sparkSession)
    return rows.checkpoint()


def scratch_table(rows: DataFrame, bulky: bool = False) -> DataFrame:
    """Materialize ``rows`` as a Parquet table in shared scratch space.

    Iterative algorithms use this instead of a checkpoint. A checkpoint inherits its plan's size estimate,
    which every join multiplies, whereas a table is planned from its actual size. Set ``bulky`` for large
    rows, such as full texts, to use Zstandard compression, which trades a little time for much less disk.
    """
    return _write_scratch_table(
        _create_scratch_folder(rows.sparkSession, "step"),
        rows,
        "zstd" if bulky else None,
    )


def scratch_result(spark: SparkSession, step: Callable[[], DataFrame]) -> DataFrame:
    """Materialize the result of ``step`` as a :func:`scratch_table` and delete its intermediate scratch data."""
    folder = _create_scratch_folder(spark, "step")
    with scratch_scope():
        return _write_scratch_table(folder, step())


def _write_scratch_table(
    folder: ManagedFolder, rows: DataFrame, compression: str | None = None
) -> DataFrame:
    rows.write.parquet(f"{folder.path}/rows", compression=compression)
    table = rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _table_folders[table] = folder
    return table


@contextmanager
def in_waves(
    rows: DataFrame, key: str, n_rows: int, step: Callable[[DataFrame], DataFrame]
) -> Iterator[DataFrame]:
    """Apply ``step`` to ``rows`` in batches and yield the result, which is valid only in this context.

    ``step`` must process each ``key`` independently. Large inputs are split by key hash into separate jobs,
    so that with :func:`freeing_shuffles` only part of a large shuffle is on disk at any time. ``n_rows``
    may be an estimate, as it never affects the result.
    """
    n_batches = min(n_rows // _WAVE_ROWS + 1, _MAX_WAVES)
    if n_batches == 1:
        yield step(rows)
        return
    batch_id = pmod(xxhash64(key), lit(n_batches))
    batch_results = [
        scratch_table(step(rows.where(batch_id == i))) for i in range(n_batches)
    ]
    try:
        yield reduce(DataFrame.union, batch_results)
    finally:
        discard(*batch_results)


def discard(*tables: DataFrame) -> None:
    """Delete tables created by :func:`scratch_table`. They must not be read afterwards."""
    for table in tables:
        _table_folders.pop(table).remove()


def write_with_metrics(
    write_fn: Callable[[DataFrame], Stored], rows: DataFrame, **metrics: Column
) -> tuple[Stored, dict[str, Any]]:
    """Return the result of ``write_fn(rows)`` and the aggregate metrics observed in the same pass.

    Metrics are collected in the job's final stage, where retried tasks are counted only once.
    """
    observation = Observation()
    result = write_fn(
        rows.observe(
            observation, *[metric.alias(name) for name, metric in metrics.items()]
        )
    )
    return result, observation.get


def partition_values(value: Column | str) -> Column:
    """Build a :func:`write_with_metrics` aggregate of distinct dates or buckets as a space-separated string.

    Its size is bounded by the number of dates or buckets, regardless of row count.
    """
    return array_join(collect_set(value).cast("array<string>"), " ")


def with_columns_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated once per row.

    Predicate pushdown duplicates a derived column's expression for every reference in a filter.
    Emitting the columns from a generator blocks that pushdown.
    """
    passthrough_cols = [name for name in rows.columns if name not in columns]
    packed = struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select(*passthrough_cols, packed.alias("_packed")).select(
        *passthrough_cols, inline(array("_packed"))
    )


def repartition_small_scan(scan: DataFrame, key: str) -> DataFrame:
    """Repartition a file scan across all cores, unless it already has more splits than cores.

    A scan with exactly one split per core is still repartitioned, as splits with no row group are empty.
    Splits are counted under :func:`small_tasks`, so at most one small split per core is shuffled.
    """
    n_cores = scan.sparkSession.sparkContext.defaultParallelism
    with small_tasks(scan.sparkSession):
        n_splits = scan.rdd.getNumPartitions()
    return scan if n_splits > n_cores else scan.repartition(n_cores, key)


def repartition_for_fan_out(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` into exactly ``spark.sql.shuffle.partitions`` partitions.

    Use before a step that does expensive work on small rows. Adaptive query execution sizes partitions
    by input bytes and would otherwise coalesce such a step into very few tasks.
    """
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame from tuples via Arrow, so reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
