"""Versioned Parquet tables with atomic commits.

Rows are written to a hidden directory and then renamed into place::

    <table>/version=2/batch=1/part-....parquet

``append`` adds a batch to the latest version and ``replace`` starts a new version. Committed data is
immutable, so a job can overwrite a table that it is reading, readers see a consistent snapshot, and
an interrupted write leaves the table unchanged. A table supports only one writer at a time and
requires a file system with atomic directory renames.
"""

import dataclasses
import json
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, regexp_extract
from pyspark.sql.types import StructType

from airledger.runtime import write_with_metrics, create_small_df
from airledger.sources.folder import Folder, ManagedFolder

_SUMMARY_FILE = "_summary.json"
_FIRST_VERSION_PREFIX = "first_version="


class MicroBatch(NamedTuple):
    """A stream id and batch number, used as an idempotency key to detect replayed micro-batches."""

    stream: str
    number: int


@dataclasses.dataclass(frozen=True)
class TableSummary:
    """Metadata committed with each batch so that later jobs can avoid a full table scan.

    ``streams`` maps each stream to its last committed micro-batch, and ``growth`` to that micro-batch's
    net change in row count. ``partitions`` maps each partition value to the batches that contain it.
    """

    version: int = 0
    batch: int = 0
    n_rows: int = 0
    last_id: int | None = None
    deduplicated: bool = True
    streams: dict[str, int] = dataclasses.field(default_factory=dict)
    growth: dict[str, int] = dataclasses.field(default_factory=dict)
    partitions: dict[str, list[int]] | None = None

    def includes(self, source: MicroBatch | None) -> bool:
        return source is not None and source.number <= self.streams.get(
            source.stream, -1
        )


class Table:
    """A versioned Parquet table stored in a directory.

    ``id_column`` is a column whose high-water mark is tracked across all versions. ``partition_by``
    is the partition column, which enables partition pruning on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        *,
        id_column: str | None = None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.columns = StructType.fromDDL(schema).names
        self.id_column = id_column
        self.partition_by = partition_by
        self._own_versions: dict[int, ManagedFolder] = {}
        self._n_own_batches: Counter[int] = Counter()

    def summary(self) -> TableSummary:
        version = self._version()
        if not version:
            if self.folder.holds_data():
                raise ValueError(
                    f"{self.folder.path} holds other data; copy it into a new table first"
                )
            return TableSummary()
        version_dir = self.folder / f"version={version}"
        latest_batch_dir = version_dir / f"batch={_count_batches(version_dir)}"
        return TableSummary(**json.loads(latest_batch_dir.read_text(_SUMMARY_FILE)))

    def read(self) -> DataFrame:
        """Read the latest committed snapshot, falling back to plain Parquet at the table's path."""
        if version := self._version():
            path = f"{self.folder.path}/version={version}"
        elif self.folder.holds_data():
            path = self.folder.path
        else:
            return self._no_rows()
        return self.spark.read.schema(self.schema).parquet(path).select(*self.columns)

    def read_partitions(self, values: Iterable) -> DataFrame:
        """Read the partitions with the given date or numeric values, without listing other partitions."""
        values, current = sorted(set(map(str, values))), self.summary()
        if current.partitions is None:
            return self.read().filter(col(self.partition_by).isin(values))
        base_path = f"{self.folder.path}/version={current.version}"
        paths = [
            f"{base_path}/batch={batch}/{self.partition_by}={value}"
            for value in values
            for batch in current.partitions.get(value, [])
        ]
        reader = self.spark.read.schema(self.schema).option("basePath", base_path)
        return (
            reader.parquet(*paths).select(*self.columns) if paths else self._no_rows()
        )

    def read_stream(self, checkpoint_dir: Folder) -> DataFrame:
        """Stream the current rows and all later appends. Each trigger sees only complete batches.

        The table version at the stream's first start is recorded in ``checkpoint_dir``. The first batch
        of each later version is skipped, as it is assumed to rewrite existing rows (e.g. compaction).
        """
        if not checkpoint_dir.names(f"{_FIRST_VERSION_PREFIX}*"):
            checkpoint_dir.write_text(
                f"{_FIRST_VERSION_PREFIX}{max(self._version(), 1)}", ""
            )
        first_version = int(
            checkpoint_dir.names(f"{_FIRST_VERSION_PREFIX}*")[0].removeprefix(
                _FIRST_VERSION_PREFIX
            )
        )
        version, batch = (
            regexp_extract("_metadata.file_path", rf".*/{name}=(\d+)/", 1).cast(
                "bigint"
            )
            for name in ("version", "batch")
        )
        reader = self.spark.readStream.schema(self.schema).option(
            "recursiveFileLookup", "true"
        )
        # A glob path does not have to exist yet, so a reader can start before the writer.
        df = reader.parquet(f"{self.folder.path}/version=*")
        return df.filter(
            (version == first_version) | ((version > first_version) & (batch > 1))
        )

    def append(
        self,
        df: DataFrame,
        source: MicroBatch | None = None,
        *,
        deduplicated: bool = False,
        restates: Iterable[str] = (),
    ) -> int:
        """Append ``df`` and return the number of rows written.

        An already committed micro-batch is a no-op that returns its original change in row count.
        Set ``deduplicated`` only if the keys are unique within ``df`` and absent from the table.
        ``restates`` lists rewritten partitions, whose earlier batches :meth:`read_partitions` can then skip.
        """
        current = self.summary()
        if current.includes(source):
            return current.growth.get(source.stream, 0)
        partitions = current.partitions if current.version else {}
        if restates:
            partitions = partitions | {value: [] for value in restates}
        base = dataclasses.replace(
            current, version=max(current.version, 1), partitions=partitions
        )
        return self._publish(self._gathered(df), current, base, source, deduplicated)

    def replace(
        self,
        df: DataFrame,
        source: MicroBatch | None = None,
        *,
        deduplicated: bool = False,
        gathered: bool = False,
    ) -> int:
        """Overwrite the table, unless the micro-batch is already committed, and return the table's row count.

        Set ``gathered`` to skip the rebalance shuffle when each task already holds few partition values.
        """
        current = self.summary()
        if current.includes(source):
            return current.n_rows
        reset_fields = {"batch": 0, "n_rows": 0, "deduplicated": True, "partitions": {}}
        base = dataclasses.replace(current, version=current.version + 1, **reset_fields)
        return self._publish(
            df if gathered else self._gathered(df), current, base, source, deduplicated
        )

    def compact(self) -> None:
        """Compact all batches into one, so that readers have fewer files to list and open."""
        current = self.summary()
        if current.batch > 1:
            self.replace(self.read(), deduplicated=current.deduplicated)

    def clear(self) -> int:
        """Empty the table and return the number of rows removed."""
        n_removed = self.summary().n_rows
        self.replace(self._no_rows(), deduplicated=True)
        return n_removed

    def remove_own_versions(self, keep: int) -> None:
        """Delete versions written entirely by this instance, retaining the table's latest ``keep`` versions.

        Data written by another run is never deleted.
        """
        cutoff_version = self._version() - max(keep, 1)
        for version in [
            version for version in self._own_versions if version <= cutoff_version
        ]:
            version_dir = self._own_versions.pop(version)
            if _count_batches(version_dir) == self._n_own_batches.pop(version):
                version_dir.remove()

    def _version(self) -> int:
        return max(
            (int(name.partition("=")[2]) for name in self.folder.names("version=*")),
            default=0,
        )

    def _no_rows(self) -> DataFrame:
        return create_small_df(self.spark, [], self.schema)

    def _publish(
        self,
        df: DataFrame,
        current: TableSummary,
        base: TableSummary,
        source: MicroBatch | None,
        deduplicated: bool,
    ) -> int:
        """Write and commit the next batch after ``base``, skipping the commit if nothing changed.

        A version's first batch is committed in the same rename as the version directory.
        """
        pending_dir = ManagedFolder(self.folder, "_pending")
        batch_id = base.batch + 1
        target = self.folder / f"version={base.version}"
        batch_dir, target = (
            (pending_dir, target / f"batch={batch_id}")
            if base.batch
            else (pending_dir / "batch=1", target)
        )
        try:
            n_rows, last_id = self._write(df.select(*self.columns), batch_dir.path)
            if not n_rows and base == current:
                pending_dir.remove()
                return 0
            row_count_deltas = (
                {source.stream: base.n_rows + n_rows - current.n_rows} if source else {}
            )
            summary = dataclasses.replace(
                base,
                batch=batch_id,
                n_rows=base.n_rows + n_rows,
                last_id=max({base.last_id, last_id} - {None}, default=None),
                deduplicated=base.deduplicated and deduplicated,
                streams=base.streams | dict([source] if source else []),
                growth=base.growth | row_count_deltas,
                partitions=self._with_partitions_of(
                    batch_dir, batch_id, base.partitions
                ),
            )
            batch_dir.write_text(_SUMMARY_FILE, json.dumps(dataclasses.asdict(summary)))
            pending_dir.move_to(target)
        except Exception:
            pending_dir.remove()
            raise
        self._n_own_batches[base.version] += 1
        if batch_id == 1:
            self._own_versions[base.version] = pending_dir
        return n_rows

    def _with_partitions_of(
        self, batch_dir: Folder, batch_id: int, partitions: dict | None
    ) -> dict | None:
        if partitions is None or not self.partition_by:
            return partitions
        values = [
            name.partition("=")[2] for name in batch_dir.names(f"{self.partition_by}=*")
        ]
        return partitions | {
            value: [*partitions.get(value, []), batch_id] for value in values
        }

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance by the partition column to avoid small files, splitting skewed partitions across tasks."""
        return (
            df.select(*self.columns).hint("rebalance", self.partition_by)
            if self.partition_by
            else df
        )

    def _write(self, df: DataFrame, path: str) -> tuple[int, int | None]:
        id_col = col(self.id_column) if self.id_column else lit(None).cast("bigint")

        def write_parquet(observed_df: DataFrame) -> None:
            observed_df.write.parquet(
                path, mode="append", partitionBy=self.partition_by
            )

        _, metrics = write_with_metrics(
            write_parquet, df, n_rows=count("*"), last_id=F.max(id_col)
        )
        return metrics["n_rows"], metrics["last_id"]


def _count_batches(version_dir: Folder) -> int:
    """Count batches by exponential search to avoid a full listing. Relies on consecutive batch numbers."""

    def is_missing(batch_id: int) -> bool:
        return not version_dir.has(f"batch={batch_id}")

    upper_bound = 2
    while not is_missing(upper_bound):
        upper_bound *= 2
    return (
        bisect_left(range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing)
        - 1
    )
