"""A merge-on-read table whose upserts write only the changed rows."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, struct

from airledger.sources.table import MicroBatch, Table


class KeyedTable:
    """An append-only change log that is deduplicated to the latest row per key on read.

    If ``partition_by`` is set, it must be a key column, and only partitions with more than
    ``compact_every`` batches are compacted. Otherwise compaction rewrites the whole table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_every: int = 32,
        partition_by: str | None = None,
    ):
        schema = f"{schema}, retired BOOLEAN, revision BIGINT"
        self._changes = Table(spark, path, schema, partition_by=partition_by)
        self.columns = self._changes.columns[:-2]
        self.keys = list(keys)
        self.compact_every = compact_every

    def partitions(self) -> dict[str, list[int]]:
        """Map each partition value to the batch numbers that a reader must scan."""
        return self._changes.summary().partitions or {}

    def read(self) -> DataFrame:
        if self._changes.partition_by:
            return self.read_partitions(self.partitions())
        return self._latest(self._changes.read())

    def read_partitions(self, values: Iterable) -> DataFrame:
        return self._latest(self._changes.read_partitions(values))

    def upsert(
        self,
        df: DataFrame,
        source: MicroBatch | None = None,
        retired: DataFrame | None = None,
    ) -> None:
        """Delete the keys in ``retired`` and then upsert ``df``, in one atomic commit."""
        changes = df.select(*self.columns, lit(False).alias("retired"))
        if retired is not None:
            tombstones = retired.select(*self.keys, lit(True).alias("retired"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._changes.append(
            changes.withColumn("revision", self._next_revision()), source
        )
        self._compact()

    def _next_revision(self) -> Column:
        return lit(self._changes.summary().batch + 1).cast("bigint")

    def _compact(self) -> None:
        def with_change_metadata(df: DataFrame, revision: Column) -> DataFrame:
            return df.withColumns({"retired": lit(False), "revision": revision})

        to_compact = [
            value
            for value, batches in self.partitions().items()
            if len(batches) > self.compact_every
        ]
        if to_compact:
            compacted_df = with_change_metadata(
                self.read_partitions(to_compact), self._next_revision()
            )
            self._changes.append(compacted_df, restates=to_compact)
        elif (
            not self._changes.partition_by
            and self._changes.summary().batch > self.compact_every
        ):
            self._changes.replace(
                with_change_metadata(self.read(), lit(1).cast("bigint"))
            )

    def _latest(self, changes: DataFrame) -> DataFrame:
        values = struct(
            *[name for name in self.columns if name not in self.keys], "retired"
        )
        return (
            changes.groupBy(*self.keys)
            .agg(max_by(values, struct("revision", ~col("retired"))).alias("latest"))
            .select(*self.keys, "latest.*")
            .filter(~col("retired"))
            .select(*self.columns)
        )
