"""Parquet and database backends for the staging table, which holds the latest load as text."""

from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, Row, SparkSession

from airledger import schemas
from airledger.functions.hashing import fingerprint
from airledger.sources.database import Database
from airledger.sources.table import MicroBatch, Table

_COLUMNS = ("seq", *schemas.RECORD_FIELDS)


class LoadResult(NamedTuple):
    n_removed: int
    n_written: int


class Staging(Protocol):
    def read(self) -> DataFrame:
        """Return the staged records."""

    def clear(self) -> int:
        """Empty the table and return the number of rows removed."""

    def load(self, records: DataFrame, source: MicroBatch | None = None) -> LoadResult:
        """Atomically overwrite the table. On failure, readers still see the previous rows."""


def _compute_content_fingerprint(records: DataFrame) -> Row:
    return records.agg(
        fingerprint(*_COLUMNS, *[records[name].isNull() for name in _COLUMNS])
    ).first()[0]


class FolderStaging:
    """Staging backed by a Parquet directory.

    A growing log is loaded incrementally: if the staged records are an exact prefix of the input, only
    the new records are appended. A run that loads repeatedly, such as a stream, deletes its old versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._table = Table(spark, path, schemas.STAGING, id_column="seq")

    def read(self) -> DataFrame:
        return self._table.read()

    def clear(self) -> int:
        n_removed = self._table.clear()
        self._table.remove_own_versions(keep=1)
        return n_removed

    def load(self, records: DataFrame, source: MicroBatch | None = None) -> LoadResult:
        current = self._table.summary()
        if current.includes(source):
            return LoadResult(
                current.n_rows - current.growth[source.stream], current.n_rows
            )
        if current.n_rows and current.last_id is not None and not source:
            prefix_digest = _compute_content_fingerprint(
                records.filter(records["seq"] <= current.last_id)
            )
            if (
                prefix_digest.size == current.n_rows
                and prefix_digest == _compute_content_fingerprint(self.read())
            ):
                n_added = self._table.append(
                    records.filter(records["seq"] > current.last_id)
                )
                return LoadResult(current.n_rows, current.n_rows + n_added)
        n_written = self._table.replace(records, source)
        # Retain the previous version for in-flight readers.
        self._table.remove_own_versions(keep=2)
        return LoadResult(current.n_rows, n_written)


class DatabaseStaging:
    """Staging backed by a database table, created if missing. Does not track committed micro-batches."""

    def __init__(self, database: Database, table: str):
        self.database, self.table = database, table

    def read(self) -> DataFrame:
        return self.database.read(self.table, schemas.STAGING)

    def clear(self) -> int:
        self.database.create(self.table, schemas.STAGING)
        with self.database.transaction() as txn:
            return txn.run(f"DELETE FROM {self.table}")

    def load(self, records: DataFrame, source: MicroBatch | None = None) -> LoadResult:
        self.database.create(self.table, schemas.STAGING)
        with self.database.side_table(
            self.table, records.select(*_COLUMNS)
        ) as temp_table:
            with self.database.transaction() as txn:
                return LoadResult(
                    txn.run(f"DELETE FROM {self.table}"),
                    txn.insert(self.table, _COLUMNS, temp_table),
                )
