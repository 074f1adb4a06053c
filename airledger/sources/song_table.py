"""The song table, which supports backfilling missing artist ids without a rewrite."""

from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.dimensions import backfill_artist_ids
from airledger.sources.table import MicroBatch, Table


class SongTable(Table):
    """A song table whose backfilled artist ids are stored in a small link table and joined on read.

    Links are scoped to one table version, so replacing or compacting the table merges them in and
    supersedes the link table in the same commit.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path, schemas.SONG)

    def read(self) -> DataFrame:
        songs, links = super().read(), self._links()
        if not self._version() or not links.summary().n_rows:
            return songs
        artist_credits = (
            links.read().distinct().withColumnRenamed("artistid", "credited_id")
        )
        return backfill_artist_ids(songs, artist_credits).select(*self.columns)

    def link(self, songs: DataFrame, source: MicroBatch | None = None) -> int:
        """Record the ``artistid`` for existing songs that lack one and return the row count."""
        return self._links().append(songs, source)

    def compact(self) -> None:
        if self.summary().batch > 1 or self._links().summary().n_rows:
            self.replace(self.read())

    def _links(self) -> Table:
        path = f"{self.folder.path}/_of_version_{max(self._version(), 1)}/links"
        return Table(self.spark, path, "contentid BIGINT, artistid BIGINT")
