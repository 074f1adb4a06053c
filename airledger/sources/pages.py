"""Readers for saved pages, stored as a Parquet table or a directory of HTML files."""

import os
from collections.abc import Iterator
from itertools import batched

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, make_dt_interval, regexp_extract

from airledger import schemas
from airledger.operators.stations import DEFAULT_SITE, Site
from airledger.runtime import (
    repartition_for_fan_out,
    create_small_df,
    repartition_small_scan,
)
from airledger.sources.folder import Folder
from airledger.sources.table import Table

_ENTRY_SCHEMA = (
    "path STRING, is_file BOOLEAN, n_bytes BIGINT, modified_ns BIGINT, html STRING"
)
_PAGE_FILE_PATTERN = r"/([^/]+)/(-?\d+)\.html\z"
_FILES_PER_BATCH = 256


def scan_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read a table of landed pages."""
    pages = Table(spark, path, schemas.LANDED_PAGES)
    if not pages.folder.exists():
        raise FileNotFoundError(path)
    return repartition_small_scan(pages.read(), "page_id")


def stream_pages(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream pages from the Parquet files in a landing directory."""
    reader = spark.readStream.schema(schemas.LANDED_PAGES).option(
        "recursiveFileLookup", "true"
    )
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # By default, Spark skips files whose timestamp is over a week older than the newest file's.
    return reader.option("maxFileAge", "36500d").parquet(str(path))


def scan_page_files(
    spark: SparkSession, folder: str, site: Site = DEFAULT_SITE
) -> DataFrame:
    """Read ``<folder>/<station>/<page_id>.html`` files as pages, using modification time as scan time.

    Both listing and reading run on executors. Spark's built-in file sources would hold every path on
    the driver, and they skip zero-byte files, which here represent scans that returned nothing.
    """
    file_system, root = fs.FileSystem.from_uri(Folder(spark, folder).uri)

    top_level = _with_file_details(
        _list_entries(create_small_df(spark, [(root,)], "path STRING"), file_system),
        file_system,
    )
    entries = _list_entries(
        repartition_for_fan_out(top_level.filter(~col("is_file")), "path"), file_system
    )
    page_paths = repartition_for_fan_out(
        entries.filter(col("path").rlike(_PAGE_FILE_PATTERN)), "path"
    )
    pages = _with_file_details(page_paths, file_system, read=True).filter("is_file")

    station = regexp_extract("path", _PAGE_FILE_PATTERN, 1)
    since_epoch = make_dt_interval(secs=expr("modified_ns div 1000000000"))
    return pages.select(
        regexp_extract("path", _PAGE_FILE_PATTERN, 2).cast("bigint").alias("page_id"),
        station.alias("station"),
        site.url(station).alias("url"),
        (lit("1970-01-01").cast("timestamp_ntz") + since_epoch).alias("scan_ts"),
        "n_bytes",
        "html",
    )


def _list_entries(folders: DataFrame, file_system: fs.FileSystem) -> DataFrame:
    """Return the ``path`` of every entry in ``folders``. Local directories are listed lazily."""

    def iter_paths(folder: str) -> Iterator[str]:
        if isinstance(file_system, fs.LocalFileSystem):
            with os.scandir(folder) as entries:
                yield from (entry.path for entry in entries)
        else:
            yield from (
                entry.path
                for entry in file_system.get_file_info(fs.FileSelector(folder))
            )

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for folder in (path for batch in batches for path in batch["path"].to_pylist()):
            for paths in batched(iter_paths(folder), _FILES_PER_BATCH):
                yield pa.record_batch({"path": list(paths)})

    return folders.mapInArrow(list_folders, "path STRING")


def _with_file_details(
    entries: DataFrame, file_system: fs.FileSystem, read: bool = False
) -> DataFrame:
    """Add each entry's type, size and modification time, plus file contents if ``read`` is set."""

    def read_content(entry: fs.FileInfo) -> str | None:
        if not (read and entry.is_file):
            return None
        with file_system.open_input_stream(entry.path) as stream:
            return stream.read().decode(errors="replace")

    def fetch_file_details(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        all_paths = (path for batch in batches for path in batch["path"].to_pylist())
        for paths in batched(all_paths, _FILES_PER_BATCH):
            file_infos = file_system.get_file_info(list(paths))
            yield pa.record_batch(
                {
                    "path": list(paths),
                    "is_file": [entry.is_file for entry in file_infos],
                    "n_bytes": [entry.size or 0 for entry in file_infos],
                    "modified_ns": [entry.mtime_ns or 0 for entry in file_infos],
                    "html": pa.array(
                        [read_content(entry) for entry in file_infos], pa.string()
                    ),
                }
            )

    return entries.mapInArrow(fetch_file_details, _ENTRY_SCHEMA)
