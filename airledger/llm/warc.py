"""Archive web pages as WARC files with an index, and read selected records by byte range.

An archive is a directory containing ``records/*.warc.gz`` and a Parquet ``index`` with one row per record.
All reads go through the index. Each task attempt writes its own files, and only the successful
attempt's index rows are committed, so orphaned files from a lost executor are never read.
Executors open the files with PyArrow, so the directory must be on a file system that it supports.
"""

import uuid
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    md5,
    regexp_replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from airledger.llm import warc_records
from airledger.llm.documents import to_utf8
from airledger.operators.joins import find_hot_keys, salted_lookup
from airledger.runtime import discard, scratch_table
from airledger.sources.folder import Folder

_IDENTITY_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "record_type": pa.string(),
    "record_id": pa.string(),
}
_INDEX_SCHEMA = pa.schema(
    {
        **_IDENTITY_FIELDS,
        "refers_to": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "file": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {**_IDENTITY_FIELDS, "original": pa.string(), "payload": pa.binary()}
)
_ROWS_PER_BATCH = 512
_BYTES_PER_BATCH = 8 << 20


@dataclass(frozen=True)
class RangeCoalescer:
    """Coalesce records at most ``max_gap`` bytes apart into a single read of up to ``max_bytes``."""

    max_gap: int = 64 << 10
    max_bytes: int = 8 << 20

    def coalesce(
        self, entries: Iterable[Mapping]
    ) -> Iterator[tuple[int, int, list[Mapping]]]:
        """Merge one file's index entries, sorted by offset, into ``(start, stop, entries)`` byte ranges."""
        start, stop, range_entries = 0, 0, []
        for entry in entries:
            end = entry["offset"] + entry["length"]
            if range_entries and (
                entry["offset"] - stop > self.max_gap or end - start > self.max_bytes
            ):
                yield start, stop, range_entries
                range_entries = []
            if not range_entries:
                start = entry["offset"]
            stop = end
            range_entries.append(entry)
        if range_entries:
            yield start, stop, range_entries


def _iter_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for start in range(0, len(batch), _ROWS_PER_BATCH):
            yield from batch.slice(start, _ROWS_PER_BATCH).to_pylist()


def _iter_batches(rows: Iterable[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    buffer, n_bytes = [], 0
    for row in rows:
        buffer.append(row)
        n_bytes += len(row["payload"] or b"")
        if len(buffer) == _ROWS_PER_BATCH or n_bytes >= _BYTES_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, n_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _map_rows(df: DataFrame, func: partial, schema: pa.Schema) -> DataFrame:
    return df.mapInArrow(
        lambda batches: _iter_batches(func(_iter_rows(batches)), schema),
        from_arrow_schema(schema),
    )


def _write_files(
    pages: Iterator[dict], uri: str, date: str, max_file_bytes: int
) -> Iterator[dict]:
    """Write one record per page, and yield each page with its record's file, offset and length."""
    fs, directory = FileSystem.from_uri(uri)
    for first_page in pages:
        file_id = uuid.uuid4()
        file_name = f"{file_id}.warc.gz"
        fs.create_dir(directory)
        with fs.open_output_stream(
            f"{directory}/{file_name}", compression=None, buffer_size=1 << 20
        ) as file:
            offset = file.write(
                warc_records.encode_warcinfo_record(f"<{file_id.urn}>", file_name, date)
            )
            for page in chain([first_page], pages):
                length = file.write(warc_records.encode_page_record(page, date))
                yield {**page, "file": file_name, "offset": offset, "length": length}
                offset += length
                if offset >= max_file_bytes:
                    break


def _parse_record(entry: Mapping, member: bytes) -> dict:
    try:
        headers, block = warc_records.decode_record(member)
        if headers.get("WARC-Record-ID") != entry["record_id"]:
            raise ValueError("it is not the record that the index names")
        is_response = headers["WARC-Type"] == "response"
        payload = (
            warc_records.extract_response_payload(headers, block)
            if is_response
            else None
        )
    except ValueError as error:
        raise ValueError(
            f"damaged record at byte {entry['offset']} of {entry['file']}: {error}"
        ) from error
    page_id = headers.get(warc_records.PAGE_ID_HEADER)
    return {
        "page_id": page_id and int(page_id),
        "url": entry["url"],
        "record_type": headers["WARC-Type"],
        "record_id": entry["record_id"],
        "original": headers.get("WARC-Refers-To"),
        "payload": payload,
    }


def _read_files(
    entries: Iterator[dict], uri: str, ranges: RangeCoalescer
) -> Iterator[dict]:
    fs, directory = FileSystem.from_uri(uri)
    for file_name, file_entries in groupby(entries, itemgetter("file")):
        with fs.open_input_file(f"{directory}/{file_name}") as file:
            for start, stop, range_entries in ranges.coalesce(file_entries):
                data = file.read_at(stop - start, start)
                for entry in range_entries:
                    relative_offset = entry["offset"] - start
                    yield _parse_record(
                        entry, data[relative_offset : relative_offset + entry["length"]]
                    )


def _record_id() -> Column:
    """Build a deterministic, name-based UUID for the page."""
    digest = md5(to_json(struct("page_id", "url", "payload_digest")))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _find_revisits(pages: DataFrame) -> DataFrame:
    """Map the ``record_id`` of each page with a duplicate payload to the original record's ID and URL.

    Payloads are compared by SHA-256 because SHA-1 is vulnerable to collision attacks.
    """
    content_hash = unhex(sha2("payload", 256)).alias("content")
    hashed_pages = scratch_table(
        pages.select("page_id", "record_id", "url", content_hash)
    )
    originals = (
        hashed_pages.groupBy("content")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            count("*").alias("n"),
        )
        .where("n > 1")
    )
    hot_keys = find_hot_keys(hashed_pages, ["content"])
    revisits = scratch_table(
        salted_lookup(
            hashed_pages.select("record_id", "content"),
            originals,
            ["content"],
            hot_keys,
        )
        .selectExpr(
            "record_id",
            "original.record_id AS refers_to",
            "original.url AS original_url",
        )
        .where("record_id <> refers_to")
        .distinct()
    )
    discard(hashed_pages)
    return revisits


def write_archive(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured: datetime | None = None,
    max_file_bytes: int = 1 << 30,
) -> None:
    """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the highest ID is stored as a response and the rest as revisits.
    Null IDs sort lowest, and ties go to the higher record ID. Duplicate rows are each written with
    the same record ID. A null URL is ``about:blank`` in the record and null in the index. Records are
    timestamped with ``captured`` (default: now). A page is never split across records, even if it
    exceeds ``max_file_bytes``. Other columns are ignored, and empty input produces an empty index.
    """
    archive = Folder(pages.sparkSession, path)
    date = (
        (captured or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    enriched_pages = (
        pages.select(
            col("page_id").cast("long"), "url", to_utf8("html").alias("payload")
        )
        .withColumns(
            {
                "payload_bytes": F.length("payload").cast("long"),
                "payload_digest": sha1("payload"),
            }
        )
        .withColumn("record_id", _record_id())
    )
    revisits = _find_revisits(
        enriched_pages.where(col("payload_bytes") >= min_revisit_bytes)
    )
    record_type = when(col("refers_to").isNull(), "response").otherwise("revisit")
    records = enriched_pages.join(revisits, "record_id", "left").withColumn(
        "record_type", record_type
    )
    write_partition = partial(
        _write_files,
        uri=(archive / "records").uri,
        date=date,
        max_file_bytes=max_file_bytes,
    )
    _map_rows(records, write_partition, _INDEX_SCHEMA).write.parquet(
        (archive / "index").path
    )
    discard(revisits)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read the index: each record's IDs, URL, type, payload size and SHA-1, ``file``, ``offset`` and ``length``."""
    return spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
        (Folder(spark, path) / "index").path
    )


def _fetch_records(entries: DataFrame, path: str, ranges: RangeCoalescer) -> DataFrame:
    """Fetch the records for the given index entries, range-partitioned and sorted by file and offset."""
    spark = entries.sparkSession
    # Index entries are much smaller than their records, so AQE would choose too few partitions.
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_entries = (
        entries.select("file", "offset", "length", "record_id", "url")
        .repartitionByRange(n_partitions, "file", "offset")
        .sortWithinPartitions("file", "offset")
    )
    read_partition = partial(
        _read_files, uri=(Folder(spark, path) / "records").uri, ranges=ranges
    )
    return _map_rows(sorted_entries, read_partition, _RECORD_SCHEMA)


def read_archive(
    spark: SparkSession,
    path: str,
    where: Column | str = "true",
    ranges: RangeCoalescer = RangeCoalescer(),
) -> DataFrame:
    """Return records whose :func:`read_index` row matches ``where``, reading only those and their originals.

    The columns are ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``. A revisit resolves
    to the payload of the referenced response, with that response's page ID in ``refers_to``. A record that
    is truncated, at the wrong offset or fails its digest check raises an error with the file and offset.
    """
    index = read_index(spark, path)
    selected_entries = index.where(where)
    responses = _fetch_records(
        selected_entries.where("record_type = 'response'"), path, ranges
    )

    revisit_entries = selected_entries.where("record_type = 'revisit'")
    original_ids = revisit_entries.select(
        col("refers_to").alias("record_id")
    ).distinct()
    original_entries = index.join(original_ids, "record_id", "semi").dropDuplicates(
        ["record_id"]
    )
    originals = _fetch_records(original_entries, path, ranges).select(
        col("record_id").alias("original"), col("page_id").alias("refers_to"), "payload"
    )
    revisits = _fetch_records(revisit_entries, path, ranges).drop("payload")
    resolved_revisits = salted_lookup(
        revisits, originals, ["original"], find_hot_keys(revisit_entries, ["refers_to"])
    )
    records = responses.unionByName(resolved_revisits, allowMissingColumns=True)
    return records.select("page_id", "url", "record_type", "refers_to", "payload")
