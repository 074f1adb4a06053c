"""Test writing and reading WARC archives with synthetic pages."""

import base64
import gzip
import hashlib
from datetime import UTC, datetime

import pytest
from pyspark import TaskContext
from pyspark.errors import AnalysisException, PythonException

from airledger.llm.warc import RangeCoalescer, read_archive, read_index, write_archive
from airledger.runtime import create_small_df
from airledger.schemas import WEB_PAGES
from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose, with_conflicting_columns

LARGE, SMALL = "é" * 500, "x" * 999
PAGES = [
    *[(i, f"https://odd.example/{i}", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    *[
        (page_id, f"https://copy.example/{page_id}", LARGE)
        for page_id in (None, -5, 20, 21, 21, 2**40)
    ],
    *[(page_id, None, SMALL) for page_id in (30, 31)],
    (
        40,
        "https://odd.example/a b\r\nWARC-Type: revisit/ü",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
    ),
    *[(41, "", generate_prose(1, 300_000))] * 2,
]


def expected_rows(pages):
    for page_id, url, html in pages:
        is_revisit = html == LARGE and page_id != 2**40
        record_type, original_id = (
            ("revisit", 2**40) if is_revisit else ("response", None)
        )
        yield page_id, url, record_type, original_id, (html or "").encode()


def read_warc_records(file):
    """Yield ``(headers, block)`` for each record, reading sequentially like a standard WARC reader."""
    with gzip.open(file) as stream:
        while version := stream.readline():
            assert version == b"WARC/1.1\r\n"
            headers = dict(
                line.decode()[:-2].split(": ", 1)
                for line in iter(stream.readline, b"\r\n")
            )
            yield headers, stream.read(int(headers["Content-Length"]))
            assert stream.read(4) == b"\r\n\r\n"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("warc") / "an archive"
    pages_df = with_conflicting_columns(create_small_df(spark, PAGES, WEB_PAGES))
    write_archive(
        pages_df,
        str(path),
        captured=datetime(2020, 1, 2, tzinfo=UTC),
        max_file_bytes=1500,
    )
    return path


@pytest.mark.parametrize(
    "ranges", [RangeCoalescer(), RangeCoalescer(max_gap=0, max_bytes=1)]
)
def test_all_pages_round_trip(spark, archive, ranges):
    assert collect_sorted_rows(
        read_archive(spark, str(archive), ranges=ranges)
    ) == sort_rows(expected_rows(PAGES))


def test_output_files_are_valid_warc(archive):
    files = [
        list(read_warc_records(file)) for file in archive.glob("records/*.warc.gz")
    ]
    assert len(files) > 4
    assert {records[0][0]["WARC-Type"] for records in files} == {"warcinfo"}
    records = [record for records in files for record in records[1:]]
    blocks_by_id = {headers["WARC-Record-ID"]: block for headers, block in records}
    assert len(records) == len(PAGES)
    for headers, block in records:
        payload = blocks_by_id[
            headers.get("WARC-Refers-To", headers["WARC-Record-ID"])
        ].partition(b"\r\n\r\n")[2]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert headers["WARC-Payload-Digest"] == f"sha1:{digest}"
        assert headers["WARC-Date"] == "2020-01-02T00:00:00Z"
        assert headers["WARC-Type"] == "response" or len(block) < 100


def test_index_entries_point_to_complete_records(spark, archive):
    for entry in read_index(spark, str(archive)).collect():
        member = (archive / "records" / entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        assert f"WARC-Record-ID: {entry.record_id}".encode() in gzip.decompress(member)


def test_coalesces_nearby_byte_ranges():
    entries = [
        {"offset": offset, "length": 10} for offset in (0, 10, 25, 41, 51, 61, 71, 81)
    ]
    reads = [
        (start, stop, len(range_entries))
        for start, stop, range_entries in RangeCoalescer(5, 40).coalesce(entries)
    ]
    assert reads == [(0, 35, 3), (41, 81, 4), (81, 91, 1)]


def test_reads_only_selected_records_and_detects_corruption(spark, tmp_path):
    pages = [(1, "u", LARGE), (2, "u", "about to be damaged"), (2**40, "u", LARGE)]
    write_archive(create_small_df(spark, pages, WEB_PAGES).coalesce(1), str(tmp_path))
    entry = read_index(spark, str(tmp_path)).filter("page_id = 2").first()
    with (tmp_path / "records" / entry.file).open("r+b") as file:
        file.seek(entry.offset + 30)
        file.write(b"damage")
    assert collect_sorted_rows(
        read_archive(spark, str(tmp_path), "page_id = 1")
    ) == list(expected_rows(pages[:1]))
    with pytest.raises(PythonException, match=f"damaged record at byte {entry.offset}"):
        read_archive(spark, str(tmp_path)).collect()


def test_failed_task_attempts_leave_no_index_entries(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("lost midway")

    pages_df = create_small_df(spark, PAGES[:-2], WEB_PAGES)
    write_archive(
        pages_df.mapInArrow(fail_first_attempt, pages_df.schema), str(tmp_path)
    )
    assert collect_sorted_rows(read_archive(spark, str(tmp_path))) == sort_rows(
        expected_rows(PAGES[:-2])
    )


def test_empty_archive_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    write_archive(create_small_df(spark, [], WEB_PAGES), str(tmp_path))
    with pytest.raises(AnalysisException, match="already exists"):
        write_archive(create_small_df(spark, PAGES[:1], WEB_PAGES), str(tmp_path))
    assert collect_sorted_rows(read_archive(spark, str(tmp_path))) == []
