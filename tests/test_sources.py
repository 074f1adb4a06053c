import os
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from airledger import schemas
from airledger.operators.stations import Site, station_urls
from airledger.plans.scrape import ingest_page_files
from airledger.runtime import create_small_df
from airledger.sources.staging import FolderStaging
from airledger.sources.stations import scan_stations
from tests.helpers import collect_sorted_rows, spark_settings
from tests.made_up import make_record, url


def test_station_lines_are_read_verbatim(spark, tmp_path):
    (tmp_path / "list.txt").write_bytes(b"a\r\n\n b \na\nc\rd\nlast")
    urls_df = station_urls(scan_stations(spark, tmp_path / "list.txt"), Site("<", ">"))
    stations = ["a", "", " b ", "a", "c\rd", "last"]
    assert collect_sorted_rows(urls_df) == [
        (line_no, station, f"<{station}>")
        for line_no, station in enumerate(stations, 1)
    ]


def test_lines_are_numbered_in_order_across_file_splits(
    spark, tmp_path, many_partitions
):
    (tmp_path / "list.txt").write_text(
        "".join(f"s{line_no}\n" for line_no in range(1, 301))
    )
    with spark_settings(spark, {"spark.sql.files.maxPartitionBytes": "200"}):
        lines = collect_sorted_rows(scan_stations(spark, tmp_path / "list.txt"))
    assert lines == [(line_no, f"s{line_no}") for line_no in range(1, 301)]


def test_page_files_round_trip_including_empty_files(spark, tmp_path):
    files = {
        "kaaa/1.html": "é\r\nb\r",
        "kaaa/2.html": "",
        "kbbb/-3.html": "é\r\nb\r",
        "kbbb/notes.txt": "x",
    }
    for name, content in files.items():
        path = tmp_path / "files" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content.encode())
        os.utime(path, (0, 1_489_285_800.9))
    (tmp_path / "files" / "kccc").mkdir()
    pages = ingest_page_files(spark, tmp_path / "files", tmp_path / "pages")
    modified_at = datetime(2017, 3, 12, 2, 30)
    assert collect_sorted_rows(pages.read()) == [
        (-3, "kbbb", url("kbbb"), modified_at, 6, "é\r\nb\r"),
        (1, "kaaa", url("kaaa"), modified_at, 6, "é\r\nb\r"),
        (2, "kaaa", url("kaaa"), modified_at, 0, ""),
    ]


def batch(*titles):
    return [
        (seq, *make_record(tracktitle=title).values())
        for seq, title in enumerate(titles)
    ]


def test_reloading_growing_log_does_not_duplicate_staged_data(spark, tmp_path):
    for n_records in range(1, 11):
        rows = batch(*"abcdefghij"[:n_records])
        load_counts = FolderStaging(spark, tmp_path).load(
            create_small_df(spark, rows, schemas.STAGING)
        )
        assert load_counts == (n_records - 1, n_records)
    assert (
        sum(pq.read_metadata(path).num_rows for path in tmp_path.rglob("part-*")) == 10
    )

    changed_rows = batch(*"abcdeXghijk")
    FolderStaging(spark, tmp_path).load(
        create_small_df(spark, changed_rows, schemas.STAGING)
    )
    assert collect_sorted_rows(FolderStaging(spark, tmp_path).read()) == changed_rows


def test_run_deletes_only_its_own_staging_versions(spark, tmp_path):
    def list_versions():
        return sorted(
            int(path.name.removeprefix("version=")) for path in tmp_path.iterdir()
        )

    FolderStaging(spark, tmp_path).load(
        create_small_df(spark, batch("earlier run"), schemas.STAGING)
    )
    staging = FolderStaging(spark, tmp_path)
    for title in "abcde":
        staging.load(create_small_df(spark, batch(title), schemas.STAGING))
    assert list_versions() == [1, 5, 6]
    staging.clear()
    assert list_versions() == [1, 7]
