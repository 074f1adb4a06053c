import json
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from airledger import schemas
from airledger.operators.plays import assign_surrogate_ids
from airledger.operators.records import validate_log_records
from airledger.plans import load, log_upkeep
from airledger.plans.publish import publish_play_history
from airledger.plans.scrape import page_counts_table, run_scrape
from airledger.queries import loading, scraping
from airledger.queries.definitions import PLAY_KEY_COLUMNS, TYPED_LOG_CTES
from airledger.runtime import create_small_df
from airledger.sources.dataset import read_table
from airledger.sources.play_log import scan_play_log
from airledger.sources.table import MicroBatch, Table
from airledger.sources.warehouse import Warehouse, quarantine_table
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    minute,
    make_play_table,
    collect_sorted_rows,
    sql_rows,
)
from tests.plain_extractor import extract_log_records

# Synthetic log records: (scan time, station, play time, title, artist, content ID).
RECORDS = [
    ("15:10", "st01", "3:05 PM", "Blue Snow", "Ada Trio", "101"),
    ("15:10", "st01", "3:05 PM", "Blue Snow", "Ada Trio", "101"),
    ("15:40", "st01", "3:05 PM", "Blue Snow", "Ada Trio", "101"),
    ("15:40", "st02", "12:05 AM", "Bells", "Bo & Co", "7"),
    ("15:40", "st02", "12:05 PM", "Bells", "Bo & Co", "007"),
    ("15:40", "st02", "1:00 PM", "Carol", "Ada Trio", "202"),
    ("15:40", "st02", "1:30 PM", "Carol (Live)", "ada trio", "202"),
    ("15:40", "st03", "2:00 PM", "Drift", "", "303"),
    ("16:10", "st03", "4:00 PM", "Drift (Remix)", "Cy", "303"),
]
PAYLOADS = [
    made_up.make_payload(
        scantime=f"Monday, 04-Dec-17 {scan}:00 CST",
        **dict(
            zip(
                ("station", "playtime", "tracktitle", "trackartist", "contentid"),
                fields,
                strict=True,
            )
        ),
    )
    for scan, *fields in RECORDS
]


def make_play_log(spark, payloads):
    return create_small_df(spark, enumerate(payloads, 1), "seq BIGINT, payload STRING")


def content(warehouse):
    return [
        collect_sorted_rows(table.read())
        for table in (warehouse.artist, warehouse.song, warehouse.play)
    ]


def test_initial_repeated_and_incremental_loads(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path)
    assert load.refresh_warehouse(make_play_log(spark, PAYLOADS[:8]), warehouse) == (
        0,
        8,
        8,
        0,
        4,
        6,
        8,
        6,
        1,
    )
    after_first_load = content(warehouse)
    assert load.refresh_warehouse(make_play_log(spark, PAYLOADS[:8]), warehouse) == (
        8,
        8,
        8,
        0,
        0,
        0,
        8,
        0,
        8,
    )
    assert content(warehouse) == after_first_load
    assert load.refresh_warehouse(make_play_log(spark, PAYLOADS), warehouse) == (
        8,
        9,
        9,
        0,
        1,
        0,
        9,
        0,
        8,
    )

    artists, songs, plays = content(warehouse)
    assert artists == [
        (1, ""),
        (2, "Ada Trio"),
        (3, "Bo & Co"),
        (4, "ada trio"),
        (5, "Cy"),
    ]
    assert songs == [
        (7, "Bells", 3),
        (7, "Bells", 3),
        (101, "Blue Snow", 2),
        (202, "Carol", 2),
        (202, "Carol (Live)", 2),
        (303, "Drift", 1),
    ]
    assert (plays[:7], len(plays)) == (after_first_load[2], 8)
    assert all(
        table.summary().version == 1
        for table in (warehouse.artist, warehouse.song, warehouse.play)
    )


def make_legacy_warehouse(spark, path):
    """Create a warehouse with an unlinked song and a duplicate play, both of which a load repairs."""
    return Warehouse(spark, path).copy_in(
        artist=create_small_df(spark, [(40, "Ada Trio")], schemas.ARTIST),
        song=create_small_df(spark, [(7, "Old Bells", None)], schemas.SONG),
        play=create_small_df(
            spark, [(n, minute(0), "st09", None, None) for n in (50, 60)], schemas.PLAY
        ),
    )


@pytest.fixture(scope="module")
def undisturbed(spark, tmp_path_factory):
    warehouse = make_legacy_warehouse(spark, tmp_path_factory.mktemp("undisturbed"))
    load.refresh_warehouse(make_play_log(spark, PAYLOADS), warehouse)
    return content(warehouse)


@pytest.mark.parametrize("table", ["artist", "song", "links", "play"])
def test_rerun_completes_interrupted_load(spark, tmp_path, undisturbed, stop_at, table):
    warehouse = make_legacy_warehouse(spark, tmp_path)
    with stop_at(table), pytest.raises(InterruptedError):
        load.refresh_warehouse(make_play_log(spark, PAYLOADS), warehouse)
    load.refresh_warehouse(make_play_log(spark, PAYLOADS), warehouse)
    assert content(warehouse) == undisturbed


def test_invalid_records_fail_strict_load_and_are_otherwise_quarantined(
    spark, tmp_path
):
    # The second and third records are intentionally malformed.
    payloads = [
        PAYLOADS[0],
        "{bad",
        made_up.make_payload(playdate="Today", contentid="1.5"),
    ]
    warehouse = Warehouse(spark, tmp_path)
    with pytest.raises(
        load.InvalidRecords, match="2 of 3 records .* seq 2: bad payload"
    ):
        load.refresh_warehouse(make_play_log(spark, payloads), warehouse, strict=True)
    assert not list(tmp_path.iterdir())

    counts = load.refresh_warehouse(
        make_play_log(spark, payloads), warehouse, year=2023
    )
    assert (counts.found, counts.pushed, counts.rejected, counts.plays) == (3, 2, 2, 1)
    expected_rejects = [
        (2, "bad payload", payloads[1]),
        (3, "bad playdate, contentid", payloads[2]),
    ]
    assert collect_sorted_rows(warehouse.quarantine.read()) == expected_rejects
    assert collect_sorted_rows(warehouse.play.read(), "playtime") == [
        (datetime(2023, 12, 4, 15, 5),)
    ]


def test_merge_prunes_scan_date_partitions_and_is_idempotent(spark, tmp_path):
    warehouse = make_legacy_warehouse(spark, tmp_path)
    sparse_rows = [
        (-(2**63), PAYLOADS[0]),
        (0, "made-up junk"),
        (2**63 - 1, PAYLOADS[2]),
    ]
    batch = load.prepare_batch(
        validate_log_records(
            create_small_df(spark, sparse_rows, "seq BIGINT, payload STRING")
        )
    )
    assert batch.scan_dates == ["2017-12-04"]
    assert "InMemoryFileIndex(1 paths)" in get_final_plan(
        warehouse.play.read_partitions(batch.scan_dates)
    )
    assert collect_sorted_rows(load.merge_plays(batch, warehouse), "id") == [
        (61,),
        (62,),
    ]
    assert collect_sorted_rows(load.merge_plays(batch, warehouse)) == []
    assert collect_sorted_rows(warehouse.quarantine.read(), "seq") == [(0,)]
    assert [load.remove_duplicate_plays(warehouse.play) for _ in range(2)] == [1, 0]
    assert collect_sorted_rows(warehouse.play.read(), "id") == [(50,), (61,), (62,)]


def test_surrogate_ids_are_consecutive_despite_sequence_gaps(spark):
    for seq_values in ([5, 9, 700], [-(2**63), 0, 2**63 - 1]):
        df = create_small_df(spark, zip(seq_values), "seq BIGINT")
        assert collect_sorted_rows(assign_surrogate_ids(df, 60)) == list(
            zip(seq_values, [61, 62, 63], strict=True)
        )


def test_linking_does_not_rewrite_songs_until_compaction(spark, tmp_path):
    songs = [
        *[(7, "Bells", None)] * 2,
        (7, "Bells", 99),
        (101, "Snow", None),
        (303, "Drift", None),
    ]
    warehouse = Warehouse(spark, tmp_path).copy_in(
        song=create_small_df(spark, songs, schemas.SONG)
    )
    load_counts = [
        load.refresh_warehouse(
            make_play_log(spark, [PAYLOADS[i]]), warehouse, source=MicroBatch("s", i)
        )
        for i in (0, 3, 8)
    ]
    assert [counts.linked for counts in load_counts] == [1, 2, 1]
    assert (
        sum(
            pq.read_metadata(path).num_rows
            for path in tmp_path.glob("song/version=*/*/part-*")
        )
        == 5
    )

    expected = [
        (7, "Bells", 2),
        (7, "Bells", 2),
        (7, "Bells", 99),
        (101, "Snow", 1),
        (303, "Drift", 3),
    ]
    assert collect_sorted_rows(read_table(spark, tmp_path, "song")) == expected
    warehouse.song.compact()
    assert collect_sorted_rows(warehouse.song.read()) == expected
    assert "Join" not in get_final_plan(warehouse.song.read())


def test_load_infers_nearest_year_across_year_boundary(spark, tmp_path):
    scan = "Monday, 01-Jan-18 00:10:00 UTC"
    times = [("Sunday, Dec 31", "11:58 PM"), ("Monday, Jan 1", "12:02 AM")]
    log = make_play_log(
        spark,
        [
            made_up.make_payload(scantime=scan, playdate=day, playtime=time)
            for day, time in times
        ],
    )
    load.refresh_warehouse(log, Warehouse(spark, tmp_path), year=None)
    expected = [(datetime(2017, 12, 31, 23, 58),), (datetime(2018, 1, 1, 0, 2),)]
    assert (
        collect_sorted_rows(Warehouse(spark, tmp_path).play.read(), "playtime")
        == expected
    )


def test_individual_steps_quarantine_only_records_they_cannot_process(spark, tmp_path):
    # All records except the first are intentionally malformed.
    payloads = [
        PAYLOADS[0],
        "{bad",
        made_up.make_payload(contentid="1.5"),
        made_up.make_payload(playdate="Today"),
    ]
    log_path = f"{tmp_path}/log"
    make_play_log(spark, payloads).write.parquet(log_path)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    assert [
        load.insert_songs(
            validate_log_records(make_play_log(spark, payloads)), warehouse
        )
        for _ in range(2)
    ] == [2, 0]
    assert collect_sorted_rows(warehouse.quarantine.read(), "seq", "reason") == [
        (2, "bad payload"),
        (3, "bad contentid"),
    ]

    assert log_upkeep.load_staging(
        spark, log_path, warehouse.staging, tmp_path / "unstaged"
    ) == (0, 3)
    compacted = log_upkeep.run_compact(
        spark, log_path, tmp_path / "compact", tmp_path / "left"
    )
    assert compacted.summary().n_rows == 3
    for name in ("unstaged", "left"):
        assert collect_sorted_rows(quarantine_table(spark, tmp_path / name).read()) == [
            (2, "bad payload", "{bad")
        ]


def test_republishing_overwrites_play_history(spark, tmp_path):
    warehouse = make_legacy_warehouse(spark, tmp_path / "warehouse")
    tables = (
        make_play_table(spark, [("a", 7, minute(0))] * 2),
        warehouse.song.read(),
        warehouse.artist.read(),
    )
    for _ in range(2):
        history = publish_play_history(*tables, tmp_path / "history")
    assert collect_sorted_rows(history.read()) == [
        ("a", 7, minute(0), minute(0).date(), "Old Bells", None, None)
    ]


def test_tracks_after_inline_svg_are_ingested(spark, tmp_path):
    html = "<svg><title/><style/><path/></svg>" + made_up.make_page(
        [("", "One", "", "1"), ("", "Two", "", "2")]
    )
    tables = {
        "station_list": [(1, "a")],
        "landed_pages": [(1, made_up.url("a"), minute(0), html)],
    }
    ingested_df = scraping.ingest_pages(spark, made_up.write_data_set(tmp_path, tables))
    assert collect_sorted_rows(ingested_df, "seq", "tracktitle") == [
        (1, "One"),
        (2, "Two"),
    ]


def test_scrape_continues_log_sequence_in_page_order(
    spark, awkward_data, many_partitions
):
    [(last_seq,)] = sql_rows(awkward_data, "SELECT max(seq) FROM play_log")
    expected = [
        (seq, *row[2:])
        for seq, row in enumerate(extract_log_records(awkward_data), last_seq + 1)
    ]
    assert collect_sorted_rows(scraping.ingest_pages(spark, awkward_data)) == expected


def test_scrape_creates_log_and_reports_counts_for_every_page(spark, tmp_path, stop_at):
    html = made_up.make_page([("3:05 PM", "Bells", "Bo & Co", "7")])
    pages = [
        (1, made_up.url("a"), minute(0), html),
        (2, made_up.url("a"), minute(1), None),
    ]
    made_up.write_table(tmp_path / "pages.parquet", "landed_pages", pages)
    (tmp_path / "list.txt").write_text("a\na\n")
    paths = tmp_path / "list.txt", tmp_path / "pages.parquet", tmp_path / "log"

    assert run_scrape(spark, *paths, report_path=tmp_path / "counts").n_records == 1
    counts = Table(spark, tmp_path / "counts", schemas.PAGE_COUNTS).read()
    assert collect_sorted_rows(counts, "page_id", "n_tracks") == [(1, 1), (2, 0)]
    with stop_at("log"), pytest.raises(InterruptedError):
        run_scrape(spark, *paths)
    run_scrape(spark, *paths)
    assert collect_sorted_rows(
        scan_play_log(spark, tmp_path / "log"), "seq", "page_id", "pos"
    ) == [(1, 1, 0), (2, 1, 0)]
    assert collect_sorted_rows(
        page_counts_table(spark, tmp_path / "log").read()
    ) == collect_sorted_rows(counts)


def test_pages_to_warehouse_matches_reference_sql(spark, small_data, tmp_path):
    records = [
        dict(zip(schemas.RECORD_FIELDS, row[2:], strict=True))
        for row in extract_log_records(small_data)
    ]
    payloads = [made_up.make_payload(**record) for record in records]
    log_dir = made_up.write_data_set(tmp_path, {"play_log": list(enumerate(payloads))})
    sql = f"""
        WITH {TYPED_LOG_CTES} SELECT DISTINCT {PLAY_KEY_COLUMNS}, min(tracktitle) OVER w, arg_min(trackartist, seq) OVER w
        FROM records WINDOW w AS (PARTITION BY contentid)"""
    assert_same_rows(
        loading.pages_to_warehouse(spark, small_data).collect(), sql_rows(log_dir, sql)
    )


def test_listing_files_are_sorted_by_seq(spark, small_data, tmp_path, many_partitions):
    listing = log_upkeep.run_list(spark, f"{small_data}/play_log.parquet", tmp_path)
    files = sorted(tmp_path.rglob("part-*.parquet"))
    written_rows = [
        (seq,)
        for path in files
        for seq in pq.ParquetFile(path).read()["seq"].to_pylist()
    ]
    assert len(files) > 1
    assert written_rows == sql_rows(small_data, "SELECT seq FROM play_log ORDER BY seq")
    assert listing.summary().n_rows == len(written_rows)


def test_validation_quarantines_invalid_records_with_payloads(
    spark, awkward_data, tmp_path
):
    log_path = f"{awkward_data}/play_log.parquet"
    with pytest.raises(load.InvalidRecords):
        log_upkeep.run_validate(spark, log_path, tmp_path, strict=True)
    assert not list(tmp_path.iterdir())
    log_upkeep.run_validate(spark, log_path, tmp_path)
    invalid_records_sql = f"WITH {TYPED_LOG_CTES} FROM play_log ANTI JOIN records USING (seq) ORDER BY seq"
    quarantine_df = quarantine_table(spark, tmp_path).read()
    assert collect_sorted_rows(quarantine_df, "seq", "payload") == sql_rows(
        awkward_data, invalid_records_sql
    )


def test_export_writes_one_payload_per_line(spark, awkward_data, tmp_path):
    exported_df = log_upkeep.write_json_lines(
        read_table(spark, awkward_data, "staged_plays"), tmp_path / "out"
    )
    files = Path(tmp_path, "out").glob("part-*")
    lines = [line.decode() for path in files for line in path.read_bytes().splitlines()]
    assert sorted(lines) == [
        payload for (payload,) in collect_sorted_rows(exported_df, "payload")
    ]
    assert all(
        list(json.loads(line)) == list(schemas.JSON_KEYS.values()) for line in lines
    )
