from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.errors import StreamingQueryException

from airledger import schemas
from airledger.plans.load import LoadCounts
from airledger.queries import loading, streams
from airledger.runtime import shared_dir, create_small_df
from airledger.sources.play_log import log_table
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse
from airledger.streaming import jobs, views
from tests import made_up
from tests.helpers import (
    assert_same_rows,
    sort_rows,
    minute,
    make_play_table,
    collect_sorted_rows,
    sql_rows,
)
from tests.plain_extractor import extract_log_records


def drop_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash between processing and committing a batch."""
    last_commit = max(
        (checkpoint_dir / "commits").glob("[0-9]*"), key=lambda path: int(path.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


@pytest.fixture
def log(spark, tmp_path):
    return log_table(spark, tmp_path / "log")


def append_payloads(log, *payloads: str) -> None:
    next_seq = (log.summary().last_id or 0) + 1
    rows = [
        (seq, payload, None, None) for seq, payload in enumerate(payloads, next_seq)
    ]
    log.append(create_small_df(log.spark, rows, schemas.PLAY_LOG))


def make_scan_payload(minutes: float, **overrides: str) -> str:
    return made_up.make_payload(
        scantime=f"{minute(minutes):%A, %d-%b-%y %H:%M:%S}", **overrides
    )


def test_ingest_stream_logs_each_track_once_without_sequence_gaps(spark, awkward_data):
    log_rows = sorted(
        streams.stream_ingest(spark, awkward_data).collect(), key=lambda row: row.seq
    )
    assert sort_rows(row[:2] + row[3:] for row in log_rows) == sort_rows(
        extract_log_records(awkward_data)
    )
    assert [row.seq for row in log_rows] == list(range(1, len(log_rows) + 1))
    assert len({(row.page_id, row.seq - row.pos) for row in log_rows}) == len(
        {row.page_id for row in log_rows}
    )


def test_page_batch_replay_is_idempotent(spark, tmp_path, log):
    (tmp_path / "landing").mkdir()
    (tmp_path / "list.txt").write_text("a")
    paths = (
        tmp_path / "list.txt",
        tmp_path / "landing",
        log.folder.path,
        tmp_path / "progress",
    )
    for page_id in (1, 2):
        page = (
            page_id,
            made_up.url("a"),
            minute(-page_id),
            made_up.make_page([("", "x", "y", "7")] * 2),
        )
        made_up.write_table(
            tmp_path / "landing" / f"{page_id}.parquet", "landed_pages", [page]
        )
        jobs.stream_ingest(
            spark, *paths, report_path=tmp_path / "counts"
        ).awaitTermination()
        drop_last_commit(tmp_path / "progress")
    assert collect_sorted_rows(log.read(), "seq", "page_id", "pos") == [
        (1, 1, 0),
        (2, 1, 1),
        (3, 2, 0),
        (4, 2, 1),
    ]
    counts_df = Table(spark, tmp_path / "counts", schemas.PAGE_COUNTS).read()
    assert collect_sorted_rows(counts_df, "page_id", "n_tracks") == [(1, 2), (2, 2)]


def test_streams_ignore_uncommitted_writes(spark, tmp_path, log, stop_at):
    (tmp_path / "list.txt").write_text("a")
    landing = Table(spark, tmp_path / "landing", schemas.LANDED_PAGES)
    page = 1, made_up.url("a"), minute(0), made_up.make_page([("", "x", "y", "7")])
    with stop_at("landing"), pytest.raises(InterruptedError):
        landing.append(create_small_df(spark, [page], schemas.LANDED_PAGES))
    with stop_at("log"), pytest.raises(InterruptedError):
        append_payloads(log, make_scan_payload(0))

    paths = (
        tmp_path / "list.txt",
        landing.folder.path,
        log.folder.path,
        tmp_path / "progress",
    )
    jobs.stream_ingest(spark, *paths).awaitTermination()
    view = views.NewAirings(spark, tmp_path / "view")
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(log.read()) == collect_sorted_rows(view.read()) == []


def test_streaming_load_matches_batch_load(spark, awkward_data):
    plays = streams.stream_refresh(spark, awkward_data).collect()
    assert_same_rows(
        [row[:4] + row[5:] for row in plays],
        sql_rows(awkward_data, streams.STREAMED_PLAYS_SQL),
    )
    [(last_id,)] = sql_rows(awkward_data, "SELECT max(id) FROM play")
    assert len({row.id for row in plays}) == len(plays)
    assert all(row.id == row.stored_id or row.id > last_id for row in plays)


def test_streaming_load_recovers_from_failure_during_or_after_batch(
    spark, tmp_path, log, stop_at
):
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    paths = log.folder.path, warehouse.path, tmp_path / "progress"
    append_payloads(log, make_scan_payload(0), "made-up junk")
    with stop_at("song"), pytest.raises(StreamingQueryException):
        jobs.stream_refresh(spark, *paths).awaitTermination()
    jobs.stream_refresh(spark, *paths).awaitTermination()
    drop_last_commit(tmp_path / "progress")
    append_payloads(
        log, make_scan_payload(0), make_scan_payload(-9000), make_scan_payload(1)
    )
    jobs.stream_refresh(spark, *paths).awaitTermination()

    assert collect_sorted_rows(warehouse.play.read(), "scantime") == [
        (minute(n),) for n in (-9000, 0, 1)
    ]
    assert collect_sorted_rows(warehouse.song.read()) == [(7, "Bells", 1)]
    assert collect_sorted_rows(warehouse.quarantine.read(), "seq", "reason") == [
        (2, "bad payload")
    ]
    assert collect_sorted_rows(
        warehouse.audit.read().filter("step = 'found'"), "run", "n_rows"
    ) == [(1, 2), (2, 3)]


@pytest.mark.parametrize(
    "table", ["artist", "song", "links", "play", "staged_plays", "quarantine", "audit"]
)
def test_resumed_batch_reports_same_counts_as_uninterrupted_batch(
    spark, tmp_path, log, stop_at, table
):
    warehouse = Warehouse(spark, tmp_path / "warehouse").copy_in(
        song=create_small_df(spark, [(7, "Old Bells", None)], schemas.SONG),
        play=make_play_table(spark, [("old", 7, minute(0))] * 3),
        staged_plays=create_small_df(
            spark, [(1, *made_up.make_record().values())], schemas.STAGING
        ),
    )
    paths = log.folder.path, warehouse.path, tmp_path / "progress"
    append_payloads(
        log,
        make_scan_payload(0),
        make_scan_payload(0),
        make_scan_payload(0, contentid="8"),
        "made-up junk",
    )
    with stop_at(table), pytest.raises(StreamingQueryException):
        jobs.stream_refresh(spark, *paths).awaitTermination()
    jobs.stream_refresh(spark, *paths).awaitTermination()
    assert LoadCounts(
        **dict(collect_sorted_rows(warehouse.audit.read(), "step", "n_rows"))
    ) == LoadCounts(
        cleared=1,
        found=4,
        pushed=3,
        rejected=1,
        artists=1,
        songs=1,
        plays=3,
        linked=2,
        duplicates=3,
    )


def test_streams_clean_up_scratch_files(spark, tmp_path, log):
    (tmp_path / "list.txt").write_text("a")
    landing = Table(spark, tmp_path / "landing", schemas.LANDED_PAGES)
    page = 1, made_up.url("a"), minute(0), made_up.make_page([("", "x", "y", "7")])
    landing.append(create_small_df(spark, [page], schemas.LANDED_PAGES))
    scratch_root = Path(urlparse(shared_dir(spark)).path)
    files_before = set(scratch_root.rglob("*"))
    paths = (
        tmp_path / "list.txt",
        landing.folder.path,
        log.folder.path,
        tmp_path / "progress",
    )
    jobs.stream_ingest(spark, *paths).awaitTermination()
    paths = log.folder.path, tmp_path / "warehouse", tmp_path / "loaded"
    jobs.stream_refresh(spark, *paths).awaitTermination()
    assert Warehouse(spark, tmp_path / "warehouse").play.summary().n_rows == 1
    assert set(scratch_root.rglob("*")) <= files_before


def test_streaming_pipeline_matches_batch_pipeline(spark, small_data):
    streamed_rows = streams.stream_pages_to_warehouse(spark, small_data).collect()
    batch_df = loading.pages_to_warehouse(spark, small_data)
    assert sort_rows(row[:4] for row in streamed_rows) == collect_sorted_rows(
        batch_df, *schemas.PLAY_KEY
    )
    assert len({row.id for row in streamed_rows}) == len(streamed_rows)
    assert all(row.artist_name is not None for row in streamed_rows)


def test_late_scan_merges_sessions_after_failure(spark, tmp_path, log, stop_at):
    view = views.ScanSessions(spark, tmp_path / "view")
    append_payloads(
        log, make_scan_payload(0), make_scan_payload(120), make_scan_payload(180.05)
    )
    view.follow(log.folder.path).awaitTermination()
    assert view.read().count() == 3

    append_payloads(
        log, make_scan_payload(60), make_scan_payload(120), make_scan_payload(-1)
    )
    with stop_at("scans"), pytest.raises(StreamingQueryException):
        view.follow(log.folder.path).awaitTermination()
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(view.read()) == [
        ("st01", minute(-1), minute(120), 4, 5),
        ("st01", minute(180.05), minute(180.05), 1, 1),
    ]


def test_hourly_airplay_is_not_double_counted_after_failure(
    spark, tmp_path, log, stop_at
):
    view = views.HourlyAirplay(spark, tmp_path / "view")
    append_payloads(
        log,
        make_scan_payload(0),
        make_scan_payload(1, playtime="3:05pm", contentid="007"),
        make_scan_payload(2, playtime="3:59 PM"),
    )
    with stop_at("hours"), pytest.raises(StreamingQueryException):
        view.follow(log.folder.path).awaitTermination()
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(view.read()) == [("st01", minute(15 * 60), 3, 2, 1)]


def test_records_are_counted_exactly_once_across_log_rewrites(spark, tmp_path, log):
    def truncate_log_to_last_record():
        log.replace(log.read().filter(f"seq = {log.summary().last_id}"))

    view = views.HourlyAirplay(spark, tmp_path / "view")
    append_payloads(log, make_scan_payload(0), make_scan_payload(1))
    query = view.follow(log.folder.path, every="100 milliseconds")
    query.processAllAvailable()
    truncate_log_to_last_record()
    append_payloads(log, make_scan_payload(2))
    query.processAllAvailable()
    query.stop()
    assert collect_sorted_rows(view.read(), "n_records") == [(3,)]

    append_payloads(log, make_scan_payload(3), make_scan_payload(4))
    truncate_log_to_last_record()
    append_payloads(log, make_scan_payload(5))
    new_view = views.HourlyAirplay(spark, tmp_path / "newcomer")
    for consumer, n_records in [(view, 6), (new_view, 2)]:
        consumer.follow(log.folder.path).awaitTermination()
        assert collect_sorted_rows(consumer.read(), "n_records") == [(n_records,)]


def test_late_record_does_not_overwrite_now_playing(spark, tmp_path, log):
    view = views.NowPlaying(spark, tmp_path / "view")
    query = view.follow(log.folder.path, every="100 milliseconds")
    append_payloads(
        log,
        make_scan_payload(10, tracktitle="newest"),
        make_scan_payload(10, tracktitle="below it on the page"),
    )
    query.processAllAvailable()
    query.stop()
    drop_last_commit(tmp_path / "view" / "progress")
    append_payloads(log, make_scan_payload(5, tracktitle="late"))
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(view.read(), "seq", "tracktitle") == [(1, "newest")]


@pytest.fixture
def partitions_read(monkeypatch):
    """Record the existing partition directories read through ``Table.read_partitions``."""
    original_read = Table.read_partitions
    partition_dirs = set()

    def spy_read_partitions(table, values):
        df = original_read(table, values)
        partition_dirs.update(file.split("/")[-2] for file in df.inputFiles())
        return df

    monkeypatch.setattr(Table, "read_partitions", spy_read_partitions)
    return partition_dirs


def test_session_extends_past_midnight_without_reading_older_partitions(
    spark, tmp_path, log, partitions_read
):
    append_payloads(log, make_scan_payload(-9000), make_scan_payload(-10))
    views.ScanSessions(spark, tmp_path / "view").follow(
        log.folder.path
    ).awaitTermination()
    append_payloads(log, make_scan_payload(50))
    view = views.ScanSessions(spark, tmp_path / "view")
    view.follow(log.folder.path).awaitTermination()
    assert partitions_read == {"end_date=2017-12-03"}
    expected = [
        ("st01", minute(-9000), minute(-9000), 1, 1),
        ("st01", minute(-10), minute(50), 2, 2),
    ]
    assert collect_sorted_rows(view.read()) == expected


def test_airing_is_emitted_exactly_once_after_failure(spark, tmp_path, log, stop_at):
    view = views.NewAirings(spark, tmp_path / "view")
    append_payloads(log, make_scan_payload(0), make_scan_payload(1))
    with stop_at("airings"), pytest.raises(StreamingQueryException):
        view.follow(log.folder.path).awaitTermination()
    view.follow(log.folder.path).awaitTermination()
    drop_last_commit(tmp_path / "view" / "progress")
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(view.read()) == [("st01", 7, minute(905))]


def test_artist_chart_recovers_from_failure_and_credits_late_arriving_songs(
    spark, tmp_path, log, stop_at
):
    warehouse = Warehouse(spark, tmp_path / "warehouse").copy_in(
        artist=create_small_df(spark, [(1, "Ada"), (2, "Bo")], schemas.ARTIST),
        song=create_small_df(spark, [(7, "Bells", 1)], schemas.SONG),
    )
    view = views.ArtistChart(spark, tmp_path / "view", warehouse.song, warehouse.artist)
    append_payloads(log, make_scan_payload(0), make_scan_payload(0, contentid="8"))
    with stop_at("chart"), pytest.raises(StreamingQueryException):
        view.follow(log.folder.path).awaitTermination()
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(
        view.read(), "chart_rank", "artist_name", "n_airings"
    ) == [(1, "Ada", 1)]

    warehouse.song.append(create_small_df(spark, [(8, "Snow", 2)], schemas.SONG))
    append_payloads(log, make_scan_payload(0, contentid="8", playtime="4:00 PM"))
    view.follow(log.folder.path).awaitTermination()
    assert collect_sorted_rows(
        view.read(), "chart_rank", "artist_name", "n_airings"
    ) == [(1, "Bo", 2), (2, "Ada", 1)]


def test_playlist_adds_resume_from_persisted_state(
    spark, tmp_path, log, stop_at, partitions_read
):
    warehouse = Warehouse(spark, tmp_path / "warehouse").copy_in(
        song=create_small_df(spark, [(7, "Bells", 1)], schemas.SONG),
        play=make_play_table(spark, [("st01", song, minute(0)) for song in range(20)]),
    )
    append_payloads(log, make_scan_payload(0), make_scan_payload(0, contentid="99"))
    view = views.PlaylistAdds(spark, tmp_path / "view", warehouse.play, warehouse.song)
    with stop_at("alerts"), pytest.raises(StreamingQueryException):
        view.follow(log.folder.path).awaitTermination()

    restarted_view = views.PlaylistAdds(spark, tmp_path / "view", play=None, song=None)
    with stop_at("pairs_in_32"), pytest.raises(StreamingQueryException):
        restarted_view.follow(log.folder.path).awaitTermination()
    append_payloads(log, make_scan_payload(1, contentid="99"))
    for _ in range(2):
        restarted_view.follow(log.folder.path).awaitTermination()
    partitions_read.clear()
    append_payloads(log, make_scan_payload(0, station="other"))
    restarted_view.follow(log.folder.path).awaitTermination()
    assert len(partitions_read) == 1
    alerts = collect_sorted_rows(
        restarted_view.read(), "station", "contentid", "seq", "new_song"
    )
    assert alerts == [("other", 7, 4, False), ("st01", 99, 2, True)]
