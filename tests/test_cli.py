import pytest

from airledger.cli import build_parser, main
from airledger.plans.scrape import page_counts_table
from airledger.sources.play_log import scan_play_log
from airledger.sources.warehouse import Warehouse
from airledger.streaming.views import NewAirings
from tests import made_up
from tests.helpers import minute, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: main(command.replace("@", f"{tmp_path}/").split())


def test_end_to_end_from_html_files_to_report(spark, tmp_path, run):
    (tmp_path / "files" / "a").mkdir(parents=True)
    tracks = [("3:05 PM", "Bells", "Bo & Co", "7"), ("On air", "Talk", "", "8")]
    (tmp_path / "files" / "a" / "1.html").write_text(made_up.make_page(tracks))
    (tmp_path / "list.txt").write_text("a\n")

    assert run("gather @files @pages --site http://{station}.test/") == 0
    assert run("scrape @list.txt @pages @log --site http://{station}.test/") == 0
    assert run("load @log @warehouse --strict --year auto") == 1
    assert not (tmp_path / "warehouse").exists()
    assert run("load @log @warehouse") == 0
    assert run("compact-warehouse @warehouse") == 0
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path / "warehouse").artist.read()
    ) == [(1, "Bo & Co")]

    assert run("report station_top_artists @warehouse @top") == 0
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/top"), "station", "artist_name"
    ) == [("a", "Bo & Co")]
    assert run("stream-view new_airings @log @warehouse @live") == 0
    assert collect_sorted_rows(NewAirings(spark, tmp_path / "live").read()) == [
        ("a", 7, minute(905))
    ]


def test_maintenance_commands_run_in_sequence(spark, tmp_path, run):
    tracks = [
        ("3:05 PM", "Bells", "Bo & Co", "7"),
        ("2:05 PM", "Bells", "Bo & Co", "no id"),
    ]
    pages = [(1, made_up.url("a"), minute(910), made_up.make_page(tracks))]
    made_up.write_data_set(
        tmp_path, {"station_list": [(1, "a")], "landed_pages": pages}
    )
    for command in (
        "scrape-and-load @station_list.parquet @landed_pages.parquet @log @warehouse",
        "recover @log @warehouse",
        "archive-log @log @warehouse @archive",
        "consolidate @warehouse @cleaned",
    ):
        assert run(command) == 0
    assert collect_sorted_rows(
        page_counts_table(spark, tmp_path / "log").read(), "page_id", "n_tracks"
    ) == [(1, 2)]
    assert collect_sorted_rows(scan_play_log(spark, tmp_path / "archive"), "seq") == [
        (1,)
    ]
    cleaned_df = Warehouse(spark, tmp_path / "cleaned").play.read()
    assert collect_sorted_rows(cleaned_df, "id", "contentid", "playtime") == [
        (1, 7, minute(905)),
        (2, 7, minute(845)),
    ]


def test_imports_warehouse_from_loaded_database(spark, tmp_path, run, database_url):
    made_up.write_data_set(tmp_path, {"play_log": [(1, made_up.make_payload())]})
    assert run(f"load-database @play_log.parquet {database_url} @quarantine") == 0
    assert run(f"import-warehouse {database_url} @warehouse") == 0
    assert collect_sorted_rows(
        Warehouse(spark, tmp_path / "warehouse").song.read()
    ) == [(7, "Bells", 1)]


@pytest.mark.parametrize(
    "line", ["", "load only-one-path", "report nothing a b", "gather a b --site no-id"]
)
def test_rejects_invalid_arguments_before_spark_starts(line):
    with pytest.raises(SystemExit):
        build_parser().parse_args(line.split())
