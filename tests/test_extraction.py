from collections import Counter, defaultdict
from itertools import groupby

import pytest

from airledger import schemas
from airledger.operators import tracks
from airledger.queries import monitoring, scraping
from airledger.runtime import create_small_df
from tests import plain_extractor as plain
from tests.helpers import (
    assert_same_rows,
    get_final_plan,
    minute,
    collect_sorted_rows,
    sql_rows,
)

# A synthetic page that spans midnight and has some missing markup.
PAGE = """
<h3 class="playlist-date-header">Played <span>Monday, Dec 4</span></h3>
<div class="row playlist-track-container" data-contentid="101">
  <a class="track-title"> Blue <b>Snow</b> </a><br>
  <div class="playlist-track-time"><span>3:05 PM</span><span>ignored</span></div>
  <div class="playlist-track-container" data-contentid="3">Up next</div>
</div>
<div class="playlist-track-container" data-contentid="7">
  <a class="track-title">Bells</a><a class="track-artist">Bo &amp; Co</a>
  <div class="playlist-track-time">2:55 PM</div>
  <h3 class="playlist-date-header"><span>Sunday, Dec 3</span></h3>
</div>
<div class="playlist-track-container-ad" data-contentid="999"></div>
<div class="playlist-track-container">
  <a class="track-title"></a><span class="playlist-track-time">11:50 PM</span>
</div>
<h3 class="playlist-date-header">Earlier</h3><div class="playlist-track-container">
"""


@pytest.fixture
def pages(spark):
    bodies = [
        PAGE,
        "<p class=playlist-track-container><p class=playlist-date-header><span>D",
        None,
        "",
    ]
    rows = [(page_id, "u", minute(0), html) for page_id, html in enumerate(bodies)]
    return create_small_df(spark, rows, schemas.LANDED_PAGES)


def test_missing_fields_are_forward_filled_within_page_only(pages):
    assert collect_sorted_rows(
        tracks.extract_tracks(pages), "page_id", "pos", *tracks.TRACK_FIELDS
    ) == [
        (0, 0, "3:05 PM", "Blue Snow", "", "101"),
        (0, 1, "3:05 PM", "Bells", "Bo & Co", "7"),
        (0, 2, "11:50 PM", "", "Bo & Co", ""),
        (0, 3, "11:50 PM", "", "Bo & Co", ""),
        (1, 0, "", "", "", ""),
    ]


def test_track_date_comes_from_nearest_preceding_header(pages):
    assert collect_sorted_rows(
        tracks.extract_dated_tracks(pages), "page_id", "pos", "track_date", "redated"
    ) == [
        (0, 0, "Monday, Dec 4", False),
        (0, 1, "Monday, Dec 4", False),
        (0, 2, "Sunday, Dec 3", True),
        (0, 3, "", True),
        (1, 0, "D", False),
    ]


def test_extraction_parses_once_and_does_not_shuffle(pages):
    plan = get_final_plan(
        tracks.extract_tracks(pages).filter("playdate <> '' AND tracktitle <> ''")
    )
    assert plan.count("ArrowEvalPython") == 1
    assert "Exchange" not in plan


def read_landed_pages(data_dir):
    return sql_rows(
        data_dir,
        "SELECT page_id, url, scan_ts, html FROM landed_pages ORDER BY 2, 3, 1",
    )


@pytest.mark.parametrize(
    ("query", "extract"),
    [
        (scraping.extract_tracks, plain.tracks),
        (scraping.extract_tracks_raw, plain.raw_tracks),
    ],
)
def test_extracted_tracks_match_reference(spark, medium_data, query, extract):
    expected = [
        (page_id, pos, *track)
        for page_id, *_, html in read_landed_pages(medium_data)
        for pos, track in enumerate(extract(html))
    ]
    assert_same_rows(query(spark, medium_data).collect(), expected)


def test_dated_tracks_match_reference(spark, medium_data):
    expected = []
    for page_id, *_, html in read_landed_pages(medium_data):
        root = plain.parse_html(html)
        page_tracks = plain.tracks(html)
        containers = plain.find_outermost(root, plain.TRACK)
        header = plain.find(root, plain.HEADER)
        for element in root.iter():
            if element in containers:
                pos = containers.index(element)
                date = plain.text(header, "span") or ""
                page_date, playtime, *_, contentid = page_tracks[pos]
                expected.append(
                    (
                        page_id,
                        pos,
                        contentid,
                        playtime,
                        page_date,
                        date,
                        date != page_date,
                    )
                )
            elif plain.matches(element, plain.HEADER):
                header = element
    assert any(row[-1] for row in expected)
    assert_same_rows(
        scraping.extract_tracks_dated(spark, medium_data).collect(), expected
    )


def test_pages_without_tracks_have_zero_count(spark, awkward_data):
    counts = dict(
        collect_sorted_rows(
            scraping.plays_per_page(spark, awkward_data), "page_id", "n_tracks"
        )
    )
    expected_counts = Counter(
        page_id for page_id, *_ in plain.extract_log_records(awkward_data)
    )
    station_pages = sql_rows(awkward_data, scraping.STATION_PAGES_SQL)
    assert counts == {
        page_id: expected_counts[page_id] for page_id, *_ in station_pages
    }
    assert 0 in counts.values()


def test_page_text_and_records_match_reference(spark, medium_data):
    pages = sql_rows(medium_data, "SELECT page_id, html FROM pages")
    roots = {page_id: plain.parse_html(html) for page_id, html in pages}
    texts = [
        (page_id, plain.text(root, "article", "h1"), plain.text(root, ".ad"))
        for page_id, root in roots.items()
    ]
    assert_same_rows(scraping.page_text(spark, medium_data).collect(), texts)
    items = [
        (
            page_id,
            pos,
            plain.text(item),
            plain.text(item, "a"),
            plain.find(item, "a").get("href"),
        )
        for page_id, root in roots.items()
        for pos, item in enumerate(plain.find_outermost(root, "li"))
    ]
    assert_same_rows(scraping.page_records(spark, medium_data).collect(), items)


def test_handles_null_pages_and_links_without_href(spark, awkward_data):
    texts = collect_sorted_rows(scraping.page_text(spark, awkward_data))
    assert texts == [(1, None, None), (2, None, None), (3, "a b c", None)]
    assert collect_sorted_rows(scraping.page_records(spark, awkward_data)) == [
        (3, 0, "b", "b", ""),
        (3, 1, "c", "c", ""),
    ]


def test_markup_drift(spark, awkward_data):
    scans_by_url_and_date = defaultdict(list)
    for _, url, scan_ts, html in read_landed_pages(awkward_data):
        scans_by_url_and_date[url, scan_ts.date()].append(plain.raw_tracks(html))
    expected = []
    for key, track_lists in scans_by_url_and_date.items():
        all_tracks = sum(track_lists, [])
        null_counts = [sum(track[i] is None for track in all_tracks) for i in range(5)]
        expected.append(
            (
                *key,
                len(track_lists),
                track_lists.count([]),
                len(all_tracks),
                *null_counts,
            )
        )
    assert_same_rows(monitoring.markup_drift(spark, awkward_data).collect(), expected)


def test_detects_stale_page_runs(spark, awkward_data, many_partitions):
    scans = [
        (*page, [track[1:] for track in plain.tracks(html)])
        for *page, html in read_landed_pages(awkward_data)
    ]
    runs = [
        list(run)
        for _, run in groupby(
            (scan for scan in scans if scan[3]), lambda scan: scan[1::2]
        )
    ]
    expected = [
        (*run[0][:3], run[-1][2], len(run), len(run[0][3]))
        for run in runs
        if len(run) > 1
    ]
    assert expected
    assert_same_rows(monitoring.frozen_pages(spark, awkward_data).collect(), expected)
