"""Boundary-value tests for reports, using a few synthetic airings and hand-computed expected results."""

from datetime import date

import pytest

from airledger import schemas
from airledger.analytics import airings, charts, networks, programming, scrapers
from airledger.runtime import create_small_df
from tests.helpers import minute, make_play_table, collect_sorted_rows

DAY, WEEK = 24 * 60, 7 * 24 * 60


def make_duplicated_plays(spark, *rows):
    """A play table from ``(station, contentid, minutes after Monday 00:00)``, every row loaded twice."""
    return make_play_table(
        spark, [(station, song, minute(offset)) for station, song, offset in rows * 2]
    )


def december(day):
    return date(2017, 12, day)


def test_weekly_chart_breaks_ties_and_keeps_previous_ranks_beyond_cutoff(spark):
    first_week = [
        ("a", 3, 0),
        ("b", 3, 0),
        ("a", 1, 5),
        ("a", 1, 9),
        ("a", 2, 20),
        ("a", 2, WEEK - 1),
    ]
    plays_df = make_duplicated_plays(
        spark, *first_week, ("a", 2, WEEK), ("a", 3, 3 * WEEK)
    )
    songs_df = create_small_df(spark, [(3, "b", None), (3, "B", None)], schemas.SONG)
    assert collect_sorted_rows(
        charts.weekly_song_chart(plays_df, songs_df, size=2)
    ) == [
        (december(4), 1, 2, None, 2, 1, None, 1),
        (december(4), 3, 1, "B", 2, 2, None, 1),
        (december(11), 2, 1, None, 1, 1, 3, 1),
        (december(25), 3, 1, "B", 1, 1, None, 2),
    ]


def test_song_rotation_24_hour_window_excludes_upper_bound(spark):
    repeat_airings = [
        ("a", 1, offset) for offset in (600, 610, 600 + DAY, 610 + DAY, 640 + DAY)
    ]
    plays_df = make_duplicated_plays(
        spark, *repeat_airings, ("a", 2, 0), ("a", 2, DAY), ("b", 1, 0)
    )
    assert collect_sorted_rows(programming.song_rotation(plays_df)) == [
        ("a", 1, 5, 10, 20, 3),
        ("a", 2, 2, DAY, DAY, 1),
    ]


def test_song_spread_one_week_window_excludes_upper_bound(spark):
    first_airings = [
        ("b", 1, 0),
        ("a", 1, 0),
        ("c", 1, WEEK - 1),
        ("d", 1, WEEK),
        ("e", 1, WEEK + 5),
    ]
    plays_df = make_duplicated_plays(
        spark, *first_airings, ("a", 1, 30), ("z", 2, 7), ("y", 2, 9)
    )
    expected = [
        (1, "a", minute(0), 5, 3, minute(WEEK - 1)),
        (2, "z", minute(7), 2, 2, minute(7)),
    ]
    assert collect_sorted_rows(charts.song_spread(plays_df)) == expected


def test_format_flip_requires_min_airings_on_both_sides_and_breaks_ties_by_earliest_date(
    spark,
):
    daily_playlists = {
        "a": [[1, 1], [1, 2], [2, 2]],
        "b": [[1], [2, 2], [3]],
        "c": [[1, 1], [1, 1], [5, 6]],
    }
    rows = [
        (station, song, day * DAY + offset)
        for station, songs_by_day in daily_playlists.items()
        for day, songs in enumerate(songs_by_day)
        for offset, song in enumerate(songs)
    ]
    assert collect_sorted_rows(
        programming.format_flips(make_duplicated_plays(spark, *rows), min_airings=2)
    ) == [
        ("a", december(5), pytest.approx(10**-0.5), 2, 4),
        ("c", december(6), 0, 4, 2),
    ]


def test_turnover_skips_empty_weeks_and_distinguishes_returning_from_new_songs(spark):
    first_week = [("a", song, song) for song in range(11)] + [("a", 0, WEEK - 1)]
    later_weeks = [
        ("a", 0, WEEK),
        ("a", 20, WEEK + 1),
        *[("a", song, 3 * WEEK) for song in (1, 20, 21)],
    ]
    assert collect_sorted_rows(
        programming.playlist_turnover(
            make_duplicated_plays(spark, *first_week, *later_weeks)
        )
    ) == [
        ("a", december(4), None, 11, 11, 0, 0, 11, pytest.approx(11 / 12)),
        ("a", december(11), december(4), 2, 1, 1, 10, 1, 1),
        ("a", december(25), december(11), 3, 2, 1, 1, 1, 1),
    ]


def test_scan_overlap_compares_only_with_previous_scan(spark):
    scans = {DAY: [1, 2], DAY - 1: [1, 1, 3], DAY + 5: [None], 3 * DAY: [2]}
    rows = [
        (minute(offset), "a", song, minute(0))
        for offset, songs in scans.items()
        for song in songs
    ]
    plays_df = create_small_df(
        spark, [(play_id, *row) for play_id, row in enumerate(rows)], schemas.PLAY
    )
    assert collect_sorted_rows(scrapers.scan_overlap(plays_df)) == [
        ("a", minute(DAY - 1), None, 2, 0, False),
        ("a", minute(DAY), 60, 2, 1, False),
        ("a", minute(DAY + 5), 300, 0, 0, True),
        ("a", minute(3 * DAY), (2 * DAY - 5) * 60, 1, 0, True),
    ]


def test_track_counts_as_on_air_for_fifteen_minutes(spark):
    plays_df = make_duplicated_plays(
        spark, ("a", 1, 45), ("a", 2, 104), ("a", 3, 175), ("a", 5, 180), ("a", 4, 180)
    )
    hourly_rows = collect_sorted_rows(
        airings.on_air_hourly(plays_df), "at_time", "contentid"
    )
    assert [song for _, song in hourly_rows] == [None, 1, None, 4, *[None] * 20]


def test_similar_stations_jaccard_threshold_is_inclusive(spark):
    songs_by_station = {"a": range(2), "b": range(5), "c": range(6), "d": range(3, 8)}
    plays_df = make_duplicated_plays(
        spark,
        *[
            (station, song, 0)
            for station, songs in songs_by_station.items()
            for song in songs
        ]
    )
    assert collect_sorted_rows(networks.similar_stations(plays_df)) == [
        ("a", "b", 2, 0.4),
        ("b", "c", 5, 5 / 6),
    ]
