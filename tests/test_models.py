import random
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Row
from pyspark.sql.functions import col, concat, lit, to_date

from airledger import schemas
from airledger.models import anomalies, clustering, forecast, formats, recommendation
from airledger.plans import training
from airledger.queries.definitions import AIRINGS_CTE
from airledger.runtime import create_small_df
from airledger.sources.dataset import read_table
from tests.helpers import (
    assert_same_rows,
    minute,
    make_play_table,
    collect_sorted_rows,
    sql_rows,
)

HOLDOUT_PREDICATE = "playtime::DATE > (SELECT max(playtime)::DATE - 7 FROM airings)"


@pytest.fixture(scope="module")
def play(spark, medium_data):
    return read_table(spark, medium_data, "play")


@pytest.fixture(scope="module")
def play_with_other_last_week(play, medium_data):
    sql = f"WITH {AIRINGS_CTE} SELECT min(playtime)::DATE FROM airings WHERE {HOLDOUT_PREDICATE}"
    [(holdout_start,)] = sql_rows(medium_data, sql)
    return play.withColumn(
        "contentid",
        col("contentid") + (to_date("playtime") >= holdout_start).cast("int"),
    )


def make_plays_from_playlists(spark, playlists):
    airings = [
        (name, song, minute(i))
        for name, songs in playlists.items()
        for i, song in enumerate(songs)
    ]
    return make_play_table(spark, airings)


def read_metrics(spark, output_dir):
    return dict(collect_sorted_rows(training.metrics_table(spark, output_dir).read()))


def check_clusters_converged(result, data_dir):
    """Verify five clusters by brute force and return the ratio of within-cluster to total sum of squares."""
    airings = pd.DataFrame(sql_rows(data_dir, f"WITH {AIRINGS_CTE} FROM airings"))
    counts = pd.crosstab(airings[0], airings[1])
    profiles = counts.to_numpy() / np.linalg.norm(counts, axis=1, keepdims=True)
    assert [row[:2] for row in result] == list(counts.sum(axis=1).items())

    clusters, distances = (np.array([row[i] for row in result]) for i in (2, 3))
    assert set(clusters) == set(range(5))
    centroid_distances = np.array(
        [((profiles - profiles[clusters == k].mean(0)) ** 2).sum(1) for k in range(5)]
    )
    assert distances == pytest.approx(np.choose(clusters, centroid_distances), abs=1e-9)
    assert list(centroid_distances.argmin(0)) == list(clusters)
    return distances.sum() / ((profiles - profiles.mean(0)) ** 2).sum()


def test_clusters_are_compact_converged_and_deterministic(play, medium_data):
    result = collect_sorted_rows(clustering.cluster_stations(play))
    assert check_clusters_converged(result, medium_data) <= 0.5
    assert_same_rows(clustering.cluster_stations(play.repartition(3)).collect(), result)


def test_refinement_converges_with_uninformative_sketches(
    spark, small_data, monkeypatch
):
    monkeypatch.setattr(clustering, "_SKETCH_SIZE", 1)
    check_clusters_converged(
        collect_sorted_rows(
            clustering.cluster_stations(read_table(spark, small_data, "play"))
        ),
        small_data,
    )


def test_refinement_iterates_until_assignments_are_stable(spark, monkeypatch):
    reassignments = iter([col("cluster")] * 60)
    assigned_df = create_small_df(spark, [("a", 1, 0, 0.0)], clustering._RESULT_SCHEMA)
    monkeypatch.setattr(
        clustering, "_next_move", lambda clusters, k: next(reassignments, None)
    )
    monkeypatch.setattr(
        clustering, "_distances", lambda profiles, assignment: assigned_df
    )
    monkeypatch.setattr(
        clustering, "_cluster_facts", lambda df: [Row(cluster=0, first_station="a")]
    )
    monkeypatch.setattr(clustering, "discard", lambda table: None)
    clustering.cluster_stations(make_plays_from_playlists(spark, {"a": [1]}))
    assert not list(reassignments)


def test_cluster_count_does_not_exceed_distinct_profiles(spark):
    play = make_plays_from_playlists(
        spark, {"a": [1, 2], "b": [1, 1, 1, 2, 2, 2], "c": [3], "d": [1]}
    )
    clusters = collect_sorted_rows(
        clustering.cluster_stations(play), "station", "cluster"
    )
    assert clusters == [("a", 0), ("b", 0), ("c", 1), ("d", 2)]


def test_format_model_beats_baseline_and_labels_new_stations_after_reload(
    spark, play, medium_data, tmp_path
):
    labels = read_table(spark, medium_data, "station_formats")
    predictions = training.train_format_model(play, labels, tmp_path)
    labelled_rows = predictions.where("label IS NOT NULL").collect()
    metrics = read_metrics(spark, tmp_path)
    assert metrics["held_out_accuracy"] == np.mean(
        [row.predicted == row.label for row in labelled_rows]
    )
    assert metrics["held_out_accuracy"] > metrics["commonest_label_share"] + 0.3
    assert all(0 <= row.confidence <= 1 for row in labelled_rows)

    renamed_df = play.withColumn("station", concat(lit("new "), "station"))
    new_labels = dict(
        collect_sorted_rows(
            training.label_new_stations(renamed_df, tmp_path), "station", "predicted"
        )
    )
    assert (
        np.mean(
            [new_labels[f"new {row.station}"] == row.label for row in labelled_rows]
        )
        > 0.8
    )


@pytest.mark.parametrize(
    ("labels", "expected"),
    [
        (
            [("a", "pop"), ("b", "rock"), ("b", "soul"), ("z", "jazz")],
            ["rock", "pop", "pop"],
        ),
        ([("a", "pop"), ("c", "jazz")], ["jazz", "pop", "pop"]),
        ([("a", "pop"), ("b", None)], [None, "pop", "pop"]),
    ],
)
def test_format_predictions_have_no_label_leakage(spark, labels, expected):
    play = make_plays_from_playlists(spark, {"a": [1, 2], "b": [2, 3], "c": [9]})
    fit_result = formats.fit_formats(
        play, create_small_df(spark, labels, schemas.STATION_FORMATS)
    )
    assert collect_sorted_rows(fit_result.predictions, "station", "predicted") == list(
        zip("abc", expected, strict=True)
    )


def test_recommendations_beat_popularity_baseline_on_holdout_week(
    spark, play, play_with_other_last_week, medium_data, tmp_path
):
    sql = f"WITH {AIRINGS_CTE} SELECT DISTINCT station, contentid, {HOLDOUT_PREDICATE} FROM airings"
    interactions = sql_rows(medium_data, sql)
    train, holdout = (
        {row[:2] for row in interactions if row[2] == is_holdout}
        for is_holdout in (False, True)
    )
    recs = collect_sorted_rows(training.evaluate_recommendations(play, tmp_path))
    stations = sorted({station for station, _ in train})
    assert [row[:2] for row in recs] == [
        (station, rank) for station in stations for rank in range(1, 11)
    ]
    assert all(
        (row[0], row[2]) not in train and row[4] == ((row[0], row[2]) in holdout)
        for row in recs
    )

    reach = pd.Series([song for _, song in train]).value_counts()
    songs_by_reach = sorted(reach.index, key=lambda song: (-reach[song], song))
    baseline_recs = [
        [(name, song) for song in songs_by_reach if (name, song) not in train][:10]
        for name in stations
    ]
    metrics = read_metrics(spark, tmp_path)
    baseline_hits = [
        rec in holdout for station_recs in baseline_recs for rec in station_recs
    ]
    assert metrics["popularity_hit_rate"] == pytest.approx(np.mean(baseline_hits))
    assert metrics["hit_rate"] == pytest.approx(np.mean([row[4] for row in recs]))
    assert metrics["hit_rate"] > 2 * metrics["popularity_hit_rate"]

    perturbed_recs = recommendation.recommend_songs(play_with_other_last_week).picks
    assert collect_sorted_rows(perturbed_recs, "station", "pick_rank", "contentid") == [
        row[:3] for row in recs
    ]


def test_top_unaired_songs_match_brute_force_vote_totals(spark):
    rng = random.Random(8)
    candidates = [
        (group, song) for group in range(6) for song in rng.sample(range(400), 350)
    ]
    votes = {key: rng.randint(0, 30) for key in candidates}
    groups = {
        station: rng.sample(range(6), rng.randint(1, 5)) for station in "abcdefgh"
    }
    aired_pairs = {
        (station, song) for station in groups for song in rng.sample(range(400), 3)
    }
    expected = []
    for station, peer_groups in groups.items():
        songs = {
            song
            for group, song in votes
            if group in peer_groups and (station, song) not in aired_pairs
        }
        top_songs = sorted(
            (-sum(votes.get((group, song), 0) for group in peer_groups), song)
            for song in songs
        )[:10]
        expected += [
            (station, rank, song, -score)
            for rank, (score, song) in enumerate(top_songs, 1)
        ]

    memberships = [
        (station, group)
        for station, peer_groups in groups.items()
        for group in peer_groups
    ]
    recs = recommendation.top_unaired_songs(
        create_small_df(spark, memberships, "station STRING, peers INT"),
        create_small_df(
            spark,
            [(*key, votes[key]) for key in candidates],
            "peers INT, contentid INT, vote BIGINT",
        ),
        create_small_df(spark, aired_pairs, "station STRING, contentid INT"),
        10,
    )
    assert (
        collect_sorted_rows(recs, "station", "pick_rank", "contentid", "score")
        == expected
    )


def test_recommends_all_candidates_when_fewer_than_limit(spark):
    airings = [("a", song, minute(song)) for song in range(200)]
    airings += [("b", song, minute(song)) for song in range(2, 201)]
    recs = recommendation.recommend_songs(
        make_play_table(spark, [*airings, ("b", 1, minute(20_000))])
    ).picks
    expected = [("a", 200, False), ("b", 0, False), ("b", 1, True)]
    assert collect_sorted_rows(recs, "station", "contentid", "hit") == expected


def test_forecast_is_competitive_with_baselines(
    spark, play, play_with_other_last_week, tmp_path
):
    forecasts = training.evaluate_forecast(play, tmp_path)
    metrics = read_metrics(spark, tmp_path)
    rows = forecasts.collect()
    errors = [abs(row.forecast - row.actual_airings) for row in rows]
    assert metrics["model_error"] == pytest.approx(np.mean(errors))
    assert metrics["model_error"] < min(
        metrics["zero_error"], 1.1 * metrics["previous_week_error"]
    )
    perturbed_forecasts = forecast.forecast_song_airplay(play_with_other_last_week)
    assert_same_rows(
        perturbed_forecasts.drop("actual_airings").collect(),
        forecasts.drop("actual_airings").collect(),
    )


def test_oldest_week_affects_forecast(spark):
    def run_forecast(oldest_songs):
        rng = random.Random(3)
        weeks = [oldest_songs, *[rng.choices([1, 2, 3], k=9) for _ in range(30)]]
        airings = [
            ("a", song, minute(10_080 * week + i))
            for week, songs in enumerate(weeks)
            for i, song in enumerate(songs)
        ]
        return collect_sorted_rows(
            forecast.forecast_song_airplay(make_play_table(spark, airings)),
            "contentid",
            "forecast",
        )

    assert run_forecast([1, 2, 3] * 3) != run_forecast([1] * 7 + [2, 3])


def test_forecast_repeats_previous_week_with_one_week_of_history(spark):
    songs_and_days = [(1, 0), (1, 6.999), (1, 7), (2, 13)]
    airings = [("a", song, minute(day * 1440)) for song, day in songs_and_days]
    assert collect_sorted_rows(
        forecast.forecast_song_airplay(make_play_table(spark, airings))
    ) == [(1, 2, 1, 2.0)]


def test_injected_anomalies_are_detected_and_classified(spark):
    rng, rows = random.Random(6), []
    faults = {30: "wrong_feed", 41: "frozen_page", 50: "wrong_clock", 60: "odd_length"}
    for scan_index in range(80):
        scan_time, fault = minute(scan_index * 300), faults.get(scan_index)
        if fault != "frozen_page":
            hours_ahead = 5 if fault == "wrong_clock" else 1
            latest_play_time = scan_time + timedelta(
                hours=hours_ahead, minutes=-rng.randrange(5)
            )
            song_id_offset = 1000 if fault == "wrong_feed" else 0
            tracks = [
                (
                    song_id_offset + rng.randrange(40),
                    latest_play_time - timedelta(minutes=4 * i),
                )
                for i in range(90 if fault == "odd_length" else 12)
            ]
        rows += [(scan_time, "a", *track) for track in tracks]
    rows.append((minute(0), "silent", None, None))
    play = create_small_df(
        spark, [(i, *row) for i, row in enumerate(rows)], schemas.PLAY
    )
    scans = collect_sorted_rows(
        anomalies.detect_scan_anomalies(play), "scantime", "finding"
    )
    assert len(scans) == 81
    assert [scan for scan in scans if scan[1]] == [
        (minute(i * 300), fault) for i, fault in faults.items()
    ]
