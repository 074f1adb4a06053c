"""Tests for reports with no exact SQL equivalent and for cases the synthetic tables do not cover."""

import random
import re
import unicodedata
from collections import Counter
from itertools import combinations

import numpy as np

from airledger import schemas
from airledger.analytics.catalog import artist_alias_groups
from airledger.analytics.networks import simulcast_networks
from airledger.analytics.sketches import heavy_hitter_songs
from airledger.queries import airplay, monitoring, relations
from airledger.runtime import create_small_df
from tests.helpers import (
    find_connected_components,
    minute,
    make_play_table,
    collect_sorted_rows,
    sql_rows,
)


def normalize_name(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFD", name or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), unaccented).replace(
        "&", "and"
    )
    return re.sub(r"(?a)\s+", " ", lowercased).strip(" ").removeprefix("the ")


def one_edit_apart(shorter: str, longer: str) -> bool:
    if len(shorter) == len(longer):
        return sum(a != b for a, b in zip(shorter, longer, strict=True)) == 1
    return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))


def test_artist_aliases_match_brute_force_pairwise_comparison(spark, medium_data):
    rng = random.Random(2)
    names = [name for (name,) in sql_rows(medium_data, "SELECT name FROM artist")]
    names += ["".join(rng.choices("ab🎄", k=rng.randint(7, 9))) for _ in range(300)]
    names += [None, None, "", " ", "The Zoë & Co", "zoe  AND co"]
    names += ["abcdefgh", "bacdefgh", "x" * 900, "x" * 901]
    keys = [normalize_name(name) for name in names]
    edges = []
    for a, b in combinations(range(len(keys)), 2):
        shorter, longer = sorted((keys[a], keys[b]), key=len)
        if (
            shorter
            and shorter == longer
            or len(shorter) >= 8
            and one_edit_apart(shorter, longer)
        ):
            edges.append((a, b))
    groups = find_connected_components(range(len(names)), edges)
    expected = [
        (i, name, min(groups[i]), len(groups[i])) for i, name in enumerate(names)
    ]
    assert (
        collect_sorted_rows(
            artist_alias_groups(
                create_small_df(spark, enumerate(names), schemas.ARTIST)
            )
        )
        == expected
    )


def test_exact_relays_inherit_network_position_of_their_feed(spark):
    shows = {
        "a": [0],
        "a2": [0],
        "d": [0, 1],
        "c": [1, 2],
        "c2": [1, 2],
        "b": [2],
        "x": [3],
        "x2": [3],
    }
    airings = [
        (name, n, minute(show * 100 + n))
        for name in shows
        for show in shows[name]
        for n in range(20)
    ]
    airings += [(name, n, minute(n)) for name in ("few", "few2") for n in range(19)]
    assert collect_sorted_rows(simulcast_networks(make_play_table(spark, airings))) == [
        ("a", "a", 6, 0),
        ("a2", "a", 6, 1),
        ("b", "a", 6, 3),
        ("c", "a", 6, 2),
        ("c2", "a", 6, 2),
        ("d", "a", 6, 1),
        ("few", "few", 1, 0),
        ("few2", "few2", 1, 0),
        ("x", "x", 2, 0),
        ("x2", "x", 2, 1),
    ]


def test_flow_rank_matches_power_iteration(spark, small_data):
    transitions = sql_rows(small_data, relations.SONG_TRANSITIONS_SQL)
    ranked_rows = collect_sorted_rows(relations.song_flow_rank(spark, small_data))
    ids = sorted({song for row in transitions for song in row[:2]})
    counts = np.zeros((len(ids), len(ids)))
    for from_id, to_id, n, *_ in transitions:
        counts[ids.index(from_id), ids.index(to_id)] = n
    assert [row[:3] for row in ranked_rows] == list(
        zip(ids, counts.sum(0), counts.sum(1), strict=True)
    )

    counts[counts.sum(1) == 0] = 1
    transition_matrix = 0.85 * counts / counts.sum(1, keepdims=True) + 0.15 / len(ids)
    assert (
        np.abs(
            [row[3] for row in ranked_rows]
            - np.linalg.matrix_power(transition_matrix, 512)[0]
        ).sum()
        < 1e-6
    )


def test_reach_estimates_are_within_five_percent(spark, medium_data):
    sql = """
        SELECT level, period_start, count(*), count(DISTINCT (station, contentid, playtime)),
            count(DISTINCT contentid), count(DISTINCT station)
        FROM play, (VALUES ('day', playtime::DATE), ('week', date_trunc('week', playtime)::DATE),
                           ('all', NULL)) periods(level, period_start)
        WHERE contentid IS NOT NULL AND playtime IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = collect_sorted_rows(airplay.approx_airplay_reach(spark, medium_data))
    for estimated, exact in zip(estimates, sql_rows(medium_data, sql), strict=True):
        assert estimated[:3] == exact[:3]
        assert all(
            abs(a - b) <= max(2, 0.05 * b)
            for a, b in zip(estimated[3:], exact[3:], strict=True)
        )


def test_lag_quantile_rank_error_is_within_half_a_percent(spark, medium_data):
    sql = f"""
        SELECT station, list(epoch(first_seen - playtime)) FROM ({airplay.COLLAPSE_AIRINGS_SQL}) GROUP BY 1"""
    lags = dict(sql_rows(medium_data, sql))
    estimates = collect_sorted_rows(monitoring.approx_scan_lag(spark, medium_data))
    assert {row[:2] for row in estimates} == {
        (station, len(values)) for station, values in lags.items()
    }
    for station, _, *quantiles in estimates:
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert np.mean(np.array(lags[station]) < value) <= probability + 0.005
            assert np.mean(np.array(lags[station]) <= value) >= probability - 0.005


def test_heavy_hitters_are_detected_when_cardinality_exceeds_sketch_capacity(spark):
    skewed_id_expr = "CASE WHEN id % 2 = 0 THEN id WHEN id % 9 > 0 THEN -floor(400000 / (id + 1)) END"
    play = spark.range(400_000, numPartitions=5).selectExpr(
        f"{skewed_id_expr} AS contentid"
    )
    exact = Counter(play.dropna().toArrow()["contentid"].to_pylist())
    heavy_hitters = {
        row[0]: row[1:] for row in collect_sorted_rows(heavy_hitter_songs(play))
    }
    total = exact.total()
    assert {song for song, n in exact.items() if n >= 0.005 * total} <= set(
        heavy_hitters
    )
    for song, (estimate, n_total) in heavy_hitters.items():
        assert n_total == total
        assert exact[song] >= 0.004 * total
        assert abs(estimate - exact[song]) <= 0.001 * total
