"""Queries for song-to-song and station-to-station relationships."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import flow, networks
from airledger.queries.definitions import AIRINGS_CTE
from airledger.sources.dataset import read_table

SONG_TRANSITIONS_SQL = f"""
WITH {AIRINGS_CTE},
slots AS (SELECT station, playtime, min(contentid) AS to_id FROM airings GROUP BY ALL),
steps AS (
    SELECT *, lag(to_id) OVER w AS from_id, lag(playtime) OVER w AS began
    FROM slots WINDOW w AS (PARTITION BY station ORDER BY playtime))
SELECT from_id, to_id, count(*) AS n_transitions, count(DISTINCT station) AS n_stations,
    count(*) / sum(count(*)) OVER (PARTITION BY from_id) AS probability
FROM steps WHERE from_id <> to_id AND playtime <= began + INTERVAL 15 MINUTE GROUP BY from_id, to_id
"""


def song_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition counts and probabilities between consecutively aired songs."""
    return flow.song_transitions(read_table(spark, data_dir, "play"))


def song_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each song's centrality in the song transition graph."""
    return flow.song_flow_rank(read_table(spark, data_dir, "play"))


FREQUENT_SONG_SETS_SQL = f"""
WITH {AIRINGS_CTE},
members AS (
    SELECT DISTINCT dense_rank() OVER (ORDER BY station, date_trunc('hour', playtime)) AS basket,
        contentid
    FROM airings),
shares AS (
    SELECT *, max(basket) OVER () AS n_all, count(*) OVER (PARTITION BY contentid) / n_all AS share
    FROM members),
pairs AS (
    SELECT basket, a.n_all, [a.contentid, b.contentid] AS contentids, a.share * b.share AS expected
    FROM shares a JOIN shares b USING (basket) WHERE a.contentid < b.contentid),
triples AS (
    SELECT basket, c.n_all, list_append(contentids, contentid), expected * share
    FROM pairs JOIN shares c USING (basket) WHERE contentids[2] < contentid)
SELECT contentids, count(*) AS n_baskets, count(*) / max(n_all) / max(expected) AS lift
FROM (FROM pairs UNION ALL FROM triples)
GROUP BY contentids HAVING n_baskets >= 10 AND n_baskets * 500 >= max(n_all)
"""


def frequent_song_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of two or three songs aired by a station in the same hour."""
    return flow.frequent_song_sets(read_table(spark, data_dir, "play"))


_SIMULCAST_CTES = f"""{AIRINGS_CTE},
sized AS (SELECT *, count(*) OVER (PARTITION BY station) AS n FROM airings),
simulcasts AS (
    SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_shared, a.n AS n_a, b.n AS n_b
    FROM sized a JOIN sized b USING (contentid, playtime) WHERE a.station < b.station
    GROUP BY ALL HAVING n_shared >= 20 AND n_shared * 10 >= least(n_a, n_b))"""

SIMULCAST_PAIRS_SQL = f"""
WITH {_SIMULCAST_CTES} SELECT *, n_shared / least(n_a, n_b) AS overlap FROM simulcasts
"""


def simulcast_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station pairs that air the same songs at the same times and so are double-counted in charts."""
    return networks.simulcast_pairs(read_table(spark, data_dir, "play"))


SIMULCAST_NETWORKS_SQL = f"""
WITH RECURSIVE {_SIMULCAST_CTES},
links (a, b) AS (
    SELECT station_a, station_b FROM simulcasts UNION ALL SELECT station_b, station_a FROM simulcasts),
walks (station, reached, hops) AS (
    SELECT DISTINCT station, station, 0 FROM airings
    UNION
    SELECT station, b, hops + 1 FROM walks JOIN links ON a = reached
    WHERE hops < (SELECT count(DISTINCT a) FROM links))
SELECT station, min(reached) AS network, count(DISTINCT reached) AS network_size,
    first(hops ORDER BY reached, hops) AS hops
FROM walks GROUP BY station
"""


def simulcast_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group stations into networks, the connected components of the simulcast graph."""
    return networks.simulcast_networks(read_table(spark, data_dir, "play"))


SIMILAR_STATIONS_SQL = """
WITH repertoires AS (
    SELECT *, count(*) OVER (PARTITION BY station) AS n
    FROM (SELECT DISTINCT station, contentid FROM play WHERE contentid IS NOT NULL))
SELECT a.station AS station_a, b.station AS station_b, count(*) AS n_shared,
    count(*) / (a.n + b.n - count(*)) AS jaccard
FROM repertoires a JOIN repertoires b USING (contentid) WHERE a.station < b.station
GROUP BY a.station, b.station, a.n, b.n HAVING 5 * n_shared >= 2 * (a.n + b.n - n_shared)
"""


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all station pairs whose song sets have high Jaccard similarity."""
    return networks.similar_stations(read_table(spark, data_dir, "play"))
