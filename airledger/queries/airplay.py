"""Airplay reports: history, charts and programming."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import airings, charts, programming, sketches
from airledger.plans.publish import publish_daily_reach, publish_play_history
from airledger.queries.definitions import AIRINGS_CTE, CATALOG_CTE
from airledger.runtime import scratch_dir
from airledger.sources.dataset import read_table, read_tables

COLLAPSE_AIRINGS_SQL = """
SELECT station, contentid, playtime, min(id) AS first_id, count(DISTINCT scantime) AS n_scans,
    min(scantime) AS first_seen, max(scantime) AS last_seen
FROM play WHERE contentid IS NOT NULL AND playtime IS NOT NULL GROUP BY ALL
"""


def collapse_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate plays from overlapping scans into one row per airing."""
    return airings.aggregate_airing_scans(read_table(spark, data_dir, "play"))


PLAY_HISTORY_SQL = f"""
WITH {AIRINGS_CTE}, {CATALOG_CTE}
SELECT airings.*, playtime::DATE AS play_date, title, artistid, name AS artist_name
FROM airings LEFT JOIN songs USING (contentid) LEFT JOIN artist ON id = artistid
"""


def play_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each station's airings with song and artist metadata, and return the published rows."""
    tables = read_tables(spark, data_dir, "play", "song", "artist")
    return publish_play_history(
        *tables, f"{scratch_dir(spark, 'history')}/airings"
    ).read()


ON_AIR_HOURLY_SQL = f"""
WITH {AIRINGS_CTE},
hours AS (
    SELECT station, day + to_hours(hour) AS at_time
    FROM (SELECT DISTINCT station, playtime::DATE AS day FROM airings), range(24) clock(hour))
SELECT hours.station, at_time, contentid, playtime
FROM hours LEFT JOIN airings
    ON airings.station = hours.station AND playtime BETWEEN at_time - INTERVAL 15 MINUTE AND at_time
QUALIFY row_number() OVER (PARTITION BY hours.station, at_time ORDER BY playtime DESC, contentid) = 1
"""


def on_air_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song on air at each station at the top of every hour, or null if none was observed."""
    return airings.on_air_hourly(read_table(spark, data_dir, "play"))


WEEKLY_SONG_CHART_SQL = f"""
WITH {AIRINGS_CTE}, {CATALOG_CTE},
weekly AS (
    SELECT date_trunc('week', playtime)::DATE AS week_start, contentid, count(*) AS n_airings,
        count(DISTINCT station) AS n_stations
    FROM airings GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY week_start ORDER BY n_airings DESC, n_stations DESC, contentid)::INTEGER AS place
    FROM weekly)
SELECT r.week_start, r.contentid, r.place AS chart_rank, title, r.n_airings, r.n_stations,
    earlier.place AS previous_rank,
    count(*) OVER (PARTITION BY r.contentid ORDER BY r.week_start)::INTEGER AS weeks_on_chart
FROM ranked r LEFT JOIN songs USING (contentid)
LEFT JOIN ranked earlier ON earlier.contentid = r.contentid AND earlier.week_start = r.week_start - 7
WHERE r.place <= 100
"""


def weekly_song_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly top 100 songs with their previous rank and weeks on the chart."""
    return charts.weekly_song_chart(*read_tables(spark, data_dir, "play", "song"))


STATION_TOP_ARTISTS_SQL = f"""
WITH {AIRINGS_CTE}, {CATALOG_CTE},
credited AS (
    SELECT station, artistid, name, count(*) AS n_airings, count(DISTINCT contentid) AS n_songs
    FROM airings JOIN songs USING (contentid) JOIN artist ON id = artistid GROUP BY ALL)
SELECT station,
    row_number() OVER (PARTITION BY station ORDER BY n_airings DESC, artistid)::INTEGER AS artist_rank,
    artistid, name AS artist_name, n_airings, n_songs, n_airings / n_all AS share
FROM credited JOIN (SELECT station, count(*) AS n_all FROM airings GROUP BY 1) USING (station)
QUALIFY artist_rank <= 10
"""


def station_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's top 10 artists by airing count, with their share of its airplay."""
    return charts.station_top_artists(
        *read_tables(spark, data_dir, "play", "song", "artist")
    )


AIRPLAY_ROLLUP_SQL = """
SELECT ['station_day', 'station', 'day', 'all'][grouping(station, play_date) + 1] AS level,
    station, play_date, count(*) AS n_rows,
    count(DISTINCT (station, contentid, playtime)) AS n_airings,
    count(DISTINCT contentid) AS n_songs, count(DISTINCT (station, scantime)) AS n_scans
FROM (SELECT *, playtime::DATE AS play_date FROM play)
WHERE contentid IS NOT NULL AND playtime IS NOT NULL
GROUP BY CUBE (station, play_date) HAVING n_rows > 0
"""


def airplay_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate airplay by station and day, with subtotals for each and a grand total."""
    return charts.airplay_rollup(read_table(spark, data_dir, "play"))


SONG_SPREAD_SQL = f"""
WITH {AIRINGS_CTE},
adoptions AS (
    SELECT contentid, station, min(playtime) AS adopted,
        min(min(playtime)) OVER (PARTITION BY contentid) AS earliest
    FROM airings GROUP BY contentid, station)
SELECT contentid, first(station ORDER BY adopted, station) AS first_station,
    min(adopted) AS first_playtime, count(*) AS n_stations,
    count(*) FILTER (adopted < earliest + INTERVAL 168 HOUR) AS n_stations_7d,
    list(adopted ORDER BY adopted)[(count(*) + 1) // 2] AS half_playtime
FROM adoptions GROUP BY contentid
"""


def song_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first station to air each song and how quickly other stations adopted it."""
    return charts.song_spread(read_table(spark, data_dir, "play"))


SONG_ROTATION_SQL = f"""
WITH {AIRINGS_CTE},
steps AS (
    SELECT station, contentid, epoch(playtime - lag(playtime) OVER in_order) / 60 AS gap,
        count(*) OVER (in_order RANGE BETWEEN CURRENT ROW
                       AND INTERVAL 24 HOUR - INTERVAL 1 MICROSECOND FOLLOWING) AS n_24h
    FROM airings WINDOW in_order AS (PARTITION BY station, contentid ORDER BY playtime))
SELECT station, contentid, count(*) AS n_airings, min(gap) AS min_gap_minutes,
    median(gap) AS median_gap_minutes, max(n_24h) AS peak_24h
FROM steps GROUP BY ALL HAVING n_airings > 1
"""


def song_rotation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return repeat intervals and the peak 24-hour airing count for each song a station repeats."""
    return programming.song_rotation(read_table(spark, data_dir, "play"))


PLAYLIST_TURNOVER_SQL = f"""
WITH {AIRINGS_CTE},
counts AS (
    SELECT station, date_trunc('week', playtime)::DATE AS week_start, contentid, count(*) AS n
    FROM airings GROUP BY ALL),
weeks AS (
    SELECT station, week_start, list(contentid) AS songs,
        list_sum(list(n ORDER BY n DESC)[:10]) / sum(n) AS top10_share
    FROM counts GROUP BY station, week_start),
compared AS (
    SELECT *, lag(week_start) OVER w AS previous_week, coalesce(lag(songs) OVER w, []) AS earlier,
        coalesce(flatten(list(songs) OVER (w ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW)), []) AS ever
    FROM weeks WINDOW w AS (PARTITION BY station ORDER BY week_start))
SELECT station, week_start, previous_week, len(songs) AS n_songs,
    len(songs) - len(list_intersect(songs, earlier)) AS n_added,
    len(list_intersect(songs, earlier)) AS n_kept,
    len(earlier) - len(list_intersect(songs, earlier)) AS n_dropped,
    len(songs) - len(list_intersect(songs, ever)) AS n_debuts, top10_share
FROM compared
"""


def playlist_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the songs added, retained and dropped per station and week."""
    return programming.playlist_turnover(read_table(spark, data_dir, "play"))


FORMAT_FLIPS_SQL = f"""
WITH {AIRINGS_CTE},
sides AS (
    SELECT station, change_date, count(*) FILTER (playtime < change_date) AS b,
        count(*) FILTER (playtime >= change_date) AS a
    FROM airings JOIN (SELECT DISTINCT station, playtime::DATE AS change_date FROM airings)
        USING (station)
    GROUP BY station, change_date, contentid)
SELECT station, change_date, sum(a * b) / sqrt(sum(a * a) * sum(b * b)) AS similarity,
    sum(b)::BIGINT AS n_before, sum(a)::BIGINT AS n_after
FROM sides GROUP BY station, change_date HAVING n_before >= 100 AND n_after >= 100
QUALIFY row_number() OVER (PARTITION BY station ORDER BY round(similarity, 12), change_date) = 1
"""


def format_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date of each station's largest playlist change, such as a switch to holiday songs."""
    return programming.format_flips(read_table(spark, data_dir, "play"))


def approx_airplay_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write daily sketches and estimate distinct airings, songs and stations from the sketches alone."""
    path = f"{scratch_dir(spark, 'reach')}/days"
    return sketches.airplay_reach(
        publish_daily_reach(read_table(spark, data_dir, "play"), path).read()
    )


def approx_heavy_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the heavy-hitter content ids in the play table, with error-bounded approximate counts."""
    return sketches.heavy_hitter_songs(read_table(spark, data_dir, "play"))
