"""Streaming queries that replay a dataset in batches, stopping and resuming the streams between batches."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from airledger import schemas
from airledger.analytics.airings import with_song_metadata
from airledger.operators.records import import_plays_json
from airledger.plans.end_to_end import enrich_plays
from airledger.queries.definitions import CATALOG_CTE, PLAY_KEY_COLUMNS, TYPED_LOG_CTES
from airledger.queries.inputs import copy_warehouse
from airledger.queries.loading import LOAD_CTES
from airledger.runtime import scratch_dir
from airledger.schemas import PLAY_KEY, RECORD_FIELDS
from airledger.sources.dataset import open_table, read_table, table_path
from airledger.sources.play_log import log_table
from airledger.sources.table import Table
from airledger.sources.warehouse import Warehouse
from airledger.streaming import jobs, views
from airledger.streaming.replay import replay


def _replay_pages(
    spark: SparkSession,
    data_dir: str,
    work_dir: str,
    *downstream_jobs: Callable[[], StreamingQuery],
) -> None:
    """Write pages to the landing table in batches and stream them into the log at ``<work_dir>/log``."""
    landing = Table(spark, f"{work_dir}/landing", schemas.LANDED_PAGES)
    paths = landing.folder.path, f"{work_dir}/log", f"{work_dir}/scrape_progress"
    start_scrape = partial(
        jobs.stream_ingest, spark, table_path(spark, data_dir, "station_list"), *paths
    )
    replay(
        read_table(spark, data_dir, "landed_pages"),
        "page_id",
        landing,
        start_scrape,
        *downstream_jobs,
    )


def _replay_log(
    spark: SparkSession, data_dir: str, start_stream: Callable[[str], StreamingQuery]
) -> None:
    """Replay the play log in batches into a new log that a stream consumes."""
    log = log_table(spark, f"{scratch_dir(spark, 'replay')}/log")
    replay(
        read_table(spark, data_dir, "play_log"),
        "seq",
        log,
        partial(start_stream, log.folder.path),
    )


def _replay_and_read_view(
    spark: SparkSession,
    data_dir: str,
    view_cls: type[views.LiveView],
    *table_names: str,
) -> DataFrame:
    view = view_cls(
        spark,
        scratch_dir(spark, "view"),
        *[open_table(spark, data_dir, name) for name in table_names],
    )
    _replay_log(spark, data_dir, view.follow)
    return view.read()


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the landed pages through the scrape stream and return the log records it writes."""
    work_dir = scratch_dir(spark, "scrape-stream")
    _replay_pages(spark, data_dir, work_dir)
    log_records = import_plays_json(log_table(spark, f"{work_dir}/log").read())
    return log_records.select("page_id", "pos", "seq", *RECORD_FIELDS)


# New ids depend on batch boundaries, so this query returns every column except ``id``.
STREAMED_PLAYS_SQL = f"""
WITH {LOAD_CTES},
names AS (
    SELECT contentid, min(name) AS artist_name
    FROM next_song LEFT JOIN next_artist ON id = artistid GROUP BY contentid)
SELECT {PLAY_KEY_COLUMNS}, if(is_new, NULL, id) AS stored_id, names.contentid IS NOT NULL AS has_song, artist_name
FROM next_play LEFT JOIN names USING (contentid)
"""


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the log into a copy of the warehouse and return the resulting plays."""
    warehouse = copy_warehouse(spark, data_dir, "artist", "song", "play")
    stored_id = when(col("id") <= (warehouse.play.summary().last_id or 0), col("id"))
    checkpoint_path = f"{warehouse.path}/load_progress"
    _replay_log(
        spark,
        data_dir,
        lambda log_path: jobs.stream_refresh(
            spark, log_path, warehouse.path, checkpoint_path
        ),
    )
    enriched_plays = with_song_metadata(
        warehouse.play.read(), warehouse.song.read(), warehouse.artist.read()
    )
    return enriched_plays.select(
        *PLAY_KEY, "id", stored_id.alias("stored_id"), "has_song", "artist_name"
    )


def stream_pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chain the scrape and load streams through one log into a new warehouse and return its plays."""
    work_dir = scratch_dir(spark, "both-streams")
    warehouse = Warehouse(spark, f"{work_dir}/warehouse")
    paths = f"{work_dir}/log", warehouse.path, f"{work_dir}/load_progress"
    _replay_pages(
        spark, data_dir, work_dir, partial(jobs.stream_refresh, spark, *paths)
    )
    return enrich_plays(warehouse).select(*PLAY_KEY, "id", "artist_name")


STREAM_NEW_AIRINGS_SQL = (
    f"WITH {TYPED_LOG_CTES} SELECT DISTINCT station, contentid, playtime FROM records"
)


def stream_new_airings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each airing once, deduplicating across overlapping scans."""
    return _replay_and_read_view(spark, data_dir, views.NewAirings)


STREAM_HOURLY_AIRPLAY_SQL = f"""
WITH {TYPED_LOG_CTES}
SELECT station, date_trunc('hour', playtime) AS hour_start, count(*) AS n_records,
    count(DISTINCT (contentid, playtime)) AS n_airings, count(DISTINCT contentid) AS n_songs
FROM records GROUP BY ALL
"""


def stream_hourly_airplay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally aggregate hourly airplay counts per station, including late-arriving records."""
    return _replay_and_read_view(spark, data_dir, views.HourlyAirplay)


STREAM_NOW_PLAYING_SQL = f"""
WITH {TYPED_LOG_CTES}
SELECT station, seq, scantime, playtime, contentid, tracktitle, trackartist FROM records
QUALIFY row_number() OVER (PARTITION BY station ORDER BY scantime DESC, seq) = 1
"""


def stream_now_playing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest track for each station."""
    return _replay_and_read_view(spark, data_dir, views.NowPlaying)


STREAM_SCAN_SESSIONS_SQL = f"""
WITH {TYPED_LOG_CTES},
scans AS (
    SELECT station, scantime, count(*) AS n,
        scantime > lag(scantime) OVER (PARTITION BY station ORDER BY scantime)
            + INTERVAL 60 MINUTE AS after_break
    FROM records GROUP BY station, scantime),
numbered AS (
    SELECT *, count(*) FILTER (after_break) OVER (PARTITION BY station ORDER BY scantime) AS session
    FROM scans)
SELECT station, min(scantime) AS session_start, max(scantime) AS session_end,
    count(*) AS n_scans, sum(n)::BIGINT AS n_records
FROM numbered GROUP BY station, session
"""


def stream_scan_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each station's scans. Gaps between sessions indicate outages."""
    return _replay_and_read_view(spark, data_dir, views.ScanSessions)


STREAM_ARTIST_CHART_SQL = f"""
WITH {TYPED_LOG_CTES}, {CATALOG_CTE},
totals AS (
    SELECT playtime::DATE AS play_date, artistid, name AS artist_name,
        count(DISTINCT (station, contentid, playtime)) AS n_airings,
        count(DISTINCT station) AS n_stations
    FROM records JOIN songs USING (contentid) JOIN artist ON id = artistid GROUP BY ALL)
SELECT play_date,
    row_number() OVER (PARTITION BY play_date ORDER BY n_airings DESC, artistid)::INTEGER AS chart_rank,
    artistid, artist_name, n_airings, n_stations
FROM totals QUALIFY chart_rank <= 20
"""


def stream_artist_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists per day, updated as records arrive."""
    return _replay_and_read_view(spark, data_dir, views.ArtistChart, "song", "artist")


STREAM_PLAYLIST_ADDS_SQL = f"""
WITH {TYPED_LOG_CTES}
SELECT station, contentid, seq, playtime, tracktitle, trackartist,
    contentid NOT IN (SELECT contentid FROM song) AS new_song
FROM records ANTI JOIN play USING (station, contentid)
QUALIFY seq = min(seq) OVER (PARTITION BY station, contentid)
"""


def stream_playlist_adds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert the first time a station airs a song that is not in its stored play history."""
    return _replay_and_read_view(spark, data_dir, views.PlaylistAdds, "play", "song")
