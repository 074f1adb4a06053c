"""Queries that run the full load job or its individual steps on the staged rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from airledger.analytics.airings import with_artist_names, with_song_metadata
from airledger.operators import dimensions, plays, records
from airledger.operators.joins import find_hot_keys, lookup, union_with_label
from airledger.plans import load, log_upkeep
from airledger.plans.end_to_end import enrich_plays, run_scrape_and_load
from airledger.queries.definitions import (
    DECODED_CTE,
    PLAY_KEY_COLUMNS,
    NEW_PLAY_ID_EXPR,
    RECORD_COLUMNS,
    TYPED_LOG_CTES,
    TYPED_LOG_NEAREST_YEAR_CTES,
    TYPED_STAGED_CTES,
)
from airledger.queries.inputs import read_validated_staging, copy_warehouse
from airledger.runtime import scratch_dir
from airledger.schemas import PLAY_KEY
from airledger.sources.dataset import read_table, table_path
from airledger.sources.warehouse import Warehouse


def _read_raw_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.fill_null_strings(read_table(spark, data_dir, "staged_plays"))


def _read_typed_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    return records.typed_records(read_validated_staging(spark, data_dir))


_NEW_ARTISTS_TEMPLATE = """
    SELECT (SELECT coalesce(max(id), 0) FROM artist) + row_number() OVER (ORDER BY name) AS id, name
    FROM (SELECT trackartist AS name FROM {source} EXCEPT SELECT name FROM artist)"""

_LOAD_STEP_CTES = f"""
new_artists AS ({_NEW_ARTISTS_TEMPLATE.format(source="records")}),
next_artist AS (SELECT id, name, false AS is_new FROM artist UNION ALL SELECT *, true FROM new_artists),
new_songs AS (
    SELECT DISTINCT contentid, tracktitle, id_text FROM records ANTI JOIN song USING (contentid)),
credits AS (
    SELECT contentid, first(id ORDER BY seq, id) AS credited
    FROM records JOIN next_artist ON name = trackartist GROUP BY 1),
next_song AS (
    SELECT contentid, title, coalesce(s.artistid, credited) AS artistid, is_new,
        s.artistid IS NULL AND credited IS NOT NULL AS linked
    FROM (SELECT contentid, title, artistid, false AS is_new FROM song
          UNION ALL SELECT contentid, tracktitle, NULL, true FROM new_songs) s
    LEFT JOIN credits USING (contentid)),
next_play AS (
    SELECT min(id) AS id, {PLAY_KEY_COLUMNS}, false AS is_new FROM play GROUP BY {PLAY_KEY_COLUMNS}
    UNION ALL SELECT {NEW_PLAY_ID_EXPR}, {PLAY_KEY_COLUMNS}, true FROM records ANTI JOIN play USING ({PLAY_KEY_COLUMNS}) GROUP BY {PLAY_KEY_COLUMNS})"""

LOAD_CTES = f"{TYPED_LOG_CTES}, {_LOAD_STEP_CTES}"

REFRESH_WAREHOUSE_SQL = f"""
WITH {LOAD_CTES}
SELECT table_name, is_new, id, artist_name, title, {PLAY_KEY_COLUMNS} FROM (
    SELECT 'artist' AS table_name, is_new, id, name AS artist_name FROM next_artist
    UNION ALL BY NAME
    SELECT 'song' AS table_name, s.is_new, contentid, title, name AS artist_name
    FROM next_song s LEFT JOIN next_artist ON id = artistid
    UNION ALL BY NAME
    SELECT 'play' AS table_name, * FROM next_play)
"""


def refresh_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job on a copy of the warehouse and return its artist, song and play rows."""
    warehouse = copy_warehouse(spark, data_dir, "artist", "song", "play")
    is_new_artist, is_new_play = (
        col("id") > (table.summary().last_id or 0)
        for table in (warehouse.artist, warehouse.play)
    )
    existing_songs = warehouse.song.read()
    existing_ids = existing_songs.select(
        "contentid", lit(False).alias("is_new")
    ).distinct()
    load.run_load(spark, table_path(spark, data_dir, "play_log"), warehouse.path)

    artists = warehouse.artist.read()
    songs = lookup(warehouse.song.read(), existing_ids, "contentid", "left").fillna(
        {"is_new": True}
    )
    return union_with_label(
        "table_name",
        artist=artists.withColumns(
            {"is_new": is_new_artist, "artist_name": col("name")}
        ),
        song=with_artist_names(
            songs, artists, find_hot_keys(existing_songs, ["artistid"])
        ),
        play=warehouse.play.read().withColumn("is_new", is_new_play),
    ).select("table_name", "is_new", "id", "artist_name", "title", *PLAY_KEY)


LOAD_NEAREST_YEAR_SQL = f"""
WITH {TYPED_LOG_NEAREST_YEAR_CTES}, {_LOAD_STEP_CTES},
texts_of_songs AS (
    SELECT contentid, min(title) AS title, min(name) AS artist_name
    FROM next_song LEFT JOIN next_artist ON id = artistid GROUP BY contentid)
SELECT {PLAY_KEY_COLUMNS}, id, if(is_new, NULL, id) AS stored_id, title, artist_name
FROM next_play LEFT JOIN texts_of_songs USING (contentid)
"""


def load_nearest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load into a copy of the warehouse, inferring play years from scan times, and return all plays."""
    warehouse = copy_warehouse(spark, data_dir, "artist", "song", "play")
    stored_id = when(col("id") <= (warehouse.play.summary().last_id or 0), col("id"))
    load.run_load(
        spark, table_path(spark, data_dir, "play_log"), warehouse.path, year=None
    )
    enriched = with_song_metadata(
        warehouse.play.read(), warehouse.song.read(), warehouse.artist.read()
    )
    return enriched.select(
        *PLAY_KEY, "id", stored_id.alias("stored_id"), "title", "artist_name"
    )


LOAD_AUDIT_SQL = f"""
WITH {LOAD_CTES},
n AS (SELECT (SELECT count(*) FROM decoded) AS found, (SELECT count(*) FROM records) AS loaded,
             (SELECT count(*) FROM decoded WHERE NOT corrupt) AS pushed),
steps (step, counts) AS (
    SELECT 'cleared', [(SELECT count(*) FROM staged_plays), pushed] FROM n
    UNION ALL SELECT 'found', [found, found] FROM n
    UNION ALL SELECT 'pushed', [pushed, pushed] FROM n
    UNION ALL SELECT 'rejected', [found - loaded, found - loaded] FROM n
    UNION ALL SELECT 'artists', [count(*), 0] FROM new_artists
    UNION ALL SELECT 'songs', [count(*), 0] FROM new_songs
    UNION ALL SELECT 'plays', [loaded, loaded] FROM n
    UNION ALL SELECT 'linked', [count(*), 0] FROM next_song WHERE linked
    UNION ALL SELECT 'duplicates',
        [(SELECT count(*) FROM play) + loaded - (SELECT count(*) FROM next_play), loaded] FROM n)
SELECT unnest([1, 2]) AS run, step, unnest(counts) AS n_rows FROM steps
"""


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the load job twice and return the audit table, which shows that the load is idempotent."""
    warehouse = copy_warehouse(
        spark, data_dir, "artist", "song", "play", "staged_plays"
    )
    for _ in range(2):
        load.run_load(spark, table_path(spark, data_dir, "play_log"), warehouse.path)
    return warehouse.audit.read()


def pages_to_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a log and a warehouse from the raw pages and return the plays with title and artist name."""
    output_dir = scratch_dir(spark, "end-to-end")
    input_paths = table_path(spark, data_dir, "station_list"), table_path(
        spark, data_dir, "landed_pages"
    )
    warehouse = Warehouse(spark, f"{output_dir}/warehouse")
    run_scrape_and_load(spark, *input_paths, f"{output_dir}/log", warehouse.path)
    return enrich_plays(warehouse).select(*PLAY_KEY, "title", "artist_name")


CLEAR_STAGING_SQL = (
    "SELECT count(*) AS n_removed, 0::BIGINT AS n_left FROM staged_plays"
)


def clear_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate a copy of the staging table and return the removed and remaining row counts."""
    staging = copy_warehouse(spark, data_dir, "staged_plays").staging
    n_removed = lit(staging.clear()).cast("bigint")
    return staging.read().agg(n_removed.alias("n_removed"), count("*").alias("n_left"))


LOAD_STAGING_SQL = (
    f"WITH {DECODED_CTE} SELECT seq, {RECORD_COLUMNS} FROM decoded WHERE NOT corrupt"
)


def load_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a copy of the staging table from the log and return its rows."""
    warehouse = copy_warehouse(spark, data_dir, "staged_plays")
    quarantine_path = warehouse.quarantine.folder.path
    log_upkeep.load_staging(
        spark,
        table_path(spark, data_dir, "play_log"),
        warehouse.staging,
        quarantine_path,
    )
    return warehouse.staging.read()


TYPE_STAGED_ROWS_SQL = (
    f"WITH {TYPED_STAGED_CTES} SELECT seq, {PLAY_KEY_COLUMNS}, valid FROM typed"
)


def type_staged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed play key and ``valid`` flag for each staged row."""
    return _read_typed_staging(spark, data_dir).select("seq", *PLAY_KEY, "valid")


REPAIR_PLAY_TIMES_SQL = f"""
WITH {TYPED_STAGED_CTES},
nearest AS (
    SELECT seq, scantime, playtime AS loaded_playtime,
        playtime + to_years((year(scantime) + shift - 2017)::INTEGER) AS moved
    FROM records, range(-1, 2) shifts(shift)
    QUALIFY row_number() OVER (PARTITION BY seq ORDER BY abs(epoch(moved) - epoch(scantime)), shift) = 1)
SELECT seq, scantime, loaded_playtime,
    if(moved > scantime + INTERVAL 12 HOUR, moved - INTERVAL 1 DAY, moved) AS playtime,
    year(moved) <> 2017 AS year_changed, moved > scantime + INTERVAL 12 HOUR AS day_changed
FROM nearest
"""


def repair_play_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correct the staged play times for the fixed-year assumption and for pages that span midnight."""
    return records.repair_play_times(
        records.valid_records(read_validated_staging(spark, data_dir))
    )


DISTINCT_ARTISTS_SQL = (
    "SELECT DISTINCT coalesce(trackartist, '') AS trackartist FROM staged_plays"
)


def distinct_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct artist names in the staged rows."""
    return dimensions.distinct_artists(_read_raw_staging(spark, data_dir))


DISTINCT_SONGS_SQL = f"WITH {TYPED_STAGED_CTES} SELECT DISTINCT contentid, id_text, tracktitle FROM typed"


def distinct_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct staged pairs of title and raw content id, with the parsed id where valid."""
    return dimensions.distinct_songs(_read_typed_staging(spark, data_dir))


UNKNOWN_ARTISTS_SQL = f"""
WITH {TYPED_STAGED_CTES} SELECT seq, trackartist FROM typed ANTI JOIN artist ON name = trackartist
"""


def unknown_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows whose artist is not in the artist table."""
    staged = _read_raw_staging(spark, data_dir)
    unmatched = dimensions.unknown_artists(
        staged, read_table(spark, data_dir, "artist")
    )
    return unmatched.select("seq", "trackartist")


UNKNOWN_SONGS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT seq, contentid, tracktitle FROM typed ANTI JOIN song USING (contentid)
WHERE contentid IS NOT NULL
"""


def unknown_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged rows whose content id is not in the song table."""
    staged = _read_typed_staging(spark, data_dir)
    song = read_table(spark, data_dir, "song")
    return dimensions.unknown_songs(staged, song).select(
        "seq", "contentid", "tracktitle"
    )


SONG_ARTIST_PAIRS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT seq, contentid, min(id) AS artistid FROM typed JOIN artist ON name = trackartist GROUP BY ALL
"""


def song_artist_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the content id and matched artist id per staged row, used to link songs to artists."""
    staged = _read_typed_staging(spark, data_dir)
    artist = read_table(spark, data_dir, "artist")
    return dimensions.song_artist_pairs(staged, artist).select(
        "seq", "contentid", "artistid"
    )


INSERT_ARTISTS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT id, id AS stored_id, name FROM artist
UNION ALL SELECT id, NULL, name FROM ({_NEW_ARTISTS_TEMPLATE.format(source="staged")})
"""


def insert_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new staged artists into a copy of the artist table and return its rows."""
    artist = copy_warehouse(spark, data_dir, "artist").artist
    stored_id = when(col("id") <= (artist.summary().last_id or 0), col("id"))
    load.insert_artists(_read_raw_staging(spark, data_dir), artist)
    return artist.read().select("id", stored_id.alias("stored_id"), "name")


INSERT_SONGS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT contentid, title, artistid, false AS is_new FROM song
UNION ALL
SELECT contentid, tracktitle, NULL, true FROM typed ANTI JOIN song USING (contentid)
WHERE contentid IS NOT NULL GROUP BY contentid, tracktitle, id_text
"""


def insert_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert staged songs with new content ids into a copy of the song table and return its rows."""
    warehouse = copy_warehouse(spark, data_dir, "song")
    existing_ids = (
        warehouse.song.read().select("contentid", lit(False).alias("is_new")).distinct()
    )
    load.insert_songs(read_validated_staging(spark, data_dir), warehouse)
    return lookup(warehouse.song.read(), existing_ids, "contentid", "left").fillna(
        {"is_new": True}
    )


BACKFILL_ARTIST_IDS_SQL = f"""
WITH {TYPED_STAGED_CTES},
credits AS (
    SELECT contentid, first(id ORDER BY seq, id) AS credited
    FROM typed JOIN artist ON name = trackartist GROUP BY 1)
SELECT contentid, title, coalesce(song.artistid, credited) AS artistid,
    song.artistid IS NULL AND credited IS NOT NULL AS linked
FROM song LEFT JOIN credits USING (contentid)
"""


def backfill_artist_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill null artist ids in a copy of the song table using the staged artist names."""
    song = copy_warehouse(spark, data_dir, "song").song
    artist = read_table(spark, data_dir, "artist")
    songs, _ = load.link_songs(_read_typed_staging(spark, data_dir), song, artist)
    return songs


APPEND_PLAYS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT id, {PLAY_KEY_COLUMNS} FROM play UNION ALL SELECT {NEW_PLAY_ID_EXPR}, {PLAY_KEY_COLUMNS} FROM records GROUP BY seq, {PLAY_KEY_COLUMNS}
"""


def append_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play table with all valid staged rows appended under new ids, before deduplication."""
    play = read_table(spark, data_dir, "play")
    batch = load.prepare_batch(read_validated_staging(spark, data_dir))
    return plays.append_plays(play, batch.valid, play.agg(F.max("id")).first()[0] or 0)


MERGE_PLAYS_SQL = f"""
WITH {TYPED_STAGED_CTES}
SELECT {PLAY_KEY_COLUMNS}, {NEW_PLAY_ID_EXPR} AS id, min(seq) AS first_seq, count(*) AS n_staged
FROM records ANTI JOIN play USING ({PLAY_KEY_COLUMNS}) GROUP BY {PLAY_KEY_COLUMNS}
"""


def merge_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the staged rows into a copy of the play table and return the inserted plays."""
    warehouse = copy_warehouse(spark, data_dir, "play")
    new_plays = load.merge_plays(
        load.prepare_batch(read_validated_staging(spark, data_dir)), warehouse
    )
    return new_plays.select(*PLAY_KEY, "id", col("seq").alias("first_seq"), "n_staged")


FIRST_PLAY_IDS_SQL = f"SELECT {PLAY_KEY_COLUMNS}, min(id) AS id, count(*) AS n_copies FROM play GROUP BY ALL"


def first_play_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest id and the row count for each play key."""
    return plays.first_play_ids(read_table(spark, data_dir, "play"))


DEDUP_PLAYS_SQL = f"SELECT min(id) AS id, {PLAY_KEY_COLUMNS} FROM play GROUP BY ALL"


def dedup_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate a copy of the play table and return its rows."""
    play = copy_warehouse(spark, data_dir, "play").play
    load.remove_duplicate_plays(play)
    return play.read().select("id", *PLAY_KEY)


DUPLICATE_PLAYS_SQL = f"""
SELECT id, min(id) OVER (PARTITION BY {PLAY_KEY_COLUMNS}) AS kept_id, {PLAY_KEY_COLUMNS} FROM play QUALIFY id > kept_id
"""


def duplicate_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the plays that deduplication would delete, each with the id of the retained row."""
    return plays.duplicate_plays(read_table(spark, data_dir, "play"))
