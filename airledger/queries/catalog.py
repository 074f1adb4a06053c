"""Data quality reports for the song and artist tables."""

from pyspark.sql import DataFrame, SparkSession

from airledger.analytics import catalog
from airledger.operators.records import valid_records
from airledger.queries.definitions import AIRINGS_CTE, CATALOG_CTE, TYPED_STAGED_CTES
from airledger.queries.inputs import read_validated_staging
from airledger.sources.dataset import read_table, read_tables

_NORMALIZE_TEXT_TEMPLATE = r"""trim(regexp_replace(
    translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[ \t\n\v\f\r]+', ' ', 'g'), ' ')"""
_BASE_TITLE = _NORMALIZE_TEXT_TEMPLATE.format("split_part(title, '(', 1)")

UNLINKED_SONGS_SQL = """
SELECT contentid, min(title) AS title, count(*) AS n_unlinked,
    (SELECT count(*) FROM play WHERE play.contentid = song.contentid) AS n_plays,
    (SELECT max(scantime) FROM play WHERE play.contentid = song.contentid) AS last_scan
FROM song WHERE artistid IS NULL GROUP BY contentid
"""


def unlinked_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return songs with a null artist id and the number of plays affected."""
    return catalog.unlinked_song_report(*read_tables(spark, data_dir, "song", "play"))


_MAJORITY_VOTE_TEMPLATE = """
    SELECT contentid, first(text ORDER BY n DESC, text) AS text, max(n) AS votes, count(*) AS options
    FROM (SELECT contentid, {0} AS text, count(*) AS n FROM records WHERE {0} <> '' GROUP BY ALL)
    GROUP BY contentid"""
RESOLVE_SONG_CONFLICTS_SQL = f"""
WITH {TYPED_STAGED_CTES}, t AS ({_MAJORITY_VOTE_TEMPLATE.format("tracktitle")}), a AS ({_MAJORITY_VOTE_TEMPLATE.format("trackartist")})
SELECT contentid, n_rows,
    t.text AS title, coalesce(t.votes, 0) AS title_votes, coalesce(t.options, 0) AS n_titles,
    a.text AS artist_name, coalesce(a.votes, 0) AS artist_votes, coalesce(a.options, 0) AS n_artists
FROM (SELECT contentid, count(*) AS n_rows FROM records GROUP BY 1)
LEFT JOIN t USING (contentid) LEFT JOIN a USING (contentid)
"""


def resolve_song_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one title and artist per content id by majority vote over the valid staged rows."""
    return catalog.resolve_song_conflicts(
        valid_records(read_validated_staging(spark, data_dir))
    )


SONG_TITLE_HISTORY_SQL = f"""
WITH {TYPED_STAGED_CTES},
days AS (
    SELECT contentid, scantime::DATE AS day, tracktitle AS title FROM records WHERE title <> ''
    GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY contentid, day ORDER BY count(*) DESC, title) = 1),
starts AS (
    FROM days QUALIFY title IS DISTINCT FROM lag(title) OVER (PARTITION BY contentid ORDER BY day)),
versions AS (
    SELECT contentid, row_number() OVER w::INTEGER AS version, title, day AS valid_from,
        lead(day) OVER w AS valid_to
    FROM starts WINDOW w AS (PARTITION BY contentid ORDER BY day))
SELECT versions.*, count(*) AS n_days FROM versions JOIN days USING (contentid)
WHERE day >= valid_from AND (valid_to IS NULL OR day < valid_to) GROUP BY ALL
"""


def song_title_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 title history per content id, capturing changes the load job ignores."""
    return catalog.song_title_history(
        valid_records(read_validated_staging(spark, data_dir))
    )


TITLE_VERSIONS_SQL = f"""
WITH {AIRINGS_CTE}, {CATALOG_CTE},
recordings AS (
    SELECT {_BASE_TITLE} AS base_title, artistid, count(DISTINCT contentid) AS ids, count(station) AS n
    FROM songs LEFT JOIN airings USING (contentid) WHERE artistid IS NOT NULL GROUP BY ALL)
SELECT base_title, sum(ids)::BIGINT AS n_versions, count(*) AS n_artists, sum(n)::BIGINT AS n_airings,
    first(artistid ORDER BY n DESC, artistid) AS top_artistid, max(n) AS top_airings
FROM recordings WHERE base_title <> '' GROUP BY base_title HAVING n_artists > 1
"""


def title_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return titles recorded by multiple artists, with the most aired artist for each."""
    return catalog.title_versions(*read_tables(spark, data_dir, "song", "play"))


SONG_IDENTITY_GROUPS_SQL = f"""
WITH RECURSIVE releases AS (SELECT contentid, artistid, {_BASE_TITLE} AS base FROM song),
stars AS (
    SELECT contentid, min(contentid) OVER (PARTITION BY base, artistid) AS hub
    FROM releases WHERE base <> '' AND artistid IS NOT NULL),
links (a, b) AS (SELECT contentid, hub FROM stars UNION SELECT hub, contentid FROM stars),
walks (origin, contentid) AS (
    SELECT contentid, contentid FROM song
    UNION SELECT origin, b FROM walks JOIN links ON a = contentid WHERE b > origin)
SELECT contentid, min(origin) AS group_id, count(*) OVER (PARTITION BY min(origin)) AS group_size
FROM walks GROUP BY contentid
"""


def song_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group content ids that refer to the same song across releases and title changes."""
    return catalog.song_identity_groups(read_table(spark, data_dir, "song"))


def artist_alias_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group duplicate artists that exact matching missed due to case, accents, whitespace or typos."""
    return catalog.artist_alias_groups(read_table(spark, data_dir, "artist"))
