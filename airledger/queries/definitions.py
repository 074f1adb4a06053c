"""Common table expressions shared by the reference SQL queries."""

from airledger.schemas import JSON_KEYS, RECORD_FIELDS

RECORD_COLUMNS = ", ".join(RECORD_FIELDS)
PLAY_KEY_COLUMNS = "scantime, station, contentid, playtime"
STATION_URL_EXPR = "'https://' || station || '.radio.example/recent/'"

_VALID_JSON_TYPES = " AND ".join(
    f"coalesce(json_type(doc, '$.{key}'), 'NULL') IN ('VARCHAR', 'NULL')"
    for key in JSON_KEYS.values()
)
_DECODED_COLUMNS = ", ".join(
    f"CASE WHEN NOT corrupt THEN coalesce(doc ->> '{key}', '') END AS {name}"
    for name, key in JSON_KEYS.items()
)

DECODED_CTE = f"""
decoded AS (
    SELECT seq, payload, corrupt, {_DECODED_COLUMNS}
    FROM (SELECT *, NOT coalesce(json_type(doc) = 'OBJECT' AND {_VALID_JSON_TYPES}, false) AS corrupt
          FROM (SELECT *, try_cast(payload AS JSON) AS doc FROM play_log)))"""

STAGED_CTE = f"""
staged AS (
    SELECT seq, {", ".join(f"coalesce({name}, '') AS {name}" for name in RECORD_FIELDS)}
    FROM staged_plays)"""

_TYPE_CAST_CTES = r"""
split AS (
    SELECT *,
        regexp_extract(scantime, '(?is)^[a-z]+, (\d\d-[a-z]{3}-)(\d\d)( \d\d:\d\d:\d\d)( .*)?$',
                       ['day', 'year', 'clock']) AS s,
        regexp_extract(playdate, '(?i)^[a-z]+, ([a-z]{3})[ -](\d\d?)$', ['month', 'day']) AS d
    FROM texts),
undated AS (
    SELECT *,
        try_strptime(s.day || if(s.year < '70', '20', '19') || s.year || s.clock,
                     '%d-%b-%Y %H:%M:%S') AS scanned_at,
        CASE WHEN playtime = '' THEN TIME '00:00:00'
             WHEN regexp_full_match(playtime, '(?i)(0?[1-9]|1[0-2]):\d\d ?[ap]m')
             THEN try_strptime(replace(playtime, ' ', ''), '%I:%M%p')::TIME END AS played_time,
        CASE WHEN regexp_full_match(contentid, ' *[+-]?\d+ *')
             THEN try_cast(contentid AS INTEGER)::BIGINT END AS song_id
    FROM split),
parsed AS (SELECT *, $played_on AS played_on FROM undated),
typed AS (
    SELECT seq, scanned_at AS scantime, station, song_id AS contentid,
        played_on + played_time AS playtime, tracktitle, trackartist, parsed.contentid AS id_text,
        scanned_at IS NOT NULL AND song_id IS NOT NULL
            AND played_on + played_time IS NOT NULL AS valid
    FROM parsed),
records AS (FROM typed WHERE valid)"""

_PLAY_DATE_IN_2017 = (
    "try_strptime('2017-' || d.month || '-' || d.day, '%Y-%b-%d')::DATE"
)
_PLAY_DATE_IN_NEAREST_YEAR = """(
    SELECT first(moved ORDER BY distance, moved) FROM (
        SELECT try_strptime(concat(year(scanned_at) + shift, d.month, d.day), '%Y%b%d')::DATE AS moved,
            abs(epoch(moved + played_time) - epoch(scanned_at)) AS distance
        FROM range(-1, 2) shifts(shift))
    WHERE distance <= 183 * 86400)"""

TYPED_LOG_CTES = f"{DECODED_CTE}, texts AS (FROM decoded), {_TYPE_CAST_CTES.replace('$played_on', _PLAY_DATE_IN_2017)}"
TYPED_STAGED_CTES = f"{STAGED_CTE}, texts AS (FROM staged), {_TYPE_CAST_CTES.replace('$played_on', _PLAY_DATE_IN_2017)}"
TYPED_LOG_NEAREST_YEAR_CTES = TYPED_LOG_CTES.replace(
    _PLAY_DATE_IN_2017, _PLAY_DATE_IN_NEAREST_YEAR
)

AIRINGS_CTE = """
airings AS (
    SELECT DISTINCT station, contentid, playtime FROM play
    WHERE contentid IS NOT NULL AND playtime IS NOT NULL)"""

CATALOG_CTE = """
songs AS (SELECT contentid, min(title) AS title, min(artistid) AS artistid FROM song GROUP BY 1)"""

NEW_PLAY_ID_EXPR = (
    "(SELECT coalesce(max(id), 0) FROM play) + row_number() OVER (ORDER BY min(seq))"
)
