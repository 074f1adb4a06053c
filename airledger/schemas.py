"""Table schemas and keys. Timestamps are wall-clock times without a time zone."""

# The seven string fields of a play record, mapping column name to JSON key in the log.
JSON_KEYS = {
    "scantime": "ScanTime",
    "station": "Station",
    "playdate": "PlayDate",
    "playtime": "PlayTime",
    "tracktitle": "TrackTitle",
    "trackartist": "TrackArtist",
    "contentid": "ContentID",
}
RECORD_FIELDS = tuple(JSON_KEYS)

# A play is one track observed in one scan; an airing is the broadcast itself, which may appear in several scans.
PLAY_KEY = ("scantime", "station", "contentid", "playtime")
AIRING_KEY = ("station", "contentid", "playtime")
SCAN_KEY = ("station", "scantime")

_RECORD_FIELDS_DDL = ", ".join(f"{name} STRING" for name in RECORD_FIELDS)

STATION_LIST = "line_no BIGINT, station STRING"
STATION_FORMATS = "station STRING, station_format STRING"
WEB_PAGES = "page_id BIGINT, url STRING, html STRING"
LANDED_PAGES = "page_id BIGINT, url STRING, scan_ts TIMESTAMP_NTZ, html STRING"
PAGE_FILES = "page_id BIGINT, station STRING, url STRING, scan_ts TIMESTAMP_NTZ, n_bytes BIGINT, html STRING"
PAGE_COUNTS = "page_id BIGINT, station STRING, scan_ts TIMESTAMP_NTZ, n_tracks BIGINT"
PAGE_AUDIT = (
    "page_id BIGINT, station STRING, n_tracks BIGINT, first_seq BIGINT, last_seq BIGINT, n_rejected BIGINT, "
    "n_duplicates BIGINT, n_loaded BIGINT, n_new_songs BIGINT, n_new_artists BIGINT"
)

# page_id and pos trace a scraped record to its source; they are null for other records.
PLAY_LOG = "seq BIGINT, payload STRING, page_id BIGINT, pos INT"
COMPACT_LOG = f"seq BIGINT, scan_date DATE, n_copies BIGINT, {_RECORD_FIELDS_DDL}"
LISTING = "seq BIGINT, playdate STRING, playtime STRING, tracktitle STRING"

STAGING = f"seq BIGINT, {_RECORD_FIELDS_DDL}"
ARTIST = "id BIGINT, name STRING"
SONG = "contentid BIGINT, title STRING, artistid BIGINT"
PLAY = "id BIGINT, scantime TIMESTAMP_NTZ, station STRING, contentid BIGINT, playtime TIMESTAMP_NTZ"
QUARANTINE = "seq BIGINT, reason STRING, payload STRING"
AUDIT = "run INT, step STRING, n_rows BIGINT"
RECOVERED_RECORDS = "seq BIGINT, fields ARRAY<STRING>"
ID_MAP = "old_id BIGINT, surviving_id BIGINT"
MERGES = "table_name STRING, id BIGINT, n_merged BIGINT"
PLAY_HISTORY = (
    "station STRING, contentid BIGINT, playtime TIMESTAMP_NTZ, play_date DATE, "
    "title STRING, artistid BIGINT, artist_name STRING"
)
