"""Synthetic test data. All stations, songs and artists are fictional, and all data corruption is simulated."""

import json
import random
from datetime import datetime, timedelta
from html import escape
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from airledger.schemas import JSON_KEYS
from airledger.sources.dataset import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}

STATIONS = ["kaaa", "kbbb", "KAAA", "", "ｋ", "\U0001d424"]
TITLES = [
    "Bells",
    "bells (Live)",
    " BELLS\t",
    "",
    "(Intro)",
    'Say "Hi" \\ <&>',
    "雪\u2028の\n歌",
    "Écho\x1f",
]
ARTISTS = ["Ada Trio", "ada trio", "Bo & Co", "", "Zoë", "Zoe\u0308", "New Act"]
CONTENT_IDS = [-1, 0, 7, 8, 9, 10, 11, 12, 2**31 - 1]
# Late evenings before week, month and year boundaries, and before daylight saving time starts in Chicago.
EVENINGS = [
    datetime(2017, 2, 28, 22),
    datetime(2017, 3, 1, 22),
    datetime(2017, 3, 11, 23),
    datetime(2017, 3, 12, 22),
    datetime(2017, 11, 4, 23),
    datetime(2017, 12, 31, 22),
]


def make_record(**overrides: str) -> dict[str, str]:
    """Return the seven string fields of a valid record, with ``overrides`` applied."""
    defaults = (
        "Monday, 04-Dec-17 15:10:00 CST",
        "st01",
        "Monday, Dec 4",
        "3:05 PM",
        "Bells",
        "Bo & Co",
        "7",
    )
    return dict(zip(JSON_KEYS, defaults, strict=True)) | overrides


def make_payload(**overrides: str) -> str:
    payload = {
        JSON_KEYS[name]: value for name, value in make_record(**overrides).items()
    }
    return json.dumps(payload, ensure_ascii=False, separators=(",", ":"))


def make_page(tracks: list[tuple], date: str = "Monday, Dec 4") -> str:
    """Render a playlist page from ``(playtime, title, artist, contentid)`` tuples; None omits a field's markup."""
    templates = [
        '<p class="playlist-track-time">at <span>{}</span>',
        '<p class="track-title">{}',
        '<p class="by track-artist">{}',
    ]
    items = []
    for *values, contentid in tracks:
        attribute = (
            "" if contentid is None else f' data-contentid="{escape(contentid)}"'
        )
        parts = [
            template.format(escape(value))
            for template, value in zip(templates, values)
            if value is not None
        ]
        items.append(f"<li class=playlist-track-container{attribute}>{''.join(parts)}")
    return f'<h3 class="playlist-date-header"><span>{date}</span></h3><ul>{"".join(items)}</ul>'


def url(station: str) -> str:
    return f"https://{station}.radio.example/recent/"


def write_table(path: Path, name: str, rows: list[tuple]) -> None:
    columns = [column.split() for column in SCHEMAS[name].split(", ")]
    columns = columns[:2] if name == "play_log" else columns
    schema = pa.schema(
        [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
    )
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, schema), path)


def write_data_set(data_dir: Path, tables: dict[str, list[tuple]]) -> str:
    """Write a Parquet dataset and return its path. Tables missing from ``tables`` are written empty."""
    for name in SCHEMAS:
        write_table(data_dir / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Generate tables with ties, nulls, duplicates, very large and negative ids, and boundary timestamps."""
    rng = random.Random(seed)
    plays = _generate_observations(rng)
    stored = [row for row in plays if rng.random() < 0.8 and row[1:3] != ("kbbb", 12)]
    stored += rng.choices(stored, k=60) + [(EVENINGS[0], "silent", None, None)]
    stored = [
        (*row[:2], *[None if rng.random() < 0.02 else value for value in row[2:]])
        for row in stored
    ]
    rng.shuffle(stored)

    def assign_ids(rows: list[tuple], start: int) -> list[tuple]:
        return [(start + 3 * i, *row) for i, row in enumerate(rows)]

    logged = [
        (_maybe_corrupt_payload(_to_text_fields(row, rng), rng),)
        for row in rng.choices(plays, k=900)
    ]
    staged = [
        tuple(_to_text_fields(row, rng).values()) for row in rng.choices(plays, k=900)
    ]
    songs = [
        (contentid, rng.choice(TITLES), rng.choice([None, None, -6, -3, 0, 3, 999]))
        for contentid in rng.choices(
            [*CONTENT_IDS[:-2], *range(2**40, 2**40 + 8)], k=28
        )
    ]
    return {
        "station_list": assign_ids(
            [(name,) for name in [*STATIONS[:4], "kaaa", " kbbb ", "quiet"]], 1
        ),
        "station_formats": [
            ("kaaa", "pop"),
            ("kaaa", "rock"),
            ("kbbb", None),
            ("", "soul"),
            ("x", "pop"),
        ],
        "landed_pages": assign_ids(_generate_pages(rng), -20),
        "pages": [
            (1, None, None),
            (2, "", ""),
            (3, "u", "<article><H1>a<li><a>b<li>c"),
        ],
        "play_log": assign_ids(logged + logged[:40], 2**33),
        "staged_plays": assign_ids(staged + staged[:40], -500),
        "artist": assign_ids(
            [(name,) for name in [*ARTISTS[:3], None, "Ada Trio", "Zoë"]], -6
        ),
        "song": songs + songs[:3],
        "play": assign_ids(stored, 2**35),
    }


def _generate_observations(rng: random.Random) -> list[tuple]:
    """Generate overlapping scans per station and evening. The last two stations simulcast earlier stations' feeds."""
    rows = []
    for evening in EVENINGS:
        feeds = []
        for _ in STATIONS[:4]:
            play_ts, feed = evening, []
            for _ in range(60):
                feed.append((rng.choice(CONTENT_IDS), play_ts))
                play_ts += timedelta(minutes=rng.choice([0, 0.5, 1, 4, 5, 5, 15, 16]))
            feeds.append(feed)
        feeds += [feeds[0], rng.choice(feeds[:3])]
        for station, feed in zip(STATIONS, feeds, strict=True):
            for start in range(0, len(feed), 5):
                window = feed[start : start + 7]
                scan_ts = window[-1][1] + timedelta(
                    minutes=rng.choice([0, 1, 30, 90, -30, -720, -721])
                )
                rows += [(scan_ts, station, *track) for track in window]
    return rows


def _to_text_fields(row: tuple, rng: random.Random) -> dict:
    scan_ts, station, contentid, play_ts = row
    fields = {
        "scantime": f"{scan_ts:%A, %d-%b-%y %H:%M:%S}"
        + rng.choice([" UTC", " +03", ""]),
        "station": station,
        "playdate": play_ts.strftime(rng.choice(["%A, %b %d", "%a, %b-%d"])),
        "playtime": play_ts.strftime(rng.choice(["%I:%M %p", "%I:%M%p"])).lower(),
        "tracktitle": rng.choice(TITLES),
        "trackartist": rng.choice(ARTISTS),
        "contentid": rng.choice(["{}", "{}", "{:04}", " {:+} "]).format(contentid),
    }
    if rng.random() < 0.15:
        fields[rng.choice(list(fields))] = rng.choice(
            [None, "", "Today", "1.5", "13:05 PM"]
        )
    return fields


def _maybe_corrupt_payload(fields: dict, rng: random.Random) -> str:
    payload = make_payload(**fields)
    corrupt_payloads = [
        payload[:40],
        payload + "}",
        f"[{payload}]",
        "",
        '{"ContentID": 7}',
        '{"STATION": "kccc"}',
        "null",
    ]
    return rng.choice(corrupt_payloads) if rng.random() < 0.08 else payload


def _generate_pages(rng: random.Random) -> list[tuple]:
    def generate_track() -> tuple:
        values = f"{rng.randint(1, 13)}:05 PM", rng.choice(TITLES), rng.choice(ARTISTS)
        return tuple(
            rng.choice([value] * 5 + [None])
            for value in (*values, str(rng.choice(CONTENT_IDS)))
        )

    bodies = [
        make_page([generate_track() for _ in range(size)]) for size in (0, 1, 6, 6)
    ] + [None, "", "<h1>503"]
    scan_times = [
        evening + timedelta(hours=3.5, microseconds=offset)
        for evening in EVENINGS
        for offset in (0, 9)
    ]
    return [
        (url(station), rng.choice(scan_times), html)
        for station in STATIONS
        for html in rng.choices(bodies, k=14)
    ]
