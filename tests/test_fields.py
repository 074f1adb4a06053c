from datetime import date, datetime

from pyspark.sql.functions import col, struct, year

from airledger.functions import clock, fields, text
from airledger.functions.arrays import fill_forward
from airledger.runtime import create_small_df


def evaluate(spark, expression, cases, schema="a STRING"):
    """Evaluate ``expression`` on each input in ``cases`` and return a dict of results keyed by input."""
    input_df = create_small_df(
        spark, [case if isinstance(case, tuple) else (case,) for case in cases], schema
    )
    rows = input_df.select(
        expression(*[col(name) for name in input_df.columns])
    ).collect()
    return {case: row[0] for case, row in zip(cases, rows, strict=True)}


def test_parse_scan_time_preserves_wall_clock_time(spark):
    cases = {
        "Monday, 04-Dec-17 15:10:00 CST": datetime(2017, 12, 4, 15, 10),
        "x, 04-dEC-17 15:10:00 +03 or\nso": datetime(2017, 12, 4, 15, 10),
        "Sunday, 12-Mar-17 02:30:00": datetime(2017, 3, 12, 2, 30),
        "Monday, 04-Dec-69 00:00:00 UTC": datetime(2069, 12, 4),
        "Monday, 04-Dec-70 00:00:00 UTC": datetime(1970, 12, 4),
        "Monday, 29-Feb-00 23:59:59 UTC": datetime(2000, 2, 29, 23, 59, 59),
        "Monday, 31-Nov-17 15:10:00 UTC": None,
        "Monday, 04-Dec-17 24:00:00 UTC": None,
        "Monday, 04-Dec-17 15:10:60 UTC": None,
        "Monday, 04-Dez-17 15:10:00 UTC": None,
        "Monday, 04-Dec-17 15:10:00\n": None,
        "Monday, 4-Dec-17 15:10:00": None,
        "2017-12-04T15:10:00Z": None,
        "": None,
        None: None,
    }
    assert evaluate(spark, fields.parse_scan_time, cases) == cases


def test_format_scan_time_truncates_fractional_seconds(spark):
    cases = {
        datetime(2017, 12, 4, 15, 4, 5, 999_999): "Monday, 04-Dec-17 15:04:05 UTC",
        datetime(2017, 3, 12, 2, 30): "Sunday, 12-Mar-17 02:30:00 UTC",
        None: None,
    }
    assert evaluate(spark, fields.format_scan_time, cases, "a TIMESTAMP_NTZ") == cases


def test_parse_play_time_combines_date_and_12_hour_time(spark):
    cases = {
        ("Monday, Dec 4", "3:05 PM"): datetime(2017, 12, 4, 15, 5),
        ("Monday, Dec-04", "12:05 AM"): datetime(2017, 12, 4, 0, 5),
        ("Friday, dec 4", "12:05pm"): datetime(2017, 12, 4, 12, 5),
        ("Sunday, Mar 12", "02:30 AM"): datetime(2017, 3, 12, 2, 30),
        ("Monday, Dec 4", ""): datetime(2017, 12, 4),
        **{
            (invalid, "3:05 PM"): None
            for invalid in ("", "Today", "Thursday, Feb 29", "Monday, Dec 0", "Dec 4")
        },
        **{
            ("Monday, Dec 4", invalid): None
            for invalid in ("13:05 PM", "0:05 AM", "15:20", "3:60 PM", " ", None)
        },
    }
    assert evaluate(spark, fields.parse_play_time, cases, "a STRING, b STRING") == cases


def test_parse_play_date_accepts_year_column(spark):
    cases = {
        ("Thursday, Feb 29", 2024): date(2024, 2, 29),
        ("Thursday, Feb 29", 2023): None,
    }
    assert evaluate(spark, fields.parse_play_date, cases, "a STRING, b INT") == cases


def test_resolve_nearest_date_handles_year_boundaries_and_leap_days(spark):
    def infer_year(scan_time, play_date, play_time):
        play_date = fields.parse_play_date(play_date, fields.LEAP_YEAR)
        minute_of_day = fields.parse_minute_of_day(play_time)
        scan_ts = fields.parse_scan_time(scan_time)
        return year(fields.resolve_nearest_date(play_date, minute_of_day, scan_ts))

    cases = {
        ("Monday, 01-Jan-18 00:10:00", "Sunday, Dec 31", "11:55 PM"): 2017,
        ("Sunday, 31-Dec-17 23:10:00", "Monday, Jan 1", ""): 2018,
        ("Thursday, 01-Jan-70 00:00:00", "Monday, Dec 4", ""): 1969,
        ("Sunday, 02-Jul-17 12:00:00", "Monday, Jan 1", ""): 2017,
        ("Sunday, 02-Jul-17 12:00:01", "Monday, Jan 1", ""): 2018,
        ("Sunday, 02-Jul-17 12:00:01", "Monday, Jan 1", "12:01 AM"): 2017,
        ("Friday, 01-Mar-24 00:10:00", "Thursday, Feb 29", ""): 2024,
        ("Friday, 30-Aug-24 00:00:00", "Thursday, Feb 29", ""): 2024,
        ("Friday, 30-Aug-24 00:00:01", "Thursday, Feb 29", ""): None,
        ("", "Monday, Jan 1", ""): None,
    }
    assert evaluate(spark, infer_year, cases, "a STRING, b STRING, c STRING") == cases


def test_cast_content_id_accepts_only_32_bit_integers(spark):
    cases = {
        **dict.fromkeys(["7", "007", "+7", " 7 ", "0" * 30 + "7"], 7),
        "-2147483648": -(2**31),
        **dict.fromkeys(
            ["", "1.5", "1e3", "2147483648", "٧", "7\n", "\t7", "+", "7 7", None]
        ),
    }
    assert evaluate(spark, fields.cast_content_id, cases) == cases


def test_timestamp_arithmetic_ignores_daylight_saving(spark):
    dst_gap_ts = datetime(2017, 3, 12, 2, 30, 0, 5)

    def compute_time_fields(ts):
        seconds_past_hour = clock.seconds_between(clock.hour_start(ts), ts)
        return struct(clock.week_start(ts), clock.epoch_micros(ts), seconds_past_hour)

    result = evaluate(spark, compute_time_fields, [dst_gap_ts], "a TIMESTAMP_NTZ")[
        dst_gap_ts
    ]
    assert tuple(result) == (date(2017, 3, 6), 1_489_285_800_000_005, 1800.000005)


def test_title_and_name_normalization_lowercases_ascii_only(spark):
    titles = {
        " Blue\t SNOW (Live) x": "blue snow",
        "ÉCHO\xa0": "Écho\xa0",
        "(Intro)": "",
    }
    assert evaluate(spark, text.base_title, titles) == titles
    names = {
        " The  THE Zoë&Co": "the zoeandco",
        "Ωmega ß": "Ωmega ß",
        "The": "the",
        None: None,
    }
    assert evaluate(spark, text.folded_name, names) == names


def test_fill_forward_distinguishes_null_from_empty_string(spark):
    arrays = [[], [None], [None, "a", None, None, "", None, "b"], ["a", "b"]]
    df = create_small_df(spark, [(array,) for array in arrays], "a ARRAY<STRING>")
    filled = [row[0] for row in df.select(fill_forward(col("a"))).collect()]
    assert filled == [[], [""], ["", "a", "a", "a", "", "", "b"], ["a", "b"]]
