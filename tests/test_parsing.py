"""Parser tests using hand-written input lines. The malformed lines are synthetic."""

from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.weather import normalize_condition
from kerbcount.operators import feed, history
from kerbcount.sources.tables import read_table
from tests.support import HEADER, history_line, rows

# Each case is a history line and its expected values for the hourly, weather and replay parsers.
HISTORY_CASES = [
    (HEADER, None, None, None),
    (
        history_line("Clear", "2020-01-01 07:00:00", 10),
        ("07", 10),
        ("Clear", 10),
        ("Clear", 10),
    ),
    (history_line("Clear", "2020-01-01 07:00:00", " 200"), None, None, ("Clear", 200)),
    (
        history_line(" Rain ", "2020-01-01 08:00:00", 3),
        ("08", 3),
        (" Rain ", 3),
        ("Rain", 3),
    ),
    (history_line("Snow", "2020-01-01", 400), None, ("Snow", 400), ("Snow", 400)),
    (
        history_line("Fog", "2020-01-01 09:00:00", "5,extra"),
        ("09", 5),
        ("Fog", 5),
        ("Fog", 5),
    ),
    (history_line("Fog", "2020-01-01 09:00:00", ""), None, None, None),
    (history_line("Fog", "2020-01-01 09:00:00", "5.0"), None, None, None),
    (history_line("Fog", "2020-01-01 09:00:00", 2**31), None, None, None),
    (
        history_line("Mist", "2020-01-01 10:00:00", "+7"),
        ("10", 7),
        ("Mist", 7),
        ("Mist", 7),
    ),
    (
        history_line("Mist", "2020-01-01 10:00:00", -8),
        ("10", -8),
        ("Mist", -8),
        ("Mist", -8),
    ),
    ("holiday eve,280,0,0,1,Clear,d,2020-01-01 07:00:00,1", None, None, None),
    ('None,280,0,0,1,Rain,"light, cold",2020-01-01 10:00:00,600', None, None, None),
    ("", None, None, None),
    ("None,x,y,z,w,,d,2020-01-01 11:00:00,700", ("11", 700), ("", 700), ("", 700)),
    (
        history_line("Haze", "2020-01-01 99:00:00", 800),
        ("99", 800),
        ("Haze", 800),
        ("Haze", 800),
    ),
    (
        history_line("Haze", "2020-01-01 9:00:00", 900),
        None,
        ("Haze", 900),
        ("Haze", 900),
    ),
]

# Each case is a wire-format line, its expected parsed reading and its expected validation result.
SKIPPED = "skipped"
WIRE_CASES = [
    ("t,Rain,6000", ("t", "Rain", 6000), None),
    ("t,Rain,6001", ("t", "Rain", 6001), None),
    (" t\t, Fog , 42\x00", ("t", "Fog", 42), None),
    ("t,Fog,1,extra", ("t", "Fog", 1), None),
    (",,5", ("", "", 5), None),
    (None, None, SKIPPED),
    ("  ", None, SKIPPED),
    ("# note", None, SKIPPED),
    ("#t,Fog,9", ("#t", "Fog", 9), SKIPPED),
    ("t,Fog", None, "Expected 3 comma-separated fields, got 2 in: t,Fog"),
    (" t,Fog, ", None, "Expected 3 comma-separated fields, got 2 in: t,Fog,"),
    (",,", None, "Expected 3 comma-separated fields, got 0 in: ,,"),
    ("t,Fog, abc", None, 'traffic_volume must be an integer, got: "abc"'),
    ("t,Fog,,x", None, 'traffic_volume must be an integer, got: ""'),
]


def make_lines_df(spark, cases):
    return spark.createDataFrame(
        list(enumerate(case[0] for case in cases)), "n int, value string"
    )


@pytest.mark.parametrize(
    ("parser", "key", "place"),
    [
        (history.hour_volumes, "hour_label", 1),
        (history.weather_volumes, "weather", 2),
        (history.parse_history, "weather", 3),
    ],
)
def test_history_parsers_differ_on_malformed_lines(spark, parser, key, place):
    parsed = parser(make_lines_df(spark, HISTORY_CASES)).select("n", key, "volume")
    expected = [
        (n, *case[place]) for n, case in enumerate(HISTORY_CASES) if case[place]
    ]
    assert rows(parsed) == expected


def test_parse_wire_extracts_readings(spark):
    parsed = feed.parse_wire(make_lines_df(spark, WIRE_CASES)).select(
        "n", *feed.WIRE_FIELDS
    )
    assert rows(parsed) == [
        (n, *case[1]) for n, case in enumerate(WIRE_CASES) if case[1]
    ]


def test_validate_wire_reports_errors(spark):
    actual = feed.validate_wire(make_lines_df(spark, WIRE_CASES)).select("n", "error")
    assert rows(actual) == [
        (n, case[2]) for n, case in enumerate(WIRE_CASES) if case[2] != SKIPPED
    ]


def test_congestion_threshold_is_exclusive(spark):
    readings = feed.parse_wire(make_lines_df(spark, WIRE_CASES)).select("volume")
    assert rows(feed.congested(readings)) == [(6001,)]
    assert rows(feed.congested(readings, threshold=42)) == [(6000,), (6001,)]


def test_wire_format_round_trip(spark, awkward_dir):
    readings = history.parse_history(read_table(spark, awkward_dir, "history_lines"))
    assert rows(
        feed.parse_wire(feed.to_wire(readings)).select(readings.columns)
    ) == rows(readings)


def test_weather_label_case_folding_is_ascii_only(spark):
    cases = [
        (" rAIN\N{NO-BREAK SPACE}", "Rain"),
        ("Smo\N{KELVIN SIGN}e", "Other"),
        ("missing", "Other"),
        ("\t", "Missing"),
        (None, "Missing"),
    ]
    normalized = make_lines_df(spark, cases).select(
        "n", normalize_condition(F.col("value"))
    )
    assert rows(normalized) == [(n, case[1]) for n, case in enumerate(cases)]


@pytest.mark.parametrize(
    "text", ["2024-03-10 02:30:00", "2024-11-03 01:30:00", "1969-12-31 23:59:59.999999"]
)
def test_calendar_arithmetic_ignores_session_time_zone(spark, text):
    expected_dt = datetime.fromisoformat(text)
    timestamp = F.lit(text).cast("timestamp_ntz")
    hour = clock.hour_number(timestamp)
    actual = spark.range(1).select(
        clock.from_instant(clock.to_instant(timestamp)),
        clock.hour_start(hour),
        clock.hour_of_day(hour),
        clock.date_of(hour),
        clock.month_of(hour),
        clock.weekday(hour),
    )
    assert rows(actual) == [
        (
            expected_dt,
            expected_dt.replace(minute=0, second=0, microsecond=0),
            expected_dt.hour,
            expected_dt.date(),
            date(expected_dt.year, expected_dt.month, 1),
            expected_dt.isoweekday(),
        )
    ]
