"""Tests for job boundary conditions and ties, using synthetic rows and hand-calculated results."""

import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from kerbcount.catalog import jobs
from tests.support import HEADER, NOON, feed_rows, history_line, rows, write_tables

MONDAY = datetime(2024, 1, 1)
DAY, WEEK = 24, 168

EXAMPLES: dict[str, tuple[dict, list[tuple]]] = {}


def example(job_name, expected, **tables):
    EXAMPLES[job_name] = tables, expected


def hour(offset):
    return MONDAY + timedelta(hours=offset)


def second(offset):
    return NOON + timedelta(seconds=offset)


def make_reading(station, at, volume, **fields):
    return {
        "station_id": station,
        "date_time": hour(at),
        "traffic_volume": volume,
        **fields,
    }


def make_series(station, volumes, start=0, step=1):
    """Build one reading every `step` hours, leaving a gap where the volume is None."""
    return [
        make_reading(station, start + n * step, v)
        for n, v in enumerate(volumes)
        if v is not None
    ]


def make_full_day(station, day, volume):
    return make_series(station, [volume] * 24, day * DAY)


def upload(*lines, station=1, file=1, at=datetime(2025, 1, 1)):
    """Build `history_lines` rows from raw strings or (weather, hour label, volume) tuples."""

    def format_line(weather, hour_label, volume):
        return history_line(weather, f"2025-01-01 {hour_label}:00", volume)

    texts = [line if isinstance(line, str) else format_line(*line) for line in lines]
    metadata = {"file_id": file, "station_id": station, "uploaded_ts": at}
    return [
        metadata | {"line_id": 100 * file + n, "value": text}
        for n, text in enumerate(texts)
    ]


def make_stations(*columns_and_rows):
    columns, *records = columns_and_rows
    return [dict(zip(["station_id", *columns.split()], record)) for record in records]


example(
    "hourly_report",
    history_lines=upload(
        "\N{BOM}holiday" + history_line("Fog", NOON, 100), ("Fog", "12", 300)
    ),
    expected=[
        (1, "12", "200"),
        (2, "PEAK_HOUR", "12  (avg = 200 vehicles/hour)"),
        (3, "LOWEST_HOUR", "12  (avg = 200 vehicles/hour)"),
    ],
)
example(
    "history_file_audit",
    history_lines=[
        *upload(
            HEADER, HEADER.upper(), "", ("a", "99", 1), ("a", "9", 1), ("a", "09", " 1")
        ),
        *upload(("a", "09", 2**31), file=2),
    ],
    expected=[(1, 6, 1, 1, 2, 3, 2), (2, 1, 0, 0, 0, 0, 1)],
)
example(
    "incremental_report_refresh",
    history_lines=upload(("Fog", "08", -3), at=datetime(2025, 1, 31, 23, 59, 59))
    + upload(("Fog", "xx", -4), file=2, at=datetime(2025, 2, 1)),
    expected=[
        (date(2025, 1, 1), "hourly", "08", 1, -3, -3),
        (date(2025, 1, 1), "weather", "Fog", 1, -3, -3),
        (date(2025, 2, 1), "hourly", "08", 1, -3, -3),
        (date(2025, 2, 1), "weather", "Fog", 2, -7, -3),
    ],
)
example(
    "station_hourly_profile",
    history_lines=upload(("a", "07", 10), ("a", "99", 10), ("a", "99", 11))
    + upload(("a", "07", 5), station=None, file=2),
    expected=[(1, "07", 1, 10, True, True), (1, "99", 2, 10, False, False)],
)
example(
    "station_weather_extremes",
    history_lines=upload(
        ("fog", "x", 9), ("Rain", "x", 9), (" Rain", "x", 1), ("", "x", 1)
    ),
    expected=[(1, None, 4, "Rain", 9, "", 1)],
)
example(
    "combined_hourly_view",
    history_lines=upload(
        ("a", "12", 10), ("a", "12", 20), ("a", "12", " 99"), ("a", "13", 7)
    ),
    feed_lines=feed_rows((1, 0, f" {NOON},a, 101")),
    expected=[(1, "12", 2, 1, 15, 101, 43), (1, "13", 1, 0, 7, None, 7)],
)
example(
    "hour_weather_summary",
    readings=[
        make_reading(None, 5, 6000),
        make_reading(1, 5, 6001, weather_main="Fog"),
        make_reading(1, 6, None),
    ],
    expected=[
        ("all", None, None, 2, 6000, 6001, 1),
        ("hour", 5, None, 2, 6000, 6001, 1),
        ("hour_weather", 5, None, 1, 6000, 6000, 0),
        ("hour_weather", 5, "Fog", 1, 6001, 6001, 1),
        ("weather", None, None, 1, 6000, 6000, 0),
        ("weather", None, "Fog", 1, 6001, 6001, 1),
    ],
)
example(
    "weekly_profile",
    readings=make_series(1, range(1, 21), start=-1, step=WEEK),
    expected=[(1, 7, 23, 20, 10, 3, 10, 17)],
)
example(
    "annual_station_summary",
    readings=make_series(1, [10] * WEEK + [24] * DAY)
    + make_series(2, [5] * 29)
    + make_series(3, range(30)),
    expected=[
        (1, 2024, 192, 8, 264.0, 10),
        (2, 2024, 29, 1, None, None),
        (3, 2024, 30, 1, None, 0),
    ],
)
example(
    "year_over_year_change",
    readings=make_series(1, [100, 150], step=364 * DAY)
    + make_series(2, [0, 5], step=364 * DAY)
    + make_series(3, [1, 1], step=365 * DAY),
    expected=[
        (1, date(2024, 12, 1), 1, 150, 100, 1.5),
        (2, date(2024, 12, 1), 1, 5, 0, None),
    ],
)
example(
    "rolling_volume",
    readings=[
        make_reading(1, at, volume)
        for at, volume in {0: 90, 23: 11, 24: 20, 168: 2}.items()
    ],
    expected=[
        (1, hour(0), 90, 1, 90, 90, 1, 90),
        (1, hour(23), 11, 2, 50, 90, 2, 50),
        (1, hour(24), 20, 2, 15, 20, 3, 40),
        (1, hour(168), 2, 1, 2, 2, 3, 11),
    ],
)
example(
    "network_summary",
    readings=make_series(1, [6000, 6001]) + make_series(2, [2]) + make_series(9, [1]),
    stations=make_stations(
        "district road lanes", (1, "North", "A1", 2), (2, "North", "A1", 0)
    ),
    expected=[
        ("district", None, None, 1, 1, 0, 1, None),
        ("district", "North", None, 2, 3, 1, 4001, 3000.25),
        ("network", None, None, 3, 4, 1, 3001, 3000.25),
        ("road", None, None, 1, 1, 0, 1, None),
        ("road", "North", "A1", 2, 3, 1, 4001, 3000.25),
    ],
)
example(
    "gap_filled_series",
    readings=[make_reading(1, 0, 0), make_reading(1, 7, -10), make_reading(1, 15, 5)],
    expected=[
        (1, hour(0), 0, False),
        *[
            (1, hour(at), volume, True)
            for at, volume in enumerate([-1, -2, -4, -5, -7, -8], 1)
        ],
        (1, hour(7), -10, False),
        (1, hour(15), 5, False),
    ],
)
example(
    "short_count_expansion",
    readings=[
        *[row for month in range(1, 12) for row in make_full_day(1, 31 * month, 10)],
        *make_full_day(1, 0, 11) + make_full_day(1, 1, 33),
        *make_full_day(2, 1, 6)
        + make_full_day(2, 2, 99)
        + make_full_day(2, 31, 0)
        + make_series(2, [7] * 23),
        *make_full_day(3, 2, 5),
    ],
    expected=[
        (1, 2024, True, 13, 13, 264.0),
        (2, 2024, False, 2, 1, 48.0),
        (3, 2024, False, 1, 0, None),
    ],
)
example(
    "readings_consolidation",
    readings=[
        make_reading(1, 0, v, weather_main=w) for v, w in zip([5, 5, 7, 7, 9], "aaBBa")
    ]
    + [make_reading(1, 0.5, None)],
    expected=[(1, hour(0), 5, ["B", "a"], 7, True), (1, hour(0.5), 1, [], None, False)],
)
example(
    "coverage_gaps",
    readings=[
        make_reading(1, 0, -1),
        make_reading(1, 1.99, 0),
        make_reading(1, 2, None),
        make_reading(1, 3, 5),
    ],
    expected=[(1, hour(2), hour(3), 1)],
)
example(
    "stuck_counter_runs",
    readings=make_series(1, [0, 0, 0, 0, 7, 7, 7, None, 7], start=22),
    expected=[(1, hour(22), hour(26), 4, 0)],
)
example(
    "volume_outliers",
    readings=make_series(1, [95, 99, 99, 100, 100, 101, 101, 106], step=WEEK)
    + make_series(2, [99, 99, 100, 100, 101, 101, 900], step=WEEK),
    expected=[(1, hour(7 * WEEK), 106, 100.0, 1.0, "high")],
)
example(
    "level_shifts",
    readings=make_series(
        1, [volume for volume in (1, 3, 3, 1, None, 99) for _ in range(DAY)]
    )
    + make_series(2, [1] * (4 * DAY - 1)),
    expected=[(1, 4, date(2024, 1, 2), 1, 24, 56)],
)
example(
    "neighbour_agreement",
    readings=make_series(1, [10, 20, 99])
    + make_series(2, [40, 20])
    + make_series(3, [0, 0]),
    stations=make_stations("next_station_id", (1, 2), (2, 404), (3, 1), (4, None)),
    expected=[(1, 2, 2, 2.0, -1.0), (2, 404, 0, None, None), (3, 1, 2, None, None)],
)
example(
    "manual_sensor_comparison",
    feed_lines=feed_rows((1, 0, "t,a,10"), (1, 0, "t,a,20"), (None, 0, "t,a,30")),
    manual_lines=[
        line | {"entry_id": line["line_id"]}
        for line in feed_rows(
            (1, 0, "t,a,25"),
            (1, 600, "t,a,5"),
            (1, 600.000001, "t,a,5"),
            (None, 0, "t,a,5"),
            (1, 0, " #t,a,5"),
        )
    ],
    expected=[
        (1, 1, 25, 2, 20, 5),
        (2, 1, 5, 2, 20, -15),
        (3, 1, 5, None, None, None),
        (4, None, 5, None, None, None),
    ],
)
example(
    "weather_impact",
    readings=[
        make_reading(1, 8, 100, weather_main="Snow"),
        make_reading(1, 4 * DAY + 8, 300),
        make_reading(1, 5 * DAY + 8, 0, weather_main="snow"),
    ],
    expected=[
        (None, 1, 300, 200.0, 1.5),
        ("Snow", 1, 100, 200.0, 0.5),
        ("snow", 1, 0, 0.0, None),
    ],
)
example(
    "holiday_effect",
    readings=[
        make_reading(None, 0, None, holiday=name)
        for name in ("feast", "New Year", "None")
    ]
    + make_series(1, [50, 100, 300], start=8, step=WEEK)
    + [make_reading(1, 9, 70), make_reading(1, DAY + 8, 999)],
    expected=[("New Year", 8, 1, 50, 200.0, 0.25)],
)
example(
    "temperature_precipitation_bands",
    readings=[
        make_reading(1, 0, volume, temp=temp, rain_1h=rain, snow_1h=snow)
        for volume, temp, rain, snow in [
            (1, math.nan, 500.1, 0.0),
            (2, 200.0, 2.5, 0.0),
            (3, 274.99, 2.49, 0.0),
            (6000, 275.0, 500.0, 0.1),
            (6001, 340.0, 0.0, 0.0),
        ]
    ],
    expected=[
        (None, "unknown", 1, 1, 0),
        (200, "heavy_rain", 1, 2, 0),
        (270, "light_rain", 1, 3, 0),
        (275, "snow", 1, 6000, 0),
        (340, "dry", 1, 6001, 1),
    ],
)
example(
    "weather_measure_repair",
    readings=[
        make_reading(1, 0, None, temp=temp, clouds_all=255)
        for temp in (200.0, 210.0, 0.0)
    ]
    + [make_reading(2, 0.5, 1, temp=340.0, clouds_all=clouds) for clouds in (1, 1, 100)]
    + [
        make_reading(3, 0, 1, temp=math.nan),
        make_reading(4, 0, 1, rain_1h=2.0),
        make_reading(5, 0, 1),
    ],
    stations=make_stations(
        "district", (1, "North"), (2, "North"), (3, "North"), (4, None), (5, None)
    ),
    expected=[
        (1, hour(0), 205.0, None, None, 1.0, 1),
        (2, hour(0), 340.0, None, None, 1.0, 0),
        (3, hour(0), 272.5, None, None, 1.0, 2),
        (4, hour(0), None, 2.0, None, None, 0),
        (5, hour(0), None, None, None, None, 0),
    ],
)
example(
    "congestion_episodes",
    readings=make_series(1, [6001, 7000, 7000, 6000, 6500, None, 6002], start=22),
    expected=[
        (1, hour(22), hour(25), 3, hour(23), 7000, 2001),
        (1, hour(26), hour(27), 1, hour(26), 6500, 500),
        (1, hour(28), hour(29), 1, hour(28), 6002, 2),
    ],
)
example(
    "top_congested_stations",
    readings=[make_reading(station, 0, 6500) for station in (1, 2, 3, 4)]
    + make_series(5, [9000, 6000])
    + make_series(6, [6001, 6001]),
    expected=[
        (None, date(2024, 1, 1), 1, 6, None, 2, 2, 2),
        (None, date(2024, 1, 1), 2, 5, None, 2, 1, 3000),
        (None, date(2024, 1, 1), 3, 1, None, 1, 1, 500),
        (None, date(2024, 1, 1), 4, 2, None, 1, 1, 500),
        (None, date(2024, 1, 1), 5, 3, None, 1, 1, 500),
    ],
)
example(
    "congestion_threshold_sweep",
    readings=make_series(1, [4001, 4250, 4251], start=22)
    + make_series(2, [4000])
    + make_series(None, [9000]),
    expected=[
        (4000, 3, 1, 2),
        (4250, 1, 1, 1),
        *[(n, 0, 0, 0) for n in range(4500, 8001, 250)],
    ],
)

BATCH_BOUNDARY_FEED = feed_rows(
    (1, 0, "t,a,-8"), (None, 4.999999, "t,a,1"), (1, 5, "t,a,5.0"), (1, 15, "t,a,2")
)
example(
    "micro_batches",
    feed_lines=BATCH_BOUNDARY_FEED,
    expected=[(second(5), 2, -7), (second(20), 1, 2)],
)
example(
    "running_average_by_batch",
    feed_lines=BATCH_BOUNDARY_FEED,
    expected=[(second(5), 2, -7, 2, -7, -3), (second(20), 1, 2, 3, -5, -1)],
)

SINGLE_WINDOW_FEED = feed_rows(
    (1, 0, "t,fog,6001"), (1, 0, "t,Rain,6000"), (1, 25, "t, Rain ,1")
)
example(
    "dominant_weather",
    feed_lines=SINGLE_WINDOW_FEED,
    expected=[
        *[(second(end), "fog", 6001, 12001, 2) for end in (5, 10, 15, 20, 25)],
        (second(30), "Rain", 6001, 12002, 2),
        *[(second(end), "Rain", 1, 1, 1) for end in (35, 40, 45, 50, 55)],
    ],
)
example(
    "monitor_batch_bulletin",
    feed_lines=SINGLE_WINDOW_FEED,
    expected=[
        (second(5), 1, 2, 6000, ["Rain", "fog"], [6000, 6001]),
        *[
            (second(end), 0, 2, 6000, ["Rain", "fog"], [6000, 6001])
            for end in (10, 15, 20, 25)
        ],
        (second(30), 0, 3, 4000, ["Rain", "fog"], [6001, 6001]),
        *[(second(end), 0, 3, 4000, ["Rain"], [1]) for end in (35, 40, 45, 50, 55)],
    ],
)
example(
    "feed_clock_correction",
    feed_lines=feed_rows(
        (1, 0.9, f"{second(100)},a,1"),
        (1, 10, f"{second(112)},a,2"),
        (1, 86_400, f"{second(100)},a,3"),
        (1, 0, f"{second(86_501)},a,4"),
        (2, 7.5, "noon,a,5"),
        (None, 0, f"{NOON},a,6"),
    ),
    expected=[
        (1, 1, 1, 100, second(0), "sensor"),
        (2, 1, 2, 100, second(12), "sensor"),
        (3, 1, 3, 100, second(0), "sensor"),
        (4, 1, 4, 100, second(0), "arrival"),
        (5, 2, 5, None, second(7.5), "arrival"),
    ],
)
example(
    "stream_baseline_deviation",
    readings=make_series(1, [100, 101, None, None, None, 9], start=12, step=DAY)
    + [make_reading(2, 12, 0)],
    feed_lines=feed_rows(
        *[(1, 0, f"t,a,{v}") for v in (49, 50, 150, 151)], (2, 0, "t,a,9")
    ),
    expected=[(1, 1, NOON, 49, 100, "low"), (4, 1, NOON, 151, 100, "high")],
)
example(
    "stream_congestion_spread",
    feed_lines=feed_rows(
        *[
            (2, 60 * minute, f"t,a,{v}")
            for minute, v in {0: 7000, 1: 8000, 5: 6000}.items()
        ],
        *[(1, 60 * minute + 59, "t,a,6001") for minute in (0, 1, 11, 12)],
    ),
    stations=make_stations("next_station_id", (1, 2), (2, 2)),
    expected=[
        (1, second(60), 6001, 2, NOON, 7000),
        (1, second(660), 6001, 2, second(60), 8000),
    ],
)
example(
    "stream_busiest_stations",
    feed_lines=feed_rows(
        *[(station, 0, "t,a,10") for station in range(1, 12)],
        (11, 299.9, "t,a,11"),
        (11, 300, "t,a,1"),
    ),
    stations=make_stations("station_name", (11, "Bridge")),
    expected=[
        *[(NOON, rank, rank, None, 1, 10) for rank in range(1, 11)],
        (second(300), 1, 11, "Bridge", 1, 1),
    ],
)
example(
    "stream_feed_health",
    feed_lines=feed_rows(
        (1, 0, None),
        (None, 59.9, " \t"),
        (1, 60, f"{NOON},a,1"),
        (1, 60.000001, f"{NOON},a,1"),
        (2, 61, "2026-01-01 24:00:00,a,1"),
        (3, 62, ",,"),
    ),
    expected=[(NOON, 2, 2, 0, 0, 0, 0, 1), (second(60), 4, 0, 1, 3, 1, 1, 3)],
)
example(
    "stream_station_status",
    feed_lines=feed_rows(
        (1, 9, "t,Rain,6001"), (1, 9, "t, Fog ,6000"), (1, 0, "t,a,1"), (1, 20, "x")
    ),
    expected=[(1, second(9), "Fog", 6000, False, 3, 1, 4000)],
)


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    """Yield a future for each selected example, keyed by job name.

    The jobs run concurrently because each is too small to use all available cores.
    """

    def run_job(name, data_dir):
        return rows(jobs()[name](spark.newSession(), data_dir))

    with ThreadPoolExecutor(max_workers=6) as pool:
        futures = {}
        for item in request.session.items:
            if item.module is request.module:
                name = item.callspec.params["name"]
                data_dir = write_tables(
                    tmp_path_factory.mktemp(name), **EXAMPLES[name][0]
                )
                futures[name] = pool.submit(run_job, name, data_dir)
        yield futures


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_rows(outcomes, name):
    def to_approx(value):
        return pytest.approx(value) if isinstance(value, float) else value

    assert outcomes[name].result() == [
        tuple(map(to_approx, row)) for row in EXAMPLES[name][1]
    ]
