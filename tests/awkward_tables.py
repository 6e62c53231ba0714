"""Small input tables covering the edge cases that the schemas allow.

All data is synthetic, including the deliberately corrupted lines. Values are sampled from short
lists of boundary cases, so that ties and exact threshold values occur frequently.
"""

import math
import random
from datetime import datetime, timedelta

from tests.support import HEADER

INT_MAX = 2**31 - 1

# A path into a cycle, a self-loop, a terminal node, and a dangling reference.
NEXT_STATION = {1: 2, 2: 3, 3: 4, 4: 5, 5: 3, 6: 6, -7: None, 2**62: 404}
UNREGISTERED_STATION = 99
SENDERS = [1, 1, 1, 1, 2, 2, 3, 4, 6, -7, 2**62, UNREGISTERED_STATION, None]

WEATHERS = ["Clear", "Clouds", "Rain"] * 5 + [
    "",
    " Rain ",
    "rain",
    "Fog\t",
    "a\t5",
    "Snow\N{NO-BREAK SPACE}",
    "Smo\N{KELVIN SIGN}e",
    "小雨",
    "\N{REPLACEMENT CHARACTER}",
    "\N{CLOUD WITH RAIN}",
    "Freezing spray with poor sight on bridges (100%s)",
    "LOWEST_WEATHER",
]
GOOD_VOLUMES = [
    "0",
    "499",
    "500",
    "1000",
    "2000",
    "5999",
    "6000",
    "6001",
    "6001",
    "7000",
    "7000",
]
EDGE_CASE_VOLUMES = [
    "",
    "n/a",
    "5.0",
    "4e3",
    '"12"',
    "+007",
    "-0",
    "-8",
    "--5",
    "+",
    " 200",
    "6500\t",
    "\x01300",
    "300\x7f",
    "300\N{NO-BREAK SPACE}",
    "\N{ARABIC-INDIC DIGIT THREE}",
    "20001",
    str(INT_MAX),
    str(INT_MAX + 1),
    str(-INT_MAX - 1),
]
EDGE_CASE_TIMES = [
    "",
    "2026-03-08",
    "2026-03-08 9:00:00",
    "2026-03-08 24:00:00",
    "2026-03-08 99:00:00",
    "2026-03-08 02:00:60",
    "2026-03-08T02:00:00",
    " 2026-03-08 02:30:00 ",
    "2026-02-30 02:00:00",
    "0000-01-01 00:00:00",
    "1582-10-10 10:00:00",
    "1969-12-31 23:59:59",
    "9999-12-31 22:59:59",
]
CLOCK_RESET_ARRIVALS = [
    (1, datetime(1901, 1, 1)),
    (2, datetime(1969, 12, 31, 23, 58)),
    (1, datetime(1969, 12, 31, 23, 59, 59)),
    (1, datetime(1970, 1, 1)),
]


def build_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for all five tables. The feed and archive span New York DST transitions."""
    rng = random.Random(seed)
    return {
        "stations": _make_stations(rng),
        "readings": _make_readings(rng),
        "history_lines": _make_history_lines(rng),
        "feed_lines": _make_wire_lines(rng, "line_id", 700, nulls=True),
        "manual_lines": _make_wire_lines(rng, "entry_id", 200, nulls=False),
    }


def _make_stations(rng: random.Random) -> list[dict]:
    return [
        {
            "station_id": station_id,
            "station_name": rng.choice(["Bridge", "Tunnel, east end", None]),
            "road": rng.choice(["A1", "a1", None]),
            "district": rng.choice(["North", None, None]),
            "lanes": rng.choice([None, 0, 2, 3]),
            "next_station_id": next_station_id,
        }
        for station_id, next_station_id in NEXT_STATION.items()
    ]


def _make_readings(rng: random.Random) -> list[dict]:
    periods = [
        (datetime(2023, 3, 8), 9),
        (datetime(2024, 3, 6), 9),
        (datetime(1969, 12, 31), 2),
    ]
    rows = []
    for station_id in [*NEXT_STATION, UNREGISTERED_STATION, None]:
        volume = 0
        for start, days in periods:
            hour = 0
            while hour < days * 24:
                if rng.random() < 0.5:
                    volume = rng.choice(
                        [1000, 1010, 1020, 1050, 4250, 6000, 6001, 7000]
                    )
                for _ in range(rng.choice([1, 1, 1, 2, 6 if station_id == 1 else 1])):
                    rows.append(
                        _make_reading(
                            rng, station_id, start + timedelta(hours=hour), volume
                        )
                    )
                has_gap = station_id not in (1, 2) and rng.random() < 0.04
                hour += rng.choice([2, 7, 8]) if has_gap else 1
    rows += rng.sample(rows, 100)
    rng.shuffle(rows)
    return rows


def _make_reading(
    rng: random.Random, station_id: int | None, hour: datetime, volume: int
) -> dict:
    def maybe_replace(default: object, *edge_cases: object) -> object:
        return (
            rng.choice(edge_cases)
            if station_id != 2 and rng.random() < 0.03
            else default
        )

    is_holiday = hour.day == 12 and hour.hour == 0
    return {
        "station_id": station_id,
        "holiday": rng.choice(["Fête", "Feast"] if is_holiday else ["None", "", None]),
        "temp": maybe_replace(
            rng.uniform(262, 283), None, math.nan, 0.0, 200.0, 275.0, 340.0
        ),
        "rain_1h": maybe_replace(
            rng.choice([0.0, 0.0, 0.3, 2.5]), None, math.nan, 9999.0, 500.0
        ),
        "snow_1h": maybe_replace(0.0, None, -1.0, 0.4),
        "clouds_all": maybe_replace(rng.randint(0, 100), None, 255),
        "weather_main": maybe_replace(rng.choice(WEATHERS), None),
        "date_time": maybe_replace(
            hour, None, hour + timedelta(hours=1, microseconds=-1)
        ),
        "traffic_volume": (
            5
            if station_id == 6
            else maybe_replace(volume, None, -1, -9000, 0, 65535, INT_MAX)
        ),
    }


def _make_history_lines(rng: random.Random) -> list[dict]:
    upload_times = [
        datetime(2025, 1, 31, 23, 59, 59, 999999),
        *[datetime(2025, 2, 1)] * 2,
    ]
    upload_times += [datetime(2025, 3, 9, 2, 30), datetime(2025, 11, 2, 1, 30)]
    lines = [(9, datetime(2024, 12, 1), HEADER), (10, datetime(2025, 6, 1), HEADER)]
    for _ in range(500):
        event_time = datetime(2024, 3, 10) + timedelta(hours=rng.randrange(5))
        fields = [
            rng.choice(["None"] * 12 + ["", "holiday eve", "Holiday", " Feast"]),
            *rng.choices(
                ["280.5", "0", "-1.25", " 7 ", ".5", "5.", "1e3", "NaN", ""], k=4
            ),
            rng.choice(WEATHERS),
            rng.choice(["light rain"] * 12 + ['"light, cold"']),
            *_make_time_and_volume(rng, event_time),
        ]
        upload_idx = rng.randrange(len(upload_times))
        lines.append(
            (
                upload_idx,
                upload_times[upload_idx],
                _maybe_corrupt(rng, ",".join(fields)),
            )
        )
    lines += [
        (0, upload_times[0], text)
        for text in (HEADER, HEADER.upper(), "\N{BOM}" + HEADER)
    ]
    return [
        {
            "line_id": line_id,
            "file_id": file_id,
            "station_id": rng.choice(SENDERS),
            "uploaded_ts": uploaded_ts,
            "value": text,
        }
        for line_id, (file_id, uploaded_ts, text) in enumerate(lines)
    ]


def _make_wire_lines(
    rng: random.Random, id_column: str, count: int, nulls: bool
) -> list[dict]:
    rows = []
    for line_id in rng.sample(range(count), count):
        minute = datetime(2026, 3, 8, 1) + timedelta(minutes=rng.randrange(150))
        arrival = minute + timedelta(
            seconds=rng.choice([0, 0, 0, 5, 29]),
            microseconds=rng.choice([0, 0, 0, 1, -1]),
        )
        event_time = minute + timedelta(
            minutes=rng.choice([0, 0, -1, -10, 10, -11, 11, -200])
        )
        time_text, volume = _make_time_and_volume(rng, event_time)
        text = _maybe_corrupt(rng, f"{time_text},{rng.choice(WEATHERS)},{volume}")
        rows.append(
            {
                id_column: line_id,
                "station_id": rng.choice(SENDERS),
                "arrival_ts": arrival,
                "value": None if nulls and rng.random() < 0.02 else text,
            }
        )
    duplicates = [
        line | {id_column: count + i, "arrival_ts": rng.choice(rows)["arrival_ts"]}
        for i, line in enumerate(rng.choices(rows, k=count // 10))
    ]
    # Simulate a receiver clock reset, with arrivals around the initial watermark (the Unix epoch).
    clock_reset_rows = [
        {
            id_column: -i,
            "station_id": station_id,
            "arrival_ts": arrival,
            "value": "t,Fog,7000",
        }
        for i, (station_id, arrival) in enumerate(CLOCK_RESET_ARRIVALS, 1)
    ]
    return rows + duplicates + clock_reset_rows


def _make_time_and_volume(rng: random.Random, event_time: datetime) -> tuple[str, str]:
    time_text = rng.choice(EDGE_CASE_TIMES) if rng.random() < 0.2 else str(event_time)
    return time_text, rng.choice(
        EDGE_CASE_VOLUMES if rng.random() < 0.2 else GOOD_VOLUMES
    )


def _maybe_corrupt(rng: random.Random, line: str) -> str:
    corrupted_lines = [
        "",
        " \t",
        ",,",
        "# note",
        f"#{line}",
        f" #{line}",
        f"{line},,",
        f"{line},{'x' * 40_000}",
        line + line,
        line[: len(line) // 2],
        line.replace(",", ";"),
        line.rpartition(",")[0] + ",,x",
    ]
    return rng.choice(corrupted_lines) if rng.random() < 0.15 else line
