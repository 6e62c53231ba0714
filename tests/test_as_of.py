"""Test the as-of join against a brute-force reference and check its shuffles, on synthetic data."""

import random
from collections import Counter
from datetime import datetime, timedelta

import pytest

from kerbcount.operators.as_of import as_of_join
from kerbcount.plans.feed.manual import compare_with_sensors
from kerbcount.sources.storage import materialize
from tests.support import count_shuffled_rows


@pytest.mark.parametrize(
    ("tolerance", "slot_length"), [(0, 5), (3, 10), (25, 10), (40, 4)]
)
def test_handles_nulls_duplicates_ties_and_timestamps_around_epoch(
    spark, tolerance, slot_length
):
    rng = random.Random(8)
    tick = timedelta(microseconds=1)
    timestamps = [None] * 20 + [
        datetime(1970, 1, 1) + step * tick for step in range(-300, 300)
    ]

    def generate_rows(keys, count):
        records = [
            (rng.choice(keys), rng.choice(timestamps), i % 7) for i in range(count)
        ]
        return records + records[:20]

    def get_latest_value(key, time):
        if key is None or time is None:
            return None
        candidates = [
            (ts, value) for k, ts, value in right_rows if k == key and ts is not None
        ]
        matches = [
            (ts, value)
            for ts, value in candidates
            if time - tolerance * tick <= ts <= time
        ]
        return max(matches, default=(None, None))[1]

    left_rows = generate_rows([None, 3, 4, *[1] * 9, *[2] * 9], 400)
    right_rows = generate_rows([None, 2, 5, *[1] * 15, *[3] * 15], 900)
    schema = "key int, time timestamp_ntz"
    left_df = spark.createDataFrame(left_rows, f"{schema}, entry int")
    right_df = spark.createDataFrame(right_rows, f"{schema}, period int")
    joined_df = as_of_join(
        left_df, right_df, "key", "time", ["period"], tolerance, slot_length
    )
    expected = [
        (key, time, entry, get_latest_value(key, time))
        for key, time, entry in left_rows
    ]
    assert Counter(map(tuple, joined_df.collect())) == Counter(expected)


def lines(spark, id_column, num_rows, station_expr, seconds_expr):
    df = spark.range(num_rows, numPartitions=8).selectExpr(
        f"id AS {id_column}",
        f"{station_expr} AS station_id",
        f"TIMESTAMP_NTZ '2026-01-01' + INTERVAL '1' SECOND * ({seconds_expr}) AS arrival_ts",
        "concat('t,Clear,', id) AS value",
    )
    return materialize(df)


def test_shuffles_feed_once_without_broadcast(spark):
    feed_df = lines(spark, "line_id", 40_000, "id % 20", "2 * id")
    entries_df = lines(spark, "entry_id", 200, "id % 20", "400 * id")
    result_df = compare_with_sensors(entries_df, feed_df)
    assert count_shuffled_rows(result_df) < 1.1 * 40_000
    assert "Broadcast" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_skewed_station_uses_skew_join_without_row_explosion(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "8")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    feed_df = lines(session, "line_id", 90_000, "if(id % 3 = 0, 0, id)", "0")
    result_df = compare_with_sensors(
        lines(session, "entry_id", 600, "0L", "id"), feed_df
    )
    assert count_shuffled_rows(result_df) < 1.1 * 90_000
    assert "skew=true" in result_df._jdf.queryExecution().executedPlan().toString()
    assert [row.line_id for row in result_df.collect()] == [89_997] * 600
