"""Test approximate jobs against their error bounds and model fits against reference results."""

import numpy as np
import pandas as pd
import pytest

from kerbcount.plans.conditions.factors import volume_factor_fit
from kerbcount.plans.conditions.sensitivity import weather_sensitivity
from kerbcount.plans.feed.distinct import approx_distinct_readings
from kerbcount.plans.volumes.profiles import approx_volume_percentiles
from kerbcount.streaming.feed.health import stream_approx_percentiles
from kerbcount.streaming.replay import Replay
from kerbcount.streaming.stations.status import approx_top_alerting_stations
from tests.support import as_pandas, feed_rows, run_sql, rows, write_tables


@pytest.fixture(params=["awkward_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_percentiles(result, groups, percentiles):
    assert len(result) == len(groups)
    for row in result.merge(groups, how="outer").itertuples():
        estimates = [getattr(row, f"p{percentile}") for percentile in percentiles]
        assert row.records == len(row.volumes)
        assert estimates == sorted(estimates)
        for percentile, estimate in zip(percentiles, estimates):
            assert estimate in row.volumes
            assert 100 * np.mean(row.volumes < estimate) <= percentile + 0.5
            assert 100 * np.mean(row.volumes <= estimate) >= percentile - 0.5


def test_batch_percentiles_within_error_bounds(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT hour(date_time) AS hour_of_day, weather_main AS weather,
            list(traffic_volume) AS volumes
        FROM readings WHERE date_time IS NOT NULL AND traffic_volume IS NOT NULL GROUP BY ALL""",
    )
    assert_percentiles(
        as_pandas(approx_volume_percentiles(spark, data_dir)), groups, [50, 85, 99]
    )


def test_streaming_percentiles_within_error_bounds(spark, data_dir):
    groups = run_sql(
        data_dir,
        """SELECT time_bucket(INTERVAL 15 MINUTE, arrival_ts) AS period_start,
            (sum(volume) // count(*))::BIGINT AS avg_volume, list(volume) AS volumes
        FROM feed_readings GROUP BY ALL""",
    )
    result = stream_approx_percentiles(spark, data_dir, Replay(restart_after=[1]))
    assert_percentiles(as_pandas(result), groups, [50, 95])


def test_distinct_counts_within_error_bounds(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT grain, CASE grain WHEN 'hour' THEN date_trunc('hour', arrival_ts)
                WHEN 'day' THEN date_trunc('day', arrival_ts) END AS period_start,
            count(*) AS records, count(DISTINCT station_id) AS true_stations,
            count(DISTINCT (station_id, date_time, weather, volume)) AS true_readings
        FROM (SELECT *, unnest(['hour', 'day', 'all']) AS grain FROM feed_readings) GROUP BY ALL""",
    )
    result = as_pandas(approx_distinct_readings(spark, data_dir))
    merged = result.merge(expected)
    assert len(merged) == len(result) == len(expected)
    for metric in ("readings", "stations"):
        exact = merged[f"true_{metric}"]
        assert (
            abs(merged[f"distinct_{metric}"] - exact) <= np.maximum(2, 0.05 * exact)
        ).all()


def test_distinct_counts_deduplicate_readings_and_exclude_null_station(spark, tmp_path):
    lines = feed_rows((None, 0, "t,Fog,7"), (None, 3600, " t,Fog,+07"))
    result = approx_distinct_readings(spark, write_tables(tmp_path, feed_lines=lines))
    assert rows(result.drop("period_start")) == [
        ("all", 2, 1, 0),
        ("day", 2, 1, 0),
        ("hour", 1, 1, 0),
        ("hour", 1, 1, 0),
    ]


def assert_top_alerting(spark, data_dir):
    alerts = run_sql(
        data_dir, "FROM feed_readings WHERE volume > 6000 AND station_id IS NOT NULL"
    )
    exact_counts = alerts.station_id.value_counts()
    total = len(alerts)
    actual = rows(
        approx_top_alerting_stations(spark, data_dir, Replay(restart_after=[1]))
    )
    assert set(exact_counts[exact_counts > 0.002 * total].index) <= {
        row[0] for row in actual
    }
    for station_id, estimate, total_alerts in actual:
        assert total_alerts == total
        assert (
            exact_counts[station_id]
            >= 0.001 * total
            >= abs(estimate - exact_counts[station_id])
        )


def test_top_alerting_stations(spark, data_dir):
    assert_top_alerting(spark, data_dir)


def test_top_alerting_stations_with_more_stations_than_counters(spark, tmp_path):
    station_ids = [
        *range(1000, 61_000),
        *np.repeat(range(40), range(10, 410, 10)),
        *[99] * 30_000,
    ]
    np.random.default_rng(4).shuffle(station_ids)
    lines = feed_rows(
        *[(station_id, i, "t,Fog,7000") for i, station_id in enumerate(station_ids)]
    )
    assert_top_alerting(spark, write_tables(tmp_path, feed_lines=lines))


def test_factors_match_fit_on_unaggregated_readings(spark, data_dir):
    readings = run_sql(
        data_dir,
        """SELECT station_id::VARCHAR AS station, hour_of_day::VARCHAR AS hour,
            weekday::VARCHAR AS weekday, weather_main AS weather, volume
        FROM station_counts WHERE weather_main IS NOT NULL AND volume BETWEEN 1 AND 20000""",
    )
    dimensions = ["station", "hour", "weekday", "weather"]
    factors = pd.DataFrame(1.0, readings.index, dimensions)
    for dim in dimensions * 10:
        denominator = (
            factors.drop(columns=dim)
            .prod(axis=1)
            .groupby(readings[dim])
            .transform("sum")
        )
        factors[dim] = (
            readings.volume.groupby(readings[dim]).transform("sum") / denominator
        )
    expected = [
        (dim, label, len(group), pytest.approx(group.iloc[0], rel=1e-9))
        for dim in sorted(dimensions)
        for label, group in factors[dim].groupby(readings[dim])
    ]
    assert rows(volume_factor_fit(spark, data_dir)) == expected


def test_sensitivity_matches_numpy_ridge_regression(spark, data_dir):
    readings = run_sql(
        data_dir,
        """SELECT station_id, 1.0::DOUBLE AS one, temp - 273.15 AS t, rain_1h, snow_1h, clouds_all,
            volume - avg(volume) OVER (PARTITION BY station_id, hour_of_day, is_weekend) AS residual
        FROM station_counts
        WHERE volume BETWEEN 0 AND 20000 AND temp BETWEEN 200 AND 340 AND NOT isnan(temp)
            AND rain_1h BETWEEN 0 AND 500 AND snow_1h BETWEEN 0 AND 500
            AND clouds_all BETWEEN 0 AND 100""",
    )
    expected = []
    for station_id, group in readings.groupby("station_id"):
        design_matrix = np.vstack([group.iloc[:, 1:6], np.eye(5)[1:]])
        coef = np.linalg.lstsq(design_matrix, [*group.residual, 0, 0, 0, 0])[0]
        if len(group) >= 100:
            expected.append(
                (station_id, len(group), *[pytest.approx(c, 1e-7, 1e-7) for c in coef])
            )
    assert rows(weather_sensitivity(spark, data_dir)) == expected
