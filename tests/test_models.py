"""Tests for model accuracy on held-out data and for data leakage."""

import random
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import functions as F

from kerbcount.models import forecasts, shapes, volume
from kerbcount.models.incidents import incident_detection
from kerbcount.models.outages import impute_invalid_hours, impute_outage_hours
from kerbcount.sources.tables import read_table
from kerbcount.streaming.replay import Replay
from tests.support import NOON, as_pandas, feed_rows, run_sql, rows, write_tables

KEY = ["station_id", "hour_start"]


def plausible_hours(data_dir):
    return run_sql(
        data_dir,
        """SELECT station_id, date_trunc('hour', date_time) AS hour_start, hour_of_day,
            (sum(volume) // count(*))::BIGINT AS volume
        FROM station_counts WHERE volume BETWEEN 0 AND 20000 GROUP BY ALL""",
    )


def with_lagged_volume(hours, lag):
    """Inner join each test-year hour to the station's volume `lag` hours earlier."""
    shifted_start = hours.hour_start + timedelta(hours=lag)
    lagged = hours[KEY].assign(hour_start=shifted_start, before=hours.volume)
    return hours[hours.hour_start >= "2024"].merge(lagged)


def match(result, expected):
    """Join on all shared columns and assert that both sides have exactly the same rows."""
    joined = result.merge(expected)
    assert len(joined) == len(result) == len(expected) > 0
    return joined


def mean_absolute_error(test, column):
    return abs(test[column] - test.volume).mean(skipna=False)


def profile_error(train, test):
    means = train.groupby(["station_id", "hour_of_day"]).volume.mean().rename("usual")
    baseline = test.join(means, on=["station_id", "hour_of_day"]).usual.fillna(
        train.volume.mean()
    )
    return abs(baseline - test.volume).mean()


@pytest.fixture(params=["sample_dir", "medium_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_volume_model_beats_hourly_baseline_and_saves_metrics(
    spark, data_dir, tmp_path
):
    hours = plausible_hours(data_dir)
    result = as_pandas(volume.volume_model(spark, data_dir, str(tmp_path)))
    test = match(result, hours[hours.hour_start >= "2024"])
    model_mae = mean_absolute_error(test, "predicted_volume")
    baseline_mae = profile_error(hours[hours.hour_start < "2024"], test)
    assert model_mae <= 0.85 * baseline_mae
    metrics = spark.read.parquet(str(tmp_path / "errors")).first()
    assert tuple(metrics) == pytest.approx((len(test), model_mae, baseline_mae))
    assert not volume.VolumeModel.load(
        spark, str(tmp_path / "model")
    ).profiles.isEmpty()


def test_forecast_beats_previous_day_baseline(spark, data_dir):
    expected = with_lagged_volume(plausible_hours(data_dir), 24)
    test = match(as_pandas(forecasts.day_ahead_forecast(spark, data_dir)), expected)
    assert (test.previous_day_volume == test.before).all()
    assert mean_absolute_error(test, "forecast_volume") <= 0.9 * mean_absolute_error(
        test, "before"
    )


def test_monday_forecast_beats_sunday_baseline(spark, medium_dir):
    history_df = read_table(spark, medium_dir, "readings").where(
        F.col("date_time") < "2024-03-18"
    )
    result = as_pandas(forecasts.forecast_coming_day(history_df))
    assert (result.groupby("station_id").forecast_volume.count() == 24).all()
    test = result.merge(with_lagged_volume(plausible_hours(medium_dir), 24))
    assert set(test.hour_start.dt.day) == {18}
    assert mean_absolute_error(test, "forecast_volume") <= 0.5 * mean_absolute_error(
        test, "before"
    )


def test_models_handle_single_station_without_congestion(spark, tmp_path):
    readings = [
        {"station_id": 1, "date_time": datetime(2023, 12, 31) + timedelta(hours=hour)}
        | {"traffic_volume": 100}
        for hour in range(48)
    ]
    data_dir = write_tables(tmp_path, readings=readings)
    probabilities = forecasts.next_hour_congestion_model(spark, data_dir).select(
        "probability"
    )
    assert rows(probabilities) == [(0.0,)] * 24
    days = shapes.day_shape_clusters(spark, data_dir).select("cluster", "distance")
    assert rows(days) == [(0, 0.0)] * 2


def test_congestion_probability_beats_persistence_baseline(spark, data_dir, tmp_path):
    expected = with_lagged_volume(plausible_hours(data_dir), 1)
    result = as_pandas(
        forecasts.next_hour_congestion_model(spark, data_dir, str(tmp_path))
    )
    test = match(result, expected.assign(congested=expected.volume > 6000))
    assert test.probability.between(0, 1).all()
    baseline_brier_score = ((test.before > 6000) != test.congested).mean()
    assert (
        (test.probability - test.congested) ** 2
    ).mean() <= 0.7 * baseline_brier_score
    assert (
        LogisticRegressionModel.load(str(tmp_path / "model" / "classifier")).numFeatures
        == 2
    )


def test_stream_scoring_beats_network_baseline(spark, data_dir):
    expected = run_sql(
        data_dir,
        """SELECT line_id, volume, usual FROM feed_readings LEFT JOIN (
            SELECT hour(date_time) AS hour_of_day, avg(traffic_volume) AS usual
            FROM readings WHERE traffic_volume BETWEEN 0 AND 20000 GROUP BY ALL
        ) ON hour_of_day = hour(arrival_ts) WHERE volume BETWEEN 0 AND 20000""",
    )
    test = match(as_pandas(volume.stream_model_scoring(spark, data_dir)), expected)
    assert mean_absolute_error(test, "expected_volume") <= 0.7 * mean_absolute_error(
        test, "usual"
    )


def test_outage_imputation_beats_hourly_baseline(spark, data_dir):
    hours = plausible_hours(data_dir)
    is_held_out = (hours.station_id + hours.hour_start.dt.dayofyear) % 5 == 0
    readings = read_table(spark, data_dir, "readings")
    train_df = readings.where("(station_id + dayofyear(date_time)) % 5 > 0")
    result = as_pandas(
        impute_outage_hours(train_df, read_table(spark, data_dir, "stations"))
    )

    assert result.merge(hours[~is_held_out]).empty
    test = result.merge(hours[is_held_out])
    assert len(test) > 0.5 * is_held_out.sum()
    model_mae = mean_absolute_error(test, "estimated_volume")
    assert model_mae <= 0.7 * profile_error(hours[~is_held_out], test)


def test_imputes_outage_of_any_length_while_road_has_readings(spark, tmp_path):
    start = datetime(2024, 1, 1)
    hours = {1: [*range(100), *range(270, 300), 5000], 2: [*range(300), 5000]}
    readings = [
        {"station_id": station, "date_time": start + timedelta(hours=hour)}
        | {"traffic_volume": 65535 if (station, hour) == (2, 50) else 1000}
        for station in hours
        for hour in hours[station]
    ]
    stations = [{"station_id": station, "road": "A1"} for station in hours]
    data_dir = write_tables(tmp_path, readings=readings, stations=stations)
    tables = [read_table(spark, data_dir, name) for name in ("readings", "stations")]

    def make_expected_row(station, hour):
        return station, start + timedelta(hours=hour), pytest.approx(1000, rel=0.01)

    assert rows(impute_invalid_hours(*tables)) == [make_expected_row(2, 50)]
    outage_rows = [make_expected_row(1, hour) for hour in range(100, 270)]
    assert rows(impute_outage_hours(*tables)) == [
        *outage_rows,
        make_expected_row(2, 50),
    ]


@pytest.mark.parametrize(
    ("backtest", "column", "changed_from", "unchanged_until"),
    [
        (volume.backtest_volumes, "predicted_volume", "2024-01-01", "2025-01-01"),
        (forecasts.backtest_days, "forecast_volume", "2024-03-15", "2024-03-15 23:00"),
        (
            forecasts.backtest_congestion,
            "probability",
            "2024-03-15 08:00",
            "2024-03-15 08:00",
        ),
    ],
)
def test_future_volumes_do_not_leak_into_predictions(
    spark, sample_dir, tmp_path, backtest, column, changed_from, unchanged_until
):
    readings = read_table(spark, sample_dir, "readings")
    is_changed = (F.col("date_time") >= changed_from) & F.col("traffic_volume").between(
        0, 20000
    )
    altered = F.when(is_changed, 20000 - F.col("traffic_volume")).otherwise(
        F.col("traffic_volume")
    )

    def predict(df):
        result = backtest(df, str(tmp_path)).where(
            F.col("hour_start") <= unchanged_until
        )
        return [row[-1] for row in rows(result.select(*KEY, column))]

    original = predict(readings)
    assert original
    assert predict(readings.withColumn("traffic_volume", altered)) == pytest.approx(
        original
    )


def test_day_clusters_are_compact_and_saved(spark, data_dir, tmp_path):
    hours = plausible_hours(data_dir)
    days = hours.assign(count_date=hours.hour_start.dt.date).pivot(
        index=["station_id", "count_date"], columns="hour_of_day", values="volume"
    )
    days = days.dropna().assign(total_volume=days.sum(axis=1)).query("total_volume > 0")
    result = as_pandas(shapes.day_shape_clusters(spark, data_dir, str(tmp_path)))
    actual = match(result, days.reset_index())
    profiles = actual[list(range(24))].div(actual.total_volume, axis=0)
    centroids = profiles.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )

    assert list(centroids.index) == list(range(len(centroids))) and len(centroids) <= 6
    assert list(actual.distance) == pytest.approx(
        distances[actual.index, actual.cluster]
    )
    assert np.mean(distances.argmin(axis=1) == actual.cluster) >= 0.95
    assert (actual.distance**2).sum() <= 0.5 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()
    stored = as_pandas(spark.read.parquet(str(tmp_path / "clusters"))).sort_values(
        "cluster"
    )
    assert list(stored.days) == list(actual.groupby("cluster").size())
    assert np.stack(stored.mean_shape) == pytest.approx(centroids.to_numpy())


def test_similar_stations_approximate_exact_nearest_neighbours(spark, data_dir):
    means = (
        plausible_hours(data_dir)
        .pivot_table("volume", "station_id", "hour_of_day")
        .dropna()
    )
    profiles = means.div(means.sum(axis=1), axis=0)
    actual = rows(shapes.similar_stations(spark, data_dir))
    assert [row[:2] for row in actual] == [
        (s, rank) for s in profiles.index for rank in (1, 2, 3)
    ]
    for station, rank, neighbour, distance in actual:
        exact_distances = ((profiles - profiles.loc[station]) ** 2).sum(axis=1).drop(
            station
        ) ** 0.5
        assert distance == pytest.approx(exact_distances[neighbour])
        assert distance <= 1.2 * sorted(exact_distances)[rank - 1]


def test_distinguishes_incidents_from_sensor_faults_weather_and_area_wide_drops(
    spark, tmp_path
):
    # Synthetic network: every station carries 3000 vehicles an hour, and half that in snow.
    rng = random.Random(5)
    anomalies = {1: 0.3, 2: 0.0, 3: "stuck", 4: "garbled", 5: "snow", 99: 0.3}
    anomalies |= dict.fromkeys(range(20, 26), 0.4)
    registered = [*range(1, 13), *range(20, 26)]

    def sample_volume(weather):
        return int(3000 * (0.5 if weather == "Snow" else 1) * rng.uniform(0.95, 1.05))

    def make_line(station, minute):
        anomaly = anomalies.get(station, 1.0) if 120 <= minute < 150 else 1.0
        if isinstance(anomaly, float):
            recalibration = 0.5 if station == 6 else 1
            return f"t,Clear,{int(anomaly * recalibration * sample_volume('Clear'))}"
        faults = {"stuck": "t,Clear,2900", "garbled": "t,Clear,65535"}
        return faults.get(anomaly, f"t,Snow,{sample_volume('Snow')}")

    readings = [
        {
            "station_id": station,
            "date_time": datetime(2024, 1, 1) + timedelta(hours=hour),
            "weather_main": (weather := rng.choice(["Clear"] * 9 + ["Snow"])),
            "traffic_volume": sample_volume(weather),
        }
        for station in registered
        for hour in range(14 * 24)
    ]
    records = [
        (s, 60 * m, make_line(s, m)) for s in [*registered, 99] for m in range(180)
    ]
    data_dir = write_tables(
        tmp_path,
        readings=readings,
        stations=[
            {"station_id": s, "district": "Town" if s < 20 else "Coast"}
            for s in registered
        ],
        feed_lines=feed_rows(*records),
    )

    events = incident_detection(
        spark, data_dir, Replay(min_batches=4, restart_after=[3])
    )
    causes = {
        1: "blockage",
        2: "closure",
        3: "sensor_fault",
        4: "sensor_fault",
        5: "weather",
    }
    causes |= dict.fromkeys(range(20, 26), "area_wide") | {99: "blockage"}
    span = (NOON + timedelta(minutes=120), NOON + timedelta(minutes=150))
    assert rows(
        events.select("station_id", "cause", "is_incident", "start_ts", "end_ts")
    ) == [
        (station, cause, station in (1, 2, 99), *span)
        for station, cause in causes.items()
    ]


def test_handles_long_early_and_sparsely_sampled_incidents_and_small_districts(
    spark, tmp_path
):
    # Synthetic network: station -> (fraction of normal volume, start minute, end minute).
    anomalies = {1: (0.3, 120, 360), 2: (0, 120, 360), 3: (0.3, 0, 60), 4: (0, 0, 60)}
    anomalies |= {5: (0, 120, 360), 6: (0.3, 120, 160)}
    anomalies |= dict.fromkeys([20, 21, 22, 30, 31, 32], (0.4, 380, 400))
    districts = dict.fromkeys(range(1, 16), "Town") | dict.fromkeys(
        [20, 21, 22], "Hamlet"
    )
    districts |= dict.fromkeys([30, 31, 32])

    def to_csv(station, minute):
        fraction, start, end = anomalies.get(station, (1, 0, 0))
        return f"t,Clear,{int((3000 + minute % 7) * (fraction if start <= minute < end else 1))}"

    hours = [datetime(2024, 1, 4, hour) for hour in range(24)]
    raw = [
        (s, 60 * m, to_csv(s, m))
        for s in districts
        for m in range(0, 420, 10 if s == 6 else 2)
    ]
    data_dir = write_tables(
        tmp_path,
        readings=[
            {"station_id": station, "date_time": hour, "traffic_volume": 3000}
            for station in districts
            for hour in hours
        ],
        stations=[
            {
                "station_id": station,
                "district": name,
                "next_station_id": {2: 1, 5: 7}.get(station),
            }
            for station, name in districts.items()
        ],
        feed_lines=feed_rows(*raw),
    )
    causes = dict.fromkeys([1, 3, 6], "blockage") | {
        2: "closure",
        4: "closure",
        5: "sensor_fault",
    }
    events = incident_detection(spark, data_dir).select(
        "station_id", "cause", "start_ts", "end_ts"
    )
    assert rows(events) == [
        (
            station,
            causes.get(station, "area_wide"),
            *(NOON + timedelta(minutes=m) for m in span),
        )
        for station, (_, *span) in anomalies.items()
    ]
