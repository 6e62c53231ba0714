"""Test exact medians and median imputation of weather measures on synthetic data."""

import math
import random
import statistics

import pytest

from kerbcount.definitions import definition
from kerbcount.operators.histograms import exact_medians
from kerbcount.plans.conditions.repair import repair_measures, weather_measure_repair
from tests.support import assert_same_table, query, rows, count_shuffled_rows


@pytest.fixture(params=[0, 2, 1000], ids=["histograms", "mixed", "lists"])
def any_method(request, monkeypatch):
    patch_target = "kerbcount.operators.histograms._MAX_LISTED_ROWS"
    monkeypatch.setattr(patch_target, request.param, raising=False)


def test_medians_handle_null_keys_null_values_duplicates_and_extremes(
    spark, any_method
):
    rng = random.Random(7)
    groups = {
        None: [1.0, 1.0, 5.0, 9.0],
        -1: [None],
        -2: [None, None, None],
        -3: [-0.0],
        -4: [1.7e308, None],
        -5: [-math.inf, 0.1, 0.2, math.inf],
    }
    groups |= {
        key: rng.choices([None, 0.1, 0.7, 2.5, 40.0], k=key % 9 + 1)
        for key in range(90)
    }
    records = [(key, value, None) for key, values in groups.items() for value in values]
    df = spark.createDataFrame(records, "key int, temp double, clouds int")

    def compute_median(values):
        non_null_values = [value for value in values if value is not None]
        return (statistics.median(non_null_values) or 0.0) if non_null_values else None

    actual = rows(exact_medians(df, ["key"], ["temp", "clouds"]))
    expected = [(key, compute_median(values), None) for key, values in groups.items()]
    assert sorted(map(repr, actual)) == sorted(map(repr, expected))


def test_imputation_matches_sql_definition_for_each_median_method(
    spark, awkward_dir, any_method
):
    expected = query(awkward_dir, definition("weather_measure_repair"))
    assert_same_table(weather_measure_repair(spark, awkward_dir), expected)


def test_shuffles_small_groups_once_and_skewed_group_only_as_histogram(spark):
    df = spark.range(60_000, numPartitions=4).selectExpr(
        "if(id % 3 = 0, id, NULL) AS key", "id % 5 AS temp", "id % 7 AS clouds"
    )
    assert (
        20_000
        <= count_shuffled_rows(exact_medians(df, ["key"], ["temp", "clouds"]))
        < 20_100
    )


def test_shuffles_only_rows_that_need_imputation(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    stations_df = session.range(1000).selectExpr(
        "id AS station_id", "'North' AS district"
    )
    readings_df = stations_df.selectExpr(
        "station_id",
        "TIMESTAMP_NTZ '2024-01-01' AS date_time",
        "if(station_id < 10, 0D, 280D) AS temp",
        "0D AS rain_1h",
        "0D AS snow_1h",
        "40 AS clouds_all",
    )
    imputed_df = repair_measures(readings_df, stations_df)
    assert count_shuffled_rows(imputed_df) == 10 + 1
    assert rows(imputed_df.groupBy("repaired", "temp").count()) == [
        (0, 280.0, 990),
        (1, 280.0, 10),
    ]
