"""Query plan tests that catch performance regressions small inputs would otherwise hide."""

import pytest
from pyspark.sql import functions as F

from kerbcount.catalog import jobs
from kerbcount.models.volume import VolumeModel
from kerbcount.session import query_settings
from kerbcount.sources.tables import read_table
from kerbcount.streaming.stations.congestion import find_spread
from kerbcount.streaming.stations.cooldown import SKEW_JOIN_CONF, Cooldown
from kerbcount.streaming.stations.deviation import find_deviations, store_baselines


@pytest.fixture
def plan_of(spark, sample_dir, capsys):
    def explain(name, run=False):
        result = jobs()[name](spark, sample_dir)
        if run:
            result.collect()
        result.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ["hourly_average", "weather_average", "micro_batches"])
def test_lines_are_split_once_and_partially_aggregated_before_shuffle(plan_of, name):
    plan = plan_of(name)
    assert plan.count("split(") == 1
    assert "partial_sum" in plan
    assert "Python" not in plan


def test_station_hours_use_column_pruning_and_predicate_pushdown(plan_of):
    plan = plan_of("rolling_volume")
    assert (
        "struct<station_id:bigint,date_time:timestamp_ntz,traffic_volume:int>" in plan
    )
    assert (
        "IsNotNull(station_id), IsNotNull(date_time), IsNotNull(traffic_volume)" in plan
    )


@pytest.mark.parametrize("name", ["running_average_by_batch", "neighbour_agreement"])
def test_shared_aggregate_reuses_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name, run=True)


@pytest.mark.parametrize(
    "name",
    ["congestion_threshold_sweep", "year_over_year_change", "weather_sensitivity"],
)
def test_plan_has_single_scan_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert plan.count("ReadSchema") == 1
    assert "Join" not in plan


def test_rank_limit_is_applied_before_shuffle(plan_of):
    assert "row_number(), 5, Partial" in plan_of("top_congested_stations")


def test_junction_join_is_partitioned_by_station_and_minute(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    stations = session.range(200).selectExpr(
        "id AS station_id", "id DIV 200 AS next_station_id"
    )
    minutes = stations.selectExpr("station_id", "explode(sequence(0L, 60)) AS minute")
    minutes = minutes.withColumns({"peak": F.lit(7000), "is_new": F.lit(True)})
    counts = (
        find_spread(minutes, stations, 10)
        .groupBy(F.spark_partition_id())
        .count()
        .collect()
    )
    partition_sizes = [row["count"] for row in counts]
    assert (
        sum(partition_sizes) == 199 * 60
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize("join", ["cooldown", "deviation", "scoring"])
def test_join_splits_skewed_station_partition(spark, sample_dir, tmp_path, join):
    session = spark.newSession()
    archive = read_table(session, sample_dir, "readings")
    readings = session.range(90_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 1000, id) AS station_id",
        "id AS line_id",
        "id AS at",
        "int(id) AS volume",
        "0 AS condition",
        "TIMESTAMP_NTZ '2026-01-01' + INTERVAL '0.001' SECOND * id AS arrival_ts",
    )
    if join == "cooldown":
        state = session.range(2000).selectExpr(
            "id station_id", "0L quiet_until", "0L suppressed"
        )
        joined = Cooldown().stretches(readings, state)
    elif join == "deviation":
        joined = find_deviations(
            readings, store_baselines(archive, str(tmp_path / "baselines"))
        )
    else:
        joined = VolumeModel.train_on_archive(archive, str(tmp_path)).score_readings(
            readings
        )

    skew_test_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with query_settings(
        session, skew_test_conf | (SKEW_JOIN_CONF if join == "cooldown" else {})
    ):
        joined.collect()
    assert "skew=true" in joined._jdf.queryExecution().executedPlan().toString()


def test_jobs_leave_session_conf_unchanged(spark, empty_dir):
    original_conf = spark.conf.getAll
    jobs()["stream_replay_dedup"](spark, empty_dir)
    assert spark.conf.getAll == original_conf
