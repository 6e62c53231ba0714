"""Network-level congestion: connected clusters and downstream bottlenecks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import CONGESTION_THRESHOLD
from kerbcount.operators.archive import road_links, station_hours, with_run_ids
from kerbcount.operators.components import connected_components
from kerbcount.operators.feed import congested
from kerbcount.operators.routes import summarize_routes
from kerbcount.sources.storage import materialize
from kerbcount.sources.tables import read_table


def find_clusters(
    hourly: DataFrame, stations: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> DataFrame:
    """Cluster congested hours that are consecutive at a station or coincide at adjacent stations.

    A window first merges each station's hours into episodes, which leaves a much smaller graph
    whose edges all follow road links.
    """
    runs = with_run_ids(congested(hourly, threshold)).groupBy("station_id", "run")
    episodes = runs.agg(
        F.min("hour").alias("first_hour"),
        F.max("hour").alias("last_hour"),
        F.max("volume").alias("peak_volume"),
    )
    # Materializing also keeps the nondeterministic ids from changing on recomputation.
    episodes = materialize(episodes.withColumn("node", F.monotonically_increasing_id()))

    hour = F.explode(F.sequence("first_hour", "last_hour")).alias("hour")
    linked = episodes.join(road_links(stations), "station_id")
    upstream = linked.select(
        F.col("node").alias("a"), F.col("next_station_id").alias("at"), hour
    )
    downstream = episodes.select(
        F.col("node").alias("b"), F.col("station_id").alias("at"), hour
    )
    # Force a sort-merge join: Spark's size estimate ignores the explode and may trigger a broadcast.
    edges = (
        upstream.join(downstream.hint("merge"), ["at", "hour"])
        .select("a", "b")
        .distinct()
    )

    labelled = episodes.join(connected_components(edges), "node", "left")
    clusters = labelled.groupBy(F.coalesce("component", "node").alias("cluster")).agg(
        F.min_by("station_id", F.struct("first_hour", "station_id")).alias(
            "origin_station_id"
        ),
        clock.hour_start(F.min("first_hour")).alias("cluster_start"),
        clock.hour_start(F.max("last_hour") + 1).alias("cluster_end"),
        F.sum(F.col("last_hour") - F.col("first_hour") + 1).alias("cells"),
        F.count_distinct("station_id").alias("station_count"),
        F.max("peak_volume").alias("peak_volume"),
    )
    return clusters.drop("cluster")


def find_bottlenecks(
    hourly: DataFrame, stations: DataFrame, threshold: int = CONGESTION_THRESHOLD
) -> DataFrame:
    """Find the station with the most congested hours on each station's downstream route."""
    scores = congested(hourly, threshold).groupBy("station_id").count()
    nodes = stations.join(scores, "station_id", "left").select(
        F.col("station_id").alias("node"),
        F.col("next_station_id").alias("next"),
        F.coalesce("count", F.lit(0)).alias("score"),
    )
    return summarize_routes(nodes).withColumnsRenamed(
        {
            "node": "station_id",
            "route_length": "route_stations",
            "best_node": "bottleneck_station_id",
            "best_score": "congested_hours",
        }
    )


def congestion_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group congested hours that are adjacent in time or on the road into network-wide events."""
    hourly = station_hours(read_table(spark, data_dir, "readings"))
    return find_clusters(hourly, read_table(spark, data_dir, "stations"))


def downstream_bottleneck(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the most frequently congested station on each station's downstream route."""
    hourly = station_hours(read_table(spark, data_dir, "readings"))
    return find_bottlenecks(hourly, read_table(spark, data_dir, "stations"))
