"""Cluster and compare daily traffic shapes: the fraction of a day's volume in each hour."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.functions import clock
from kerbcount.functions.measures import is_plausible
from kerbcount.operators.archive import station_hours
from kerbcount.operators.nearest import nearest_neighbours
from kerbcount.session import bounded_tasks
from kerbcount.sources.storage import materialize, store, work_folder
from kerbcount.sources.tables import read_table

NUM_DAY_CLUSTERS = 6
NUM_SIMILAR_STATIONS = 3


def day_shapes(readings: DataFrame) -> DataFrame:
    """Return the `total_volume` and `shape` per `station_id` and complete `count_date`."""
    hours = _plausible_hours(readings).withColumn("count_date", clock.date_of("hour"))
    return _compute_shapes(hours, "station_id", "count_date")


def compute_station_shapes(readings: DataFrame) -> DataFrame:
    """Return the average day's `shape` for each `station_id` with data for all 24 hours."""
    hours = _plausible_hours(readings).groupBy("station_id", "hour_of_day")
    return _compute_shapes(hours.agg(F.avg("volume").alias("volume")), "station_id")


def cluster_days(
    readings: DataFrame, output: str, num_clusters: int = NUM_DAY_CLUSTERS
) -> DataFrame:
    """Assign each station-day a k-means `cluster` and compute its `distance` from the centroid.

    The `mean_shape` and size of each cluster are written to the table `clusters` under `output`.
    """
    with bounded_tasks(readings):
        shapes = materialize(day_shapes(readings))
    days = _assign_clusters(shapes, num_clusters)
    mean_shape = F.array(*[F.avg(F.col("shape")[hour]) for hour in range(24)])
    clusters = days.groupBy("cluster").agg(
        F.count("*").alias("days"), mean_shape.alias("mean_shape")
    )
    centroids = np.zeros((num_clusters, 24))
    for cluster in store(clusters, f"{output}/clusters", "overwrite").collect():
        centroids[cluster.cluster] = cluster.mean_shape

    centroid = F.array(*map(F.lit, centroids))[F.col("cluster")]
    offsets = [F.col("shape")[hour] - centroid[hour] for hour in range(24)]
    distance = F.sqrt(sum(offset**2 for offset in offsets)).alias("distance")
    return days.select("station_id", "count_date", "total_volume", "cluster", distance)


def find_similar_stations(
    readings: DataFrame, k: int = NUM_SIMILAR_STATIONS
) -> DataFrame:
    """Find each station's `k` nearest neighbours by the shape of its average day."""
    points = (
        compute_station_shapes(readings)
        .select("station_id", "shape")
        .toDF("id", "vector")
    )
    return nearest_neighbours(points, k).withColumnsRenamed(
        {"id": "station_id", "other": "similar_station_id"}
    )


def _assign_clusters(days: DataFrame, num_clusters: int) -> DataFrame:
    """Add a `cluster` column. Spark's k-means fails with fewer than two distinct shapes."""
    first_row = days.select("shape").first()
    if (
        first_row is None
        or days.filter(F.col("shape") != F.lit(first_row.shape)).isEmpty()
    ):
        return days.withColumn("cluster", F.lit(0))
    points = days.withColumn("features", array_to_vector("shape"))
    kmeans = KMeans(
        k=num_clusters, predictionCol="cluster", maxIter=100, tol=2e-4, seed=1
    )
    return kmeans.fit(points).transform(points).drop("features")


def _plausible_hours(readings: DataFrame) -> DataFrame:
    hours = station_hours(readings.filter(is_plausible("traffic_volume")))
    return hours.withColumn("hour_of_day", clock.hour_of_day("hour"))


def _compute_shapes(hours: DataFrame, *keys: str) -> DataFrame:
    def volume_fraction(hour: int) -> Column:
        volume = F.sum(F.when(F.col("hour_of_day") == hour, F.col("volume")))
        return F.try_divide(volume, F.sum("volume"))

    days = hours.groupBy(*keys).agg(
        F.count("*").alias("hours"),
        F.sum("volume").alias("total_volume"),
        F.array(*map(volume_fraction, range(24))).alias("shape"),
    )
    return days.filter((F.col("hours") == 24) & (F.col("total_volume") > 0)).drop(
        "hours"
    )


def day_shape_clusters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster station-days into traffic patterns, such as commute and leisure."""
    readings = read_table(spark, data_dir, "readings")
    return cluster_days(readings, output or work_folder(spark, "day_shapes"))


def similar_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each station's three closest matches by daily shape, as fallbacks if it fails."""
    return find_similar_stations(read_table(spark, data_dir, "readings"))
