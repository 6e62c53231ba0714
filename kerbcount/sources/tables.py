"""The five input tables, each a Parquet file or folder at `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "feed_lines": "line_id bigint, station_id bigint, arrival_ts timestamp_ntz, value string",
    "history_lines": (
        "line_id bigint, file_id bigint, station_id bigint, uploaded_ts timestamp_ntz, value string"
    ),
    "manual_lines": "entry_id bigint, station_id bigint, arrival_ts timestamp_ntz, value string",
    "readings": (
        "station_id bigint, holiday string, temp double, rain_1h double, snow_1h double, "
        "clouds_all int, weather_main string, weather_description string, "
        "date_time timestamp_ntz, traffic_volume int"
    ),
    "stations": (
        "station_id bigint, station_name string, road string, district string, lanes int, "
        "next_station_id bigint"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema to skip schema inference."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
