"""Parsers for history lines. They support batch and streaming, and preserve all other columns.

Lines are split on every comma, with no quote handling, and fields after the ninth are ignored.
There are two parsing modes. Reports use untrimmed fields, so a whitespace-padded volume is dropped
and a padded weather value is a distinct label. Ingest and replay trim every field.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.functions import text
from kerbcount.functions.messages import rejection_message

# The fields of a history line, in order.
FIELDS = (
    "holiday",
    "temp",
    "rain_1h",
    "snow_1h",
    "clouds_all",
    "weather_main",
    "weather_description",
    "date_time",
    "traffic_volume",
)


def is_header() -> Column:
    """Check whether `value` starts with the first field name, regardless of line number."""
    return F.col("value").startswith(FIELDS[0])


def drop_headers(lines: DataFrame) -> DataFrame:
    """Filter out header lines."""
    return lines.filter(~is_header())


def split_fields(lines: DataFrame) -> DataFrame:
    """Split each line into a `fields` array, which `field` accesses by name."""
    return lines.withColumn("fields", F.split("value", ",", len(FIELDS) + 1))


def field(name: str) -> Column:
    """Return an untrimmed field of a split line, or null if the line has too few fields."""
    return F.get("fields", FIELDS.index(name))


def report_volumes(lines: DataFrame) -> DataFrame:
    """Parse lines with a valid volume into `hour_label` (null if invalid), `weather`, `volume`."""
    labels = {
        "hour_label": text.hour_label(field("date_time")),
        "weather": field("weather_main"),
    }
    valid_lines = _with_volume(lines, padded=False).filter(F.col("volume").isNotNull())
    return valid_lines.withColumns(labels).drop("value", "fields")


def hour_volumes(lines: DataFrame) -> DataFrame:
    """Return `hour_label` and `volume` for every line that has both."""
    volumes = report_volumes(lines).withColumn(
        "hour_label", text.with_pushdown_barrier("hour_label")
    )
    return volumes.filter(F.col("hour_label").isNotNull()).drop("weather")


def weather_volumes(lines: DataFrame) -> DataFrame:
    """Return `weather` and `volume` for every line with a volume, even if its date is invalid."""
    return report_volumes(lines).drop("hour_label")


def parse_history(lines: DataFrame) -> DataFrame:
    """Parse lines with a volume into readings: trimmed `date_time` and `weather`, and `volume`."""
    trimmed_cols = {
        "date_time": text.trim(field("date_time")),
        "weather": text.trim(field("weather_main")),
    }
    readings = _with_volume(lines, padded=True).filter(F.col("volume").isNotNull())
    return readings.withColumns(trimmed_cols).drop("value", "fields")


def type_history(lines: DataFrame) -> DataFrame:
    """Parse each non-header line into nine typed columns, plus `observed_ts` and `error`.

    Unparseable measures and timestamps become null. Only a missing or invalid volume is an error.
    """
    trimmed_cols = {name: text.trim(field(name)) for name in FIELDS}
    error_message = rejection_message(
        F.col("value"), len(FIELDS), trimmed_cols["traffic_volume"]
    )
    typed_cols = trimmed_cols | {
        "temp": text.to_double(trimmed_cols["temp"]),
        "rain_1h": text.to_double(trimmed_cols["rain_1h"]),
        "snow_1h": text.to_double(trimmed_cols["snow_1h"]),
        "clouds_all": text.to_int(trimmed_cols["clouds_all"]),
        "traffic_volume": F.col("volume"),
        "observed_ts": text.to_timestamp(trimmed_cols["date_time"]),
        "error": F.when(F.col("volume").isNull(), error_message),
    }
    return (
        _with_volume(lines, padded=True)
        .withColumns(typed_cols)
        .drop("fields", "volume")
    )


def _with_volume(lines: DataFrame, padded: bool) -> DataFrame:
    volume = text.with_pushdown_barrier(text.to_int(field("traffic_volume"), padded))
    return split_fields(drop_headers(lines)).withColumn("volume", volume)
