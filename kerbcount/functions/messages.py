"""User-facing messages for the reports, the monitor and the validator."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Output formats. Downstream tools match on them, so whitespace is significant. Short values are
# padded, and long values are never truncated.
EXTREME_FORMAT = "%s  (avg = %d vehicles/hour)"
ALERT_FORMAT = (
    "+--------------------------------------+\n"
    "|       ** CONGESTION ALERT **         |\n"
    "+--------------------------------------+\n"
    "|  Time    : %-26s|\n"
    "|  Weather : %-26s|\n"
    "|  Volume  : %-26d|\n"
    "+--------------------------------------+"
)
AVERAGE_FORMAT = (
    "[STATS] Running Average Traffic : %d vehicles/hour  (total processed: %d records)"
)
WINDOW_HEADING_FORMAT = "[WEATHER] Traffic by condition (last %d s):"
WINDOW_ROW_FORMAT = "  %-20s -> %d vehicles"
FIELD_COUNT_ERROR_FORMAT = "Expected %d comma-separated fields, got %d in: %s"
VOLUME_ERROR_FORMAT = 'traffic_volume must be an integer, got: "%s"'


def alert_message() -> Column:
    """Format the boxed congestion alert from `date_time`, `weather` and `volume`."""
    return F.format_string(ALERT_FORMAT, "date_time", "weather", "volume")


def average_message() -> Column:
    """Format the running-average line from `avg_volume` and `records`."""
    return F.format_string(AVERAGE_FORMAT, "avg_volume", "records")


def window_message() -> Column:
    """Format one line of a weather window summary from `weather` and `total_volume`."""
    return F.format_string(WINDOW_ROW_FORMAT, "weather", "total_volume")


def rejection_message(
    line: Column, expected_fields: int, volume_field: Column
) -> Column:
    """Format the rejection reason for a line: too few fields, or a non-integer volume.

    Trailing empty fields are not counted.
    """
    trimmed_line = F.rtrim(line, F.lit(","))
    field_count = F.when(trimmed_line == "", 0).otherwise(
        F.size(F.split(trimmed_line, ","))
    )
    field_count_error = F.format_string(
        FIELD_COUNT_ERROR_FORMAT, F.lit(expected_fields), field_count, line
    )
    volume_error = F.format_string(VOLUME_ERROR_FORMAT, volume_field)
    return F.when(field_count < expected_fields, field_count_error).otherwise(
        volume_error
    )
