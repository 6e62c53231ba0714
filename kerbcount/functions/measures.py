"""Expressions for averaging, comparing and classifying traffic volumes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Vehicles per hour. A road is congested strictly above the threshold; a count outside the
# plausible range indicates a sensor fault.
CONGESTION_THRESHOLD = 6000
MAX_PLAUSIBLE_VOLUME = 20_000

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def truncated_div(dividend: Column | str, divisor: Column | str) -> Column:
    """Divide integers, truncating toward zero, without the precision loss of a double."""
    return F.call_function("div", dividend, divisor)


def mean_of_totals(total: Column | str, record_count: Column | str) -> Column:
    """Compute the mean from a sum and a count, truncated toward zero; null if the count is zero."""
    return truncated_div(total, F.nullif(record_count, F.lit(0)))


def truncated_mean(volume: Column | str) -> Column:
    """Aggregate non-null volumes to their mean, truncated toward zero; null if there are none."""
    return truncated_div(F.sum(volume), F.greatest(F.count(volume), F.lit(1)))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient, or null if the denominator is not positive."""
    return F.when(denominator > 0, numerator / denominator)


def is_congested(
    volume_col: str = "volume", threshold: int = CONGESTION_THRESHOLD
) -> Column:
    """Check whether the volume is strictly above the threshold."""
    return F.col(volume_col) > threshold


def is_plausible(volume_col: str = "volume") -> Column:
    """Check whether the volume is between 0 and `MAX_PLAUSIBLE_VOLUME`, inclusive."""
    return F.col(volume_col).between(0, MAX_PLAUSIBLE_VOLUME)
