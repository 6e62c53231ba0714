"""Strict parsers for the fields of a text line.

Each returns null for invalid input, so a malformed line can never fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sensors pad fields with tabs and control characters as well as with spaces.
PADDING = "".join(chr(code) for code in range(0x21))

_INTEGER = r"\A[+-]?[0-9]+\z"
_PADDED_INTEGER = r"\A[\x00-\x20]*[+-]?[0-9]+[\x00-\x20]*\z"
_DECIMAL = r"\A[+-]?[0-9]+(\.[0-9]+)?\z"
_DATE_TIME = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"
)


def trim(text: Column) -> Column:
    """Strip leading and trailing characters from U+0000 through U+0020.

    Nearly all values are clean, and checking the first and last byte is much cheaper than trimming.
    """
    is_clean = (text >= "!") & (F.substring(text.cast("binary"), -1, 1) >= F.lit(b"!"))
    return F.when(is_clean, text).otherwise(F.btrim(text, F.lit(PADDING)))


def to_int(text: Column, padded: bool = False) -> Column:
    """Parse an optional sign and ASCII digits as a 32-bit int; `padded` allows outer padding."""
    return F.when(
        text.rlike(_PADDED_INTEGER if padded else _INTEGER), text.try_cast("int")
    )


def to_double(text: Column) -> Column:
    """Parse a plain decimal: no exponent or NaN, and digits on both sides of any decimal point."""
    return F.when(text.rlike(_DECIMAL), text.try_cast("double"))


def to_timestamp(text: Column) -> Column:
    """Parse a valid timestamp in the exact format yyyy-MM-dd HH:mm:ss."""
    return F.when(text.rlike(_DATE_TIME), text.try_cast("timestamp_ntz"))


def hour_label(date_time: Column | str) -> Column:
    """Extract the two-digit hour of a timestamp string. There is no range check, so "99" passes."""
    digits = F.substring(date_time, 12, 2)
    return F.when(digits.rlike(r"\A[0-9]{2}\z"), digits)


def with_pushdown_barrier(value: Column | str) -> Column:
    """Block predicate pushdown so downstream filters do not recompute `value`.

    Spark inlines a column's expression into any filter on it, which would split and match every
    line several times. It does not push filters through a generator, even a single-row one.
    """
    return F.explode(F.array(value))
