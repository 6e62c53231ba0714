"""Column expressions for text. A word is a run of characters other than ASCII whitespace."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Matches the same words as Python's `bytes.split()` on UTF-8 encoded text.
WORD = r"[^\x20\x09-\x0D]+"


def text_or_empty(col_name: str = "text") -> Column:
    """Cast the column to string, replacing null with an empty string."""
    return F.coalesce(F.col(col_name).cast("string"), F.lit(""))


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return text_or_empty().cast("binary")


def words(text: Column) -> Column:
    """Split text into words, in order and without normalisation."""
    return F.regexp_extract_all(text, F.lit(WORD), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for use in `body`. Spark lacks subexpression elimination in lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def total_length(spans: Column) -> Column:
    """Sum the lengths of an array of (`start`, `end`) spans."""
    zero = F.lit(0).cast("long")
    return F.aggregate(spans, zero, lambda acc, span: acc + span["end"] - span["start"])
