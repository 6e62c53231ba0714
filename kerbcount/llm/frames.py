"""Build document keys, join results back to documents, and materialize intermediate tables."""

import itertools
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.expressions import let, text_bytes
from kerbcount.sources.storage import materialize

# Composite key: the document id, plus a content hash to distinguish texts that share an id.
KEY = ["doc", "variant"]

_NULL_ID_SENTINEL = 2**63 - 1
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_key() -> dict[str, Column]:
    """Return the `KEY` expressions for a document row. Null ids sort last."""
    return {
        "doc": F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL)),
        "variant": F.xxhash64(text_bytes()),
    }


def doc_id_from_key(col_name: str) -> Column:
    """Recover the original `doc_id` from the first `KEY` column."""
    return F.nullif(F.col(col_name), F.lit(_NULL_ID_SENTINEL))


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each column to its name in the mapping."""
    return [column.alias(name) for name, column in columns.items()]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select the `KEY` columns and the UTF-8 encoded text as `data`."""
    return docs.select(*alias_columns(text_key()), text_bytes().alias("data"))


def unique_column_name(df: DataFrame, prefix: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing = {name.lower() for name in df.columns}
    candidates = (f"_{prefix}_{i}" for i in itertools.count())
    return next(name for name in candidates if name not in existing)


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns of the same name."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_col)
    fields = df.schema[temp_col].dataType.names
    return df.withColumns({field: F.col(temp_col)[field] for field in fields}).drop(
        temp_col
    )


def merge_overlapping_spans(spans: DataFrame, keys: Sequence[str] = KEY) -> DataFrame:
    """Merge overlapping or adjacent (`start`, `end`) rows into a sorted `spans` array per key."""

    def merge(starts: Column, ends: Column) -> Column:
        # With starts and ends sorted independently, a start beyond the previous end marks a gap.
        merged_starts = F.filter(
            starts, lambda start, i: (i == 0) | (start > F.get(ends, i - 1))
        )
        merged_ends = F.filter(
            ends, lambda end, i: F.nvl(F.get(starts, i + 1) > end, F.lit(True))
        )
        return F.zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: F.struct(a.alias("start"), b.alias("end")),
        )

    grouped = spans.groupBy(*keys).agg(
        F.collect_set(F.struct("start", "end")).alias("spans")
    )
    starts = F.sort_array("spans.start")
    ends = F.sort_array("spans.end")
    return grouped.withColumn(
        "spans", let(starts, lambda a: let(ends, lambda b: merge(a, b)))
    )


def rewrite_spans(
    docs: DataFrame, spans: DataFrame, rewrite: Callable[[Column], Column]
) -> DataFrame:
    """Apply `rewrite` to each document's merged spans and add the resulting fields as columns.

    `spans` has the `KEY` columns, `start` and `end`. A text's span count is bounded by its length.
    """
    join_keys = {
        unique_column_name(docs, name): column for name, column in text_key().items()
    }
    spans_col = unique_column_name(docs, "spans")
    joined = docs.withColumns(join_keys).join(
        merge_overlapping_spans(spans).toDF(*join_keys, spans_col),
        list(join_keys),
        "left",
    )
    return with_struct_fields(joined, rewrite(F.coalesce(spans_col, F.array()))).drop(
        *join_keys, spans_col
    )


def materialize_and_clean_shuffle(
    df: DataFrame, folder: str | None = None
) -> DataFrame:
    """Materialize `df` to the shared folder and clean up the shuffle files that produced it.

    Materialize aggregates before joining them back to their input: Spark can split a skewed join
    key only if neither side is aggregated in the same stage as the join.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(df, folder)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)
