"""Build input tables, query them with DuckDB, and compare results."""

from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from kerbcount.definitions import with_shared_ctes
from kerbcount.sources.tables import SCHEMAS

NOON = datetime(2026, 1, 1, 12)
HEADER = (
    "holiday,temp,rain_1h,snow_1h,clouds_all,weather_main,weather_description,date_time,"
    "traffic_volume"
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to a folder. Missing tables are empty and missing fields are null."""
    folder.mkdir(exist_ok=True)
    for name, ddl in SCHEMAS.items():
        fields = [column.split() for column in ddl.split(",")]
        schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
        table = pa.Table.from_pylist(tables.get(name, []), schema)
        # Parquet min/max statistics exclude NaN, which makes DuckDB's range checks unreliable.
        pq.write_table(table, folder / f"{name}.parquet", write_statistics=False)
    return str(folder)


def feed_rows(*lines: tuple[int | None, float, str | None]) -> list[dict]:
    """Build `feed_lines` rows from (station ID, seconds after noon, text). Line IDs start at 1."""
    return [
        {
            "line_id": line_id,
            "station_id": station_id,
            "arrival_ts": NOON + timedelta(seconds=seconds),
            "value": text,
        }
        for line_id, (station_id, seconds, text) in enumerate(lines, 1)
    ]


def history_line(weather: str, date_time: object, volume: object) -> str:
    """Build a history CSV line with placeholder values in the fields that the reports ignore."""
    return f"None,280,0,0,1,{weather},d,{date_time},{volume}"


def query(data_dir: str, sql: str) -> pa.Table:
    """Run a self-contained SQL statement over the input tables in DuckDB."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_sql(data_dir: str, sql: str) -> pd.DataFrame:
    """Run a SQL statement that may reference the shared CTEs, such as `station_hours`."""
    return query(data_dir, with_shared_ctes(sql)).to_pandas()


def as_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Return all rows as tuples, sorted by the non-float columns with nulls first."""
    table = _as_arrow(result)
    key_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    records = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        records, key=lambda row: [(row[i] is not None, row[i]) for i in key_indices]
    )


def assert_same_table(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual = _as_arrow(result)
    assert actual.column_names == expected.column_names
    assert [t.id for t in actual.schema.types] == [t.id for t in expected.schema.types]
    assert rows(actual) == [tuple(map(_approx_if_float, row)) for row in rows(expected)]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute the DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_writes(plan) -> int:
        if plan.nodeName().endswith("QueryStage"):
            return sum_shuffle_writes(plan.plan())
        metric = plan.metrics().get("shuffleRecordsWritten")
        children = plan.children()
        count = metric.get().value() if metric.isDefined() else 0
        return count + sum(
            sum_shuffle_writes(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_writes(df._jdf.queryExecution().executedPlan().executedPlan())


def read_folder_text(folder: Path) -> str:
    """Return the concatenated text of all part files under a folder, sorted by path."""
    return "".join(
        path.read_text(encoding="utf-8") for path in sorted(folder.rglob("part-*"))
    )


def _as_arrow(result: DataFrame | pa.Table) -> pa.Table:
    return result.toArrow() if isinstance(result, DataFrame) else result


def _approx_if_float(value: object) -> object:
    return (
        pytest.approx(value, abs=1e-9, rel=1e-9) if isinstance(value, float) else value
    )
