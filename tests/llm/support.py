"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
        ("n_chars", pa.int64()),
    ]
)
LABEL_SCHEMA = pa.schema(
    [("doc_id", pa.int64()), ("quality", pa.int32()), ("toxic", pa.int32())]
)

# Column names that the operators use themselves, plus one that requires quoting.
CONFLICTING_COLUMNS = (
    "doc variant data start end node anchor spans removed Size taken ids packed others kept "
    "license p_toxic evidence words stratum _doc_0 _spans_0 _record_0 _own_0 a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two words",
    "ÄÖ İ ß 😀 a b c d \x00 e\x1cf",
]


def prose(seed: object, num_words: int) -> str:
    """Generate random words varied enough to avoid accidental n-gram overlap between texts."""
    rng = random.Random(str(seed))
    words = (rng.choices("abcdeéfgh", k=rng.randint(2, 7)) for _ in range(num_words))
    return " ".join(map("".join, words))


def document_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, text, lang, source) rows. Trailing fields are optional."""
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )


def corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return spark.createDataFrame(document_table(rows))


def label_table(rows: Iterable[tuple]) -> pa.Table:
    """Build an Arrow table from (doc_id, quality, toxic) rows."""
    return pa.Table.from_pylist(
        [dict(zip(LABEL_SCHEMA.names, row)) for row in rows], LABEL_SCHEMA
    )


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("mine")))


def assert_columns_preserved(result: DataFrame, output_columns: Iterable[str]) -> None:
    """Assert that conflicting columns are unchanged, except for the operator's declared outputs."""
    preserved = [
        name for name in CONFLICTING_COLUMNS if name.lower() not in output_columns
    ]
    assert len({name.lower() for name in result.columns}) == len(result.columns)
    assert set(result.select([f"`{name}`" for name in preserved]).first()) == {"mine"}


def edge_case_rows(first_id: int) -> list[tuple]:
    """Return edge-case texts, a duplicate row, two texts sharing an id, and rows with null ids."""
    shared_text = prose("shared", 60)
    rows = [(first_id + 3 + i, text) for i, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [(first_id, prose("twice", 70))] * 2
    rows += [
        (first_id + 1, f"{prose(seed, 30)} {shared_text}") for seed in ("left", "right")
    ]
    return [*rows, (None, shared_text), (None, prose("nameless", 50)), (None, None)]


def sorted_rows(rows: Iterable) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{row} for row in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for row in merged:
                components[row] = merged
    return [
        min((ids[r] for r in component if ids[r] is not None), default=None)
        for component in components
    ]


def query_documents(data_dir: str, sql: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(sql).to_arrow_table()


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
