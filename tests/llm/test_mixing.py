"""Tests for proportional allocation and source mixing."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbcount.llm.mixing import (
    allocate_capped_shares,
    build_mixed_documents,
    plan_mix,
    allocate_sainte_lague,
)
from kerbcount.llm.queries import production_mix, source_mix
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    sorted_rows,
    with_conflicting_columns,
)


def numbered_words(doc_id, count):
    return " ".join(f"{doc_id}:{i}" for i in range(count))


@given(
    st.lists(st.integers(0, 30), min_size=1, max_size=8).filter(any), st.integers(0, 60)
)
def test_sainte_lague_matches_iterative_highest_quotient_allocation(weights, total):
    expected = [0] * len(weights)
    for _ in range(total):
        expected[
            max(
                range(len(weights)),
                key=lambda i: Fraction(weights[i], 2 * expected[i] + 1),
            )
        ] += 1
    assert allocate_sainte_lague(weights, total) == expected


def test_sainte_lague_scales_to_large_totals():
    assert allocate_sainte_lague([5, 2, 1], 8 * 10**12 + 1) == [
        5 * 10**12 + 1,
        2 * 10**12,
        10**12,
    ]


def test_redistributes_excess_until_no_share_exceeds_its_cap():
    weights = list(map(Fraction, [5, 2, 1, 0]))
    assert allocate_capped_shares(Fraction(160), weights, [20, 80, 1000, 50]) == [
        20,
        80,
        60,
        0,
    ]
    assert allocate_capped_shares(Fraction(160), weights, [1, 2, 3, 50]) == [1, 2, 3, 0]


def test_sources_are_weighted_in_code_point_order_with_null_last(spark):
    sizes = {"Z": 100, "a": 1000, "～": 1000, "😀": 1000, None: 1000}
    rows = [
        (i, "w " * size, "en", source) for i, (source, size) in enumerate(sizes.items())
    ]
    plan_rows = production_mix(corpus(spark, rows)).orderBy("doc_id").collect()
    assert [row.target for row in plan_rows] == [200, 1580, 790, 2000, 1580]
    assert [row.taken for row in plan_rows] == [200, 1580, 790, 2000, 1580]


def test_samples_words_evenly_regardless_of_partitioning(spark):
    sources = ["hot"] * 300 + ["small"] * 40 + ["unwanted"] * 10
    rows = [
        (i, numbered_words(i, 20 + i % 50), "en", name)
        for i, name in enumerate(sources)
    ]
    docs_df = corpus(spark, [*rows, (350, numbered_words(350, 30_000), "en", "hot")])

    def build_plan(df, seed=0):
        return plan_mix(df, {"hot": 1, "small": 1}, 0.5, 2, shard_words=2000, seed=seed)

    plan_df = build_plan(docs_df)
    spans = sorted_rows(plan_df.select("doc_id", "spans").collect())
    assert spans == sorted_rows(
        build_plan(docs_df.repartition(5)).select("doc_id", "spans").collect()
    )
    assert spans != sorted_rows(
        build_plan(docs_df, seed=1).select("doc_id", "spans").collect()
    )

    word_counts = {name: Counter() for name in sources}
    for row in build_mixed_documents(plan_df).collect():
        word_counts[row.source].update(row.text.split())
    totals = plan_df.groupBy("source", "target").sum("taken").collect()
    for source, target, taken in totals:
        assert taken == word_counts[source].total() == pytest.approx(target, rel=0.002)
    assert [max(counts.values(), default=0) for counts in word_counts.values()] == [
        1,
        2,
        0,
    ]


def test_handles_edge_case_rows(spark):
    rows = edge_case_rows(0)
    plan_df = plan_mix(
        with_conflicting_columns(corpus(spark, rows)), {None: 1, "absent": 1}, 5, 2
    )
    sizes = [(doc_id, len((text or "").encode().split())) for doc_id, text in rows]
    expected = [(doc_id, size, 2 * size) for doc_id, size in sizes]
    assert sorted_rows(
        plan_df.select("doc_id", "size", "taken").collect()
    ) == sorted_rows(expected)
    assert_columns_preserved(plan_df, ["size", "taken", "spans"])


def test_handles_empty_input_and_null_text(spark):
    assert production_mix(corpus(spark, [])).collect() == []
    plan_df = production_mix(corpus(spark, [(1, None)])).select(
        "source_size", "target", "taken"
    )
    assert tuple(plan_df.first()) == (0, 0.0, 0)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError):
        plan_mix(corpus(spark, []), {"a": -1})


def test_job_meets_source_targets_within_tolerance(spark, sample_dir):
    mix = source_mix(spark, sample_dir).toPandas()
    source_totals = mix.groupby("source").agg({"target": "max", "taken": "sum"})
    assert source_totals.target.sum() == pytest.approx(1.5 * mix["size"].sum())
    assert list(source_totals.taken) == pytest.approx(
        list(source_totals.target), rel=0.002
    )
    assert (mix.taken <= 2 * mix["size"]).all()
