"""Tests for repeated byte sequence removal, compared with brute-force sliding window counts."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from kerbcount.llm.definitions import REPEATED_BYTES_SQL
from kerbcount.llm.queries import repeated_bytes
from kerbcount.llm.suffix_dedup import mark_duplicate_suffixes, remove_repeated_bytes
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    query_documents,
    prose,
    sorted_rows,
    with_conflicting_columns,
)
from tests.support import assert_same_table


def brute_force_dedup(rows, threshold):
    texts = [(text or "").encode() for _, text in rows]
    windows = [
        [t[i : i + threshold] for i in range(len(t) - threshold + 1)] for t in texts
    ]
    counts = Counter(itertools.chain(*windows))
    for (doc_id, _), text, doc_windows in zip(rows, texts, windows):
        covered = np.zeros(len(text), bool)
        for start, window in enumerate(doc_windows):
            if counts[window] > 1:
                covered[start : start + threshold] = True
        spans = np.flatnonzero(np.diff(covered, prepend=False, append=False)).reshape(
            -1, 2
        )
        yield doc_id, spans.tolist(), bytes(itertools.compress(text, ~covered))


def outcome(result_df):
    rows = result_df.select("doc_id", "removed", "kept_bytes").collect()
    return sorted_rows(
        (doc_id, list(map(list, spans)), bytes(kept_bytes))
        for doc_id, spans, kept_bytes in rows
    )


@given(st.text("ab\x00", min_size=20, max_size=80), st.integers(2, 20))
def test_radix_sort_marks_exactly_the_duplicate_windows(text, depth):
    data = text.encode()
    starts = np.arange(len(data) - depth + 1)
    counts = Counter(data[i : i + depth] for i in starts)
    duplicate_flags = mark_duplicate_suffixes(
        data + bytes(8), starts, starts == 0, starts < 0, depth
    )
    assert list(np.flatnonzero(duplicate_flags)) == [
        i for i in starts if counts[data[i : i + depth]] > 1
    ]


def test_handles_duplicates_overlaps_long_texts_and_edge_cases(spark):
    passage = prose("passage", 100).replace("é", "e")
    long_text = prose("long", 30_000)
    texts = [
        f"<{passage[:200]}>",
        f"[{passage[:200]}]",
        f"<{passage[250:449]}>",
        f"[{passage[250:449]}]",
        "x" * 200,
        "y" * 201,
        "é" + passage[::-1][:199] + "1",
        "©" + passage[::-1][:199] + "2",
        long_text,
        long_text[59_000:62_000],
        "ab " * 40_000,
    ]
    rows = [*enumerate(texts), *edge_case_rows(100)]
    result_df = remove_repeated_bytes(with_conflicting_columns(corpus(spark, rows)))
    assert outcome(result_df) == sorted_rows(brute_force_dedup(rows, 200))
    text_by_id = dict(
        result_df.filter("doc_id < 8").select("doc_id", "kept_text").collect()
    )
    assert [text_by_id[i] for i in (0, 2, 4, 5, 6)] == [
        "<>",
        texts[2],
        texts[4],
        "",
        "�1",
    ]
    assert_columns_preserved(result_df, ["removed"])


def test_splitting_skewed_buckets_does_not_change_result(spark):
    rng = random.Random(1)

    def make_noise():
        return "".join(rng.choices("abc", k=rng.randrange(25)))

    rows = [
        (i, f"{make_noise()}common line{make_noise()}{'z' * (i % 40)}")
        for i in range(300)
    ]
    result_df = remove_repeated_bytes(
        corpus(spark, rows), threshold=17, bucket_suffixes=8
    )
    assert outcome(result_df) == sorted_rows(brute_force_dedup(rows, 17))


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(corpus(spark, [])).collect() == []


def test_rejects_one_byte_threshold(spark):
    with pytest.raises(ValueError):
        remove_repeated_bytes(corpus(spark, []), threshold=1)


def test_job_matches_reference_sql(spark, sample_dir):
    expected = query_documents(sample_dir, REPEATED_BYTES_SQL)
    assert_same_table(repeated_bytes(spark, sample_dir), expected)
