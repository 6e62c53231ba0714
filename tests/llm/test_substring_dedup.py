"""Tests for repeated passage removal, compared with a brute-force sliding window lookup."""

import math
import random

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from kerbcount.llm.definitions import REPEATED_PASSAGES_SQL
from kerbcount.llm.queries import repeated_passages
from kerbcount.llm.sequences import winnow
from kerbcount.llm.substring_dedup import find_repeats, remove_repeated_passages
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


def brute_force_dedup(rows, min_words):
    texts = [
        (math.inf if i is None else i, tuple((t or "").encode().split()))
        for i, t in rows
    ]
    first_seen = {}
    for sort_key, words in sorted(texts):
        for start in range(len(words) - min_words + 1):
            first_seen.setdefault(words[start : start + min_words], sort_key)
    for (doc_id, _), (sort_key, words) in zip(rows, texts):
        starts = [
            i
            for i in range(len(words) - min_words + 1)
            if first_seen[words[i : i + min_words]] < sort_key
        ]
        covered = {start + offset for start in starts for offset in range(min_words)}
        yield doc_id, len(words), [
            word for i, word in enumerate(words) if i not in covered
        ]


def outcome(result_df):
    rows = result_df.select("doc_id", "n_words", "kept_text").collect()
    return sorted_rows(
        (doc_id, n_words, kept_text.encode().split())
        for doc_id, n_words, kept_text in rows
    )


@given(st.lists(st.integers(0, 5), min_size=9, max_size=40), st.integers(1, 9))
def test_winnow_selects_leftmost_minimum_hash_per_window(values, window_size):
    positions, window_starts = winnow(
        np.array(values, np.uint64) << np.uint64(32), window_size
    )
    expected = [
        i + np.argmin(values[i : i + window_size])
        for i in range(len(values) - window_size + 1)
    ]
    assert (
        list(np.repeat(positions, np.diff(window_starts, append=len(expected))))
        == expected
    )


def test_handles_thresholds_whitespace_long_texts_and_edge_cases(spark):
    at_threshold = prose(13, 13)
    below_threshold = prose(12, 12)
    long_text = prose("long", 30_000)
    texts = [
        f"{at_threshold} - {below_threshold} + {at_threshold}",
        "Title\n\n" + at_threshold.replace(" ", "\t \n") + "  the\tend\n",
        f"X {below_threshold} Y",
        long_text,
        long_text[5000:].replace("aaa", "!"),
        "again " * 3000,
        "again " * 13,
    ]
    rows = [*enumerate(texts, -2), *edge_case_rows(100)]
    result_df = remove_repeated_passages(with_conflicting_columns(corpus(spark, rows)))
    assert outcome(result_df) == sorted_rows(brute_force_dedup(rows, 13))
    text_by_id = dict(
        result_df.filter("doc_id <= 0").select("doc_id", "kept_text").collect()
    )
    assert text_by_id == {-2: texts[0], -1: "Title\n\nthe\tend\n", 0: texts[2]}
    assert_columns_preserved(result_df, ["removed"])


def test_finds_repeats_missing_from_first_document_with_same_anchor(spark):
    rng = random.Random(2)
    rows = [
        (i // 2, " ".join(rng.choices("abc", k=rng.randrange(60)))) for i in range(150)
    ]
    result_df = remove_repeated_passages(
        corpus(spark, rows), min_words=8, anchor_words=3
    )
    assert outcome(result_df) == sorted_rows(brute_force_dedup(rows, 8))


def test_extends_seed_match_to_full_repeated_passage(spark):
    passage = prose("passage", 1500)
    rows = [
        (1, f"A B {passage} C"),
        *[(i, f"{'x ' * i}D{i} {passage} E{i}") for i in range(2, 7)],
    ]
    expected = [(i, i + 1, i + 1501, 1, 2) for i in range(2, 7)]
    assert sorted_rows(find_repeats(corpus(spark, rows)).collect()) == expected


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []


def test_job_matches_reference_sql(spark, medium_dir):
    expected = query_documents(medium_dir, REPEATED_PASSAGES_SQL)
    assert_same_table(repeated_passages(spark, medium_dir), expected)
