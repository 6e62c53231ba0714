"""Tests for license scanning, compared with the Dice coefficient of every passage-template pair."""

import random
import re
from itertools import pairwise

import pytest

from kerbcount.llm.license_templates import default_templates
from kerbcount.llm.licenses import scan_licenses
from kerbcount.llm.queries import license_scan
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    edge_case_rows,
    query_documents,
    plan_of,
    prose,
    sorted_rows,
    with_conflicting_columns,
)


def bigrams(text):
    return set(pairwise(re.findall(r"[^\W_]+", text.lower())))


TEMPLATES = [(name, bigrams(text)) for name, text in default_templates()]


def brute_force_license_match(text):
    matches = []
    for passage in {
        text,
        *text.split("\n\n"),
        *text.split("\n"),
        *re.split(r"\n|[.!?]\s", text),
    }:
        shingles = bigrams(passage)
        candidates = [
            (-2 * len(shingles & t) / (len(shingles) + len(t)), -len(t), name)
            for name, t in TEMPLATES
        ]
        matches += [min(candidates)] if min(candidates)[0] <= -0.8 else []
    if not matches:
        return None, None, []
    return min(matches)[2], -min(matches)[0], sorted({name for _, _, name in matches})


def outcome(result_df):
    return sorted_rows(
        result_df.select("doc_id", "license", "dice", "licenses").collect()
    )


def test_pruning_preserves_all_matches(spark):
    # License texts, deliberately corrupted for this test.
    rng, rows = random.Random(7), edge_case_rows(1000)
    for doc_id, (_, license_text) in enumerate(
        default_templates() + default_templates()[-10:] * 8
    ):
        words = [
            rng.choices([word, "", "x y"], [23, 1, 1])[0]
            for word in license_text.split()
        ]
        separator = rng.choice(["\n", "\n\n", ". ", " "])
        prefix = prose(doc_id, 9)
        suffix = prose(-doc_id, 9)
        rows.append((doc_id, f"{prefix}{separator}{' '.join(words).upper()}\n{suffix}"))
    expected = [
        (doc_id, *brute_force_license_match(text or "")) for doc_id, text in rows
    ]
    result_df = scan_licenses(with_conflicting_columns(corpus(spark, rows)))
    assert outcome(result_df) == sorted_rows(expected)
    assert sum(dice is not None and dice < 1 for _, _, dice, _ in expected) > 20
    assert_columns_preserved(result_df, ["license"])


def test_threshold_is_inclusive_and_ties_break_by_name(spark):
    templates = [("second", "a b c d e f"), ("first", "a b c d e g")]
    rows = [(1, "A, b; c - d e X"), (2, "a b c d x y"), (3, "a b\nc d\ne f")]
    assert outcome(scan_licenses(corpus(spark, rows), templates)) == [
        (1, "first", 0.8, ["first"]),
        (2, None, None, []),
        (3, "second", 1.0, ["second"]),
    ]


def test_text_with_minimum_template_overlap_is_not_pruned(spark):
    rows = [
        (1, "x y z\na b c d e\nz y x"),
        (2, "x y z\na b c d\nz y x"),
        (3, "a b c\nx\nc d e"),
    ]
    assert outcome(scan_licenses(corpus(spark, rows), [("six", "a b c d e f g")])) == [
        (1, "six", 0.8, ["six"]),
        (2, None, None, []),
        (3, None, None, []),
    ]


def test_detects_notices_at_both_ends_of_long_text(spark):
    text = f"(c) 2020 Nobody. All rights reserved.\n{prose(1, 30_000)}\n"
    text += "Released under the MIT license"
    expected = [(1, "MIT", 1.0, ["All-Rights-Reserved", "MIT"])]
    assert outcome(scan_licenses(corpus(spark, [(1, text)]))) == expected


def test_accepts_empty_input_and_rejects_too_short_templates(spark):
    assert scan_licenses(corpus(spark, [])).collect() == []
    with pytest.raises(ValueError):
        scan_licenses(corpus(spark, []), [("short", "word")])


def test_job_detects_notices_without_python_udfs_or_shuffle(spark, medium_dir):
    result_df = license_scan(spark, medium_dir)
    assert not re.search("Python|Pandas|Arrow|Exchange", plan_of(result_df))
    notice_pattern = "(?m)^(Licensed under|Released under|This work is licensed|All rights reserved).*[.]$"
    notice_docs = query_documents(
        medium_dir, f"FROM documents WHERE regexp_matches(text, '{notice_pattern}')"
    )
    actual = dict(result_df.select("doc_id", "license").collect())
    expected = {
        row["doc_id"]: brute_force_license_match(row["text"])[0]
        for row in notice_docs.to_pylist()
    }
    assert len(set(expected.values())) >= 5 and expected.items() <= actual.items()
