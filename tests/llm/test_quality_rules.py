"""Tests for quality rule metrics and the false rejection bound of the calibrated cutoffs."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

from pyspark.sql import functions as F

from kerbcount.llm.quality_rules import (
    apply_quality_rules,
    calibrate,
    apply_cutoffs,
    measure,
    binomial_critical_value,
)
from kerbcount.llm.queries import rule_verdicts
from kerbcount.llm.tables import documents, labels
from tests.llm.support import (
    corpus,
    label_table,
    edge_case_rows,
    plan_of,
    prose,
    sorted_rows,
    with_conflicting_columns,
)

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")
COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
ONE_RULE = {"score": "score"}


def plain_counts(text):
    words = WORD_PATTERN.findall(text)
    lines = list(filter(WORD_PATTERN.search, text.split("\n")))
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    n_repeat_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols, n_dup_lines = sum(map(text.count, "#*$%&|<>")), len(lines) - len(
        set(lines)
    )
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        n_repeat_words,
        base_failed,
    )


def make_scored_docs(spark, rows):
    """Build the metrics and labels DataFrames from (stratum, score, quality) rows."""
    rows_with_ids = [(doc_id, *row, False) for doc_id, row in enumerate(rows)]
    schema = (
        "doc_id long, stratum string, score double, quality int, base_failed boolean"
    )
    df = spark.createDataFrame(rows_with_ids, schema)
    return df.drop("quality"), df.select("doc_id", "quality")


def test_counts_match_reference_at_thresholds_and_on_edge_cases(spark):
    rng, phrase = random.Random(8), prose(9, 9)
    texts = [
        "".join(rng.choices(["a ", "b ", "#\n", "\n", "\r"], k=n)) for n in range(150)
    ]
    texts += [
        prose(1, 19),
        prose(1, 20),
        "x " * 8,
        "x " * 9,
        prose("long", 20_000) + " y" * 20_000,
    ]
    texts += [
        f"{phrase} {prose(2, n_filler_words)} {phrase}" for n_filler_words in (41, 42)
    ]
    rows = [*enumerate(texts), *edge_case_rows(1000)]
    empty_labels_df = spark.createDataFrame(label_table([]))
    result_df = apply_quality_rules(
        with_conflicting_columns(corpus(spark, rows)), empty_labels_df
    )
    expected = [(doc_id, *plain_counts(text or "")) for doc_id, text in rows]
    actual = result_df.select("doc_id", *COUNT_COLUMNS, "kept").collect()
    assert sorted_rows(actual) == sorted_rows((*row, not row[-1]) for row in expected)


def test_binomial_critical_value_is_exact(spark):
    def compute_critical_value(n):
        numerators = (math.comb(n, k) * 19 ** (n - k) for k in range(n + 1))
        denominator = 20**n
        return (
            next(
                k
                for k, total in enumerate(accumulate(numerators))
                if 100 * total > denominator
            )
            - 1
        )

    trials = [0, 1, 89, 90, 130, 1000, 16_000]
    trials_df = spark.createDataFrame([(n,) for n in trials], "n long")
    actual = trials_df.select(binomial_critical_value(F.col("n"), 0.05, 0.01)).collect()
    assert [row[0] for row in actual] == list(map(compute_critical_value, trials))


def test_good_labels_required_for_cutoff_increase_with_multiple_testing(spark):
    def make_stratum(name, n_good):
        return [(name, 0.1, 1)] * n_good + [
            (name, 0.3, 0),
            (name, 0.2, None),
            (name, 0.21, None),
        ]

    # 0.95 ** 45 is just below 0.1, and 0.95 ** 59 is just below 0.1 / 2.
    assert (
        calibrate(*make_scored_docs(spark, make_stratum("a", 45)), ONE_RULE)
        .first()
        .cutoff
        == 0.2
    )
    metrics_df, labels_df = make_scored_docs(
        spark, make_stratum("a", 58) + make_stratum(None, 59)
    )
    cutoffs_df = calibrate(
        metrics_df.union(metrics_df), labels_df.union(labels_df), ONE_RULE
    )
    rejected_df = apply_cutoffs(metrics_df, cutoffs_df, ONE_RULE).where("NOT kept")
    assert sorted_rows(
        rejected_df.select("stratum", "score", "failed_rules").collect()
    ) == [
        (None, 0.21, ["score"]),
        (None, 0.3, ["score"]),
    ]


def test_false_rejection_rate_is_bounded_per_stratum_when_classes_overlap(spark):
    rng = random.Random(9)
    good = [(f"s{i % 20}", rng.random(), 1) for i in range(20_000)]
    bad = [(f"s{i % 20}", rng.uniform(0.8, 1), 0) for i in range(20_000)]
    cutoffs = [
        row.cutoff
        for row in calibrate(*make_scored_docs(spark, good + bad), ONE_RULE).collect()
    ]
    assert len(cutoffs) == 20 and all(0.95 <= cutoff < 0.99 for cutoff in cutoffs)


def test_empty_input_returns_no_rows(spark):
    labels_df = spark.createDataFrame(label_table([(1, 1, 0), (None, None, None)]))
    assert apply_quality_rules(corpus(spark, []), labels_df).collect() == []


def test_job_keeps_good_documents_and_metrics_avoid_python_udfs_and_shuffle(
    spark, medium_dir
):
    metrics_plan = plan_of(measure(documents(spark, medium_dir)))
    assert not re.search("Python|Pandas|Arrow|Exchange", metrics_plan)
    results = (
        rule_verdicts(spark, medium_dir)
        .join(labels(spark, medium_dir), "doc_id")
        .toPandas()
    )
    assert not results.kept[results.base_failed].any()
    assert results.kept[~results.base_failed & (results.quality == 1)].mean() >= 0.95
