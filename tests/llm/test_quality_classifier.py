"""Text evidence, and how hosts and paths shift it."""

import random

import pytest
from pyspark.sql import functions as F

from kerbcount.llm.quality_classifier import (
    host_and_path,
    score_quality,
    train_text_classifier,
    with_site_priors,
)
from kerbcount.llm.queries import quality_scores
from kerbcount.llm.tables import documents, labels
from tests.llm.support import (
    corpus,
    label_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def score_by_source(docs, classifier):
    return score_quality(docs, classifier, F.col("source"), F.col("lang"))


def posteriors(spark, rows):
    table = spark.createDataFrame(
        rows, "host string, path string, evidence double, mark string"
    )
    return with_site_priors(table, prior_log_odds=0.0).toPandas()


def test_sites_improve_on_weak_text_evidence(spark):
    chance, rows = random.Random(12), []
    for host in range(60):
        host_share = chance.betavariate(1, 1)
        for path in range(5):
            share = chance.betavariate(
                0.01 + 8 * host_share, 0.01 + 8 * (1 - host_share)
            )
            for _ in range(chance.choice([1, 3, 60])):
                is_good = chance.random() < share
                evidence = 2 * chance.gauss(1 if is_good else -1, 1)
                rows.append(
                    (str(host), str(path), evidence, "good" if is_good else "junk")
                )
    found = posteriors(spark, rows)
    is_good = found.mark == "good"
    assert (found.kept != is_good).mean() < 0.85 * (
        (found.text_score >= 0.5) != is_good
    ).mean()


def test_sparse_sites_are_shrunk_and_clear_texts_stand(spark):
    def site(host, path, good, junk):
        verdicts = [(host, path, 9.0, None)] * good + [(host, path, -9.0, None)] * junk
        return [*verdicts, (host, path, 0.0, f"{host}/{path}")]

    rows = (
        site("fine", "a", 90, 10)
        + site("fine", "ads", 20, 80)
        + site("fine", "b", 95, 5)
    )
    rows += (
        site("fine", "new", 0, 0) + site("farm", "a", 5, 95) + site("farm", "new", 0, 0)
    )
    found = posteriors(
        spark, rows + site("tiny", "a", 0, 1) + site("unknown", "a", 0, 0)
    )
    score = dict(zip(found.mark, found.score))
    assert score["unknown/a"] == pytest.approx(found.text_score.mean())
    assert score["farm/a"] < score["fine/ads"] < score["tiny/a"] < score["unknown/a"]
    assert (
        score["farm/new"] < 0.2
        and score["unknown/a"] < score["fine/new"] < score["fine/a"]
    )
    clear = found[found.mark.isna()]
    assert (clear.kept == (clear.evidence > 0)).all()


def test_hosts_and_paths_of_urls(spark):
    urls = [
        "https://Blog.Example.org:8080/en/1?q=/x/",
        "http://example.org/a.html",
        "no url",
        None,
    ]
    table = spark.createDataFrame([(url,) for url in urls], "url string")
    assert list(map(tuple, table.select(*host_and_path(F.col("url"))).collect())) == [
        ("blog.example.org", "en"),
        ("example.org", ""),
        (None, None),
        (None, None),
    ]


def test_long_texts_and_odd_rows(spark):
    # Every fourth text is deliberately corrupted.
    rows = [
        (i, prose(i, 40).replace(" ", " " if i % 4 else "### "), "en", "s")
        for i in range(200)
    ]
    odd = [
        *edge_case_rows(1000),
        (2000, prose("long", 30_000)),
        (2001, prose("long", 30_000) + " ###"),
    ]
    docs = with_conflicting_columns(corpus(spark, rows + odd))
    verdicts = [(i, int(i % 4 > 0)) for i in range(200)] * 2 + [(None, 0), (1000, None)]
    classifier = train_text_classifier(
        docs, spark.createDataFrame(label_table(verdicts))
    )
    found = score_by_source(docs, classifier).collect()
    assert len(found) == len(rows + odd)
    assert {row.doc_id for row in found if not row.kept} == {*range(0, 200, 4), 2001}


def test_empty_tables_reject_nothing(spark):
    classifier = train_text_classifier(
        corpus(spark, []), spark.createDataFrame(label_table([]))
    )
    assert score_by_source(corpus(spark, []), classifier).collect() == []
    only = score_by_source(corpus(spark, [(1, "text")]), classifier).first()
    assert (only.evidence, only.kept) == (0, True)


def test_accuracy_on_held_out_labels(spark, medium_dir):
    docs = documents(spark, medium_dir)
    marks = labels(spark, medium_dir)
    scores = score_by_source(
        docs, train_text_classifier(docs, marks.where("doc_id % 3 > 0"))
    )
    tested = scores.join(marks.where("doc_id % 3 = 0"), "doc_id").toPandas()
    kept = tested.kept.groupby(tested.quality).mean()
    assert kept[1] > 0.98 and kept[0] < 0.2


def test_the_job_scores_every_document(spark, sample_dir):
    scores = quality_scores(spark, sample_dir).toPandas()
    assert len(scores) == documents(spark, sample_dir).count()
    assert scores.score.between(0, 1).all() and 0.7 < scores.kept.mean() < 1
