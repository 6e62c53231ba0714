"""Tests for toxicity classifier chains. The toxic terms are made-up placeholders."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbcount.llm.linear import (
    TrainingSample,
    TrainingConfig,
    cross_fit,
    draw_sample,
    fit_logistic,
    sigmoid,
)
from kerbcount.llm.queries import production_chain, toxicity_scores
from kerbcount.llm.tables import documents, labels
from kerbcount.llm.toxicity import drop_flagged, score_categories, train_chain
from tests.llm.support import (
    assert_columns_preserved,
    corpus,
    label_table,
    edge_case_rows,
    prose,
    with_conflicting_columns,
)


def test_logistic_regression_recovers_weights_and_zeroes_noise_feature():
    rng = np.random.default_rng(10)
    indicators = rng.random((3, 20_000)) < 0.3
    targets = rng.random(20_000) < sigmoid(-1 + np.array([2.0, -1.0, 0.0]) @ indicators)
    features = [(np.flatnonzero(row), np.ones(row.sum())) for row in indicators]
    bias, weights, _ = fit_logistic(features, targets.astype(float), penalty=60)
    assert [bias, *weights] == pytest.approx([-1, 2, -1, 0], abs=0.15) and weights[
        2
    ] == 0


def test_out_of_fold_margins_have_no_label_leakage():
    indices = np.arange(100)
    first_fold_feature = (indices[:10], np.ones(10))
    sample = TrainingSample(
        {"x": 0},
        [first_fold_feature],
        [[0]],
        np.array([indices < 10], float),
        indices // 20,
    )
    model, out_of_fold = cross_fit(sample, 0, [], penalty=0.5)
    assert model.bias + model.term_weights[0] > 0 > out_of_fold.max()


def test_later_classifier_uses_earlier_category_predictions(spark):
    # Every insult has an insult label, but only the first four terms ever get a toxicity label.
    insults = [f"{letter * 3}zorg" for letter in "pqrstuvw"]
    rng, rows, label_rows = random.Random(11), [], []
    for doc_id in range(900):
        insult = rng.choice(insults + [""] * 16)
        rows.append((doc_id, f"{prose(doc_id, 20)} {insult}"))
        has_toxicity_label = doc_id < 60 and insult not in insults[4:]
        label_rows.append(
            (doc_id, bool(insult), bool(insult) if has_toxicity_label else None)
        )
    labels_df = spark.createDataFrame(
        label_rows, "doc_id long, insult boolean, toxic boolean"
    )
    held_out_df = corpus(spark, [(1, f"{prose('a', 20)} wwwzorg"), (2, prose("b", 20))])

    def get_unflagged_ids(*categories):
        chain = train_chain(
            corpus(spark, rows), labels_df, {name: F.col(name) for name in categories}
        )
        return sorted(
            row.doc_id for row in drop_flagged(held_out_df, chain, "toxic").collect()
        )

    assert get_unflagged_ids("toxic") == [1, 2]
    assert get_unflagged_ids("insult", "toxic") == [2]


def test_handles_long_texts_and_edge_case_rows_and_labels(spark):
    rows = [(i, prose(i, 30) + " zorg" * (i % 5 == 0)) for i in range(200)]
    label_rows = [(i, None, int(i % 5 == 0)) for i in range(200)]
    label_rows += [(0, None, 0), (None, 1, 1), (999, 1, 1)]
    label_rows += [(1000, 1, 0), (1001, 1, 0), (1003, None, None)]
    edge_cases = [
        *edge_case_rows(1000),
        (2000, prose("long", 30_000)),
        (2001, prose("long", 30_000) + " ZORG!"),
    ]
    docs_df = with_conflicting_columns(corpus(spark, rows + edge_cases))
    chain = production_chain(docs_df, spark.createDataFrame(label_table(label_rows)))
    scores_df = score_categories(docs_df, chain)
    actual = scores_df.select("doc_id", "p_toxic").collect()
    assert len(actual) == len(rows + edge_cases)
    assert {doc_id for doc_id, p_toxic in actual if p_toxic > 0.5} == {
        *range(0, 200, 5),
        2001,
    }
    assert_columns_preserved(scores_df, ["p_toxic"])


def test_training_sample_respects_max_rows(spark):
    docs_df = corpus(spark, [(i % 100, prose(i, 5)) for i in range(300)])
    labels_df = spark.createDataFrame(label_table((i, 1, i % 2) for i in range(100)))
    assert draw_sample(
        docs_df, labels_df, [F.col("toxic")], TrainingConfig(max_rows=40)
    ).labels.shape == (1, 40)


def test_chain_trained_on_empty_data_flags_nothing(spark):
    chain = production_chain(corpus(spark, []), spark.createDataFrame(label_table([])))
    assert score_categories(corpus(spark, []), chain).collect() == []
    assert drop_flagged(corpus(spark, [(1, "zorg")]), chain, "toxic").count() == 1


def test_accuracy_on_held_out_labels(spark, large_dir):
    docs_df = documents(spark, large_dir)
    labels_df = labels(spark, large_dir)
    chain = production_chain(docs_df, labels_df.where("doc_id % 3 > 0"))
    held_out_df = docs_df.join(labels_df.where("doc_id % 3 = 0"), "doc_id")
    predictions = (
        score_categories(held_out_df, chain)
        .select("quality", "toxic", "p_toxic")
        .toPandas()
    )
    flagged = predictions.p_toxic > 0.5
    is_toxic = predictions.toxic == 1
    assert flagged[~is_toxic].mean() < 0.01
    assert flagged[is_toxic & (predictions.quality == 1)].mean() > 0.9
    # Many low-quality documents labeled toxic no longer contain a toxic term.
    assert flagged[is_toxic].mean() > 0.85


def test_job_scores_every_document(spark, sample_dir):
    scores = toxicity_scores(spark, sample_dir).toPandas()
    assert len(scores) == documents(spark, sample_dir).count()
    assert (scores.kept != scores.toxic).all() and 0 < scores.toxic.mean() < 0.3
