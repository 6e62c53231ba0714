"""Sparse logistic regression on text terms, fitted on a bounded sample of labelled rows.

Sampling and feature selection run in Spark. The training data is limited to
`TrainingConfig.max_rows` rows and `TrainingConfig.max_terms` terms per target, at any corpus size.
"""

import re
from collections.abc import Sequence
from dataclasses import dataclass
from types import ModuleType

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import configure_arrow_batch_size
from kerbcount.llm.expressions import text_bytes
from kerbcount.llm.frames import materialize_and_clean_shuffle
from kerbcount.sources.storage import scratch_folder

# A sparse design matrix column: the row indices and values of its non-zero entries.
Feature = tuple[np.ndarray, np.ndarray]

_TOKEN = re.compile(r"\w{1,40}|[^\w\s]{1,3}")
_STEM_LENGTHS = (4, 6)
# Critical value at p = 0.001 for the G-test of independence between a term and a target.
_MIN_G_STATISTIC = 10.83


@dataclass(frozen=True)
class TrainingConfig:
    """Sample size limits, number of folds, and L1 regularisation strength."""

    max_rows: int = 20_000
    max_terms: int = 1_000
    folds: int = 5
    penalty: float = 0.01
    seed: int = 0


@dataclass(frozen=True)
class TrainingSample:
    """Labelled texts: a `Feature` per term, labels per target (NaN if missing), and fold ids."""

    vocabulary: dict[str, int]
    features: list[Feature]
    terms_by_target: list[list[int]]
    labels: np.ndarray
    folds: np.ndarray


@dataclass(frozen=True)
class LinearModel:
    """Model coefficients: a bias, and a weight for each vocabulary term and each extra input."""

    bias: float
    term_weights: np.ndarray
    input_weights: np.ndarray

    def margins(
        self, term_indices: pa.ListArray, inputs: Sequence[np.ndarray] = ()
    ) -> np.ndarray:
        """Compute each text's log-odds from its term indices and any extra inputs."""
        weights = self.term_weights[np.asarray(term_indices.flatten())]
        term_scores = np.bincount(
            pc.list_parent_indices(term_indices), weights, len(term_indices)
        )
        return (
            self.bias + term_scores + sum(map(np.multiply, self.input_weights, inputs))
        )


def terms(data: bytes) -> set[str]:
    """Extract lowercase word and punctuation tokens, prefix stems, and text shape features."""
    tokens = _TOKEN.findall(data.decode(errors="replace"))
    distinct = set(tokens)
    term_set = set(map(str.lower, distinct))
    stems = [
        word[:n] + "-" for n in _STEM_LENGTHS for word in term_set if len(word) > n
    ]
    n_uppercase = sum(map(str.isupper, distinct))
    shape_terms = [f"<under {n} tokens>" for n in (4, 8, 16, 24, 32) if len(tokens) < n]
    shape_terms += [
        f"<{n} uses a token>" for n in (3, 5, 10, 20) if len(tokens) > n * len(term_set)
    ]
    shape_terms += [
        f"<{n}% capitals>"
        for n in (25, 50, 75)
        if 100 * n_uppercase > n * len(distinct)
    ]
    term_set.update(stems, shape_terms)
    return term_set


def present_terms(texts: pa.Array, vocabulary: dict[str, int]) -> pa.ListArray:
    """Return the sorted vocabulary indices of the terms in each text."""
    known_terms = set(vocabulary)
    indices = [
        sorted(map(vocabulary.get, known_terms & terms(text)))
        for text in texts.to_pylist()
    ]
    return pa.array(indices, pa.list_(pa.int32()))


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def draw_sample(
    docs: DataFrame,
    labels: DataFrame,
    targets: Sequence[Column],
    config: TrainingConfig,
) -> TrainingSample:
    """Sample the documents that have a label for any of the binary `targets`.

    Texts are deduplicated. Conflicting labels for the same id or text resolve to 1.
    """
    configure_arrow_batch_size(docs.sparkSession)
    label_cols = [f"label_{i}" for i in range(len(targets))]
    max_labels = [F.max(name).alias(name) for name in label_cols]
    binary_labels = labels.select(
        "doc_id", *[(t.cast("double") > 0.5).cast("double") for t in targets]
    )
    binary_labels = (
        binary_labels.toDF("doc_id", *label_cols)
        .dropna(subset="doc_id")
        .dropna("all", subset=label_cols)
    )
    sample_key = F.xxhash64(F.lit(config.seed), "doc_id")
    sampled = (
        binary_labels.groupBy("doc_id")
        .agg(*max_labels)
        .orderBy(sample_key)
        .limit(config.max_rows)
    )

    texts = docs.select("doc_id", text_bytes().alias("data")).join(
        F.broadcast(sampled), "doc_id"
    )
    texts = (
        texts.groupBy("data").agg(*max_labels).withColumn("draw", F.xxhash64("data"))
    )
    with scratch_folder(docs.sparkSession, "sample") as scratch:
        texts = materialize_and_clean_shuffle(texts, scratch)
        # Several texts may share an id, so apply the row limit again.
        sampled_hashes = texts.select("draw").orderBy("draw").limit(config.max_rows)
        texts = texts.join(F.broadcast(sampled_hashes), "draw", "left_semi")
        top_terms = _select_top_terms(texts, label_cols, config.max_terms, scratch)
        vocabulary = {term: i for i, term in enumerate(sorted(set().union(*top_terms)))}

        @F.arrow_udf("array<int>")
        def encode_terms(data: pa.Array) -> pa.Array:
            return present_terms(data, vocabulary)

        table = texts.select(
            "draw", encode_terms("data").alias("terms"), *label_cols
        ).toArrow()

    table = table.sort_by("draw")
    term_lists = table["terms"].combine_chunks()
    term_indices = np.asarray(term_lists.flatten())
    rows = np.asarray(pc.list_parent_indices(term_lists))
    offsets = np.cumsum(np.bincount(term_indices, minlength=len(vocabulary)))
    columns = np.split(rows[np.argsort(term_indices, kind="stable")], offsets)[:-1]
    return TrainingSample(
        vocabulary,
        [(column, np.ones(len(column))) for column in columns],
        [[vocabulary[term] for term in target_terms] for target_terms in top_terms],
        np.array([table[name].to_numpy() for name in label_cols]),
        table["draw"].to_numpy() % config.folds,
    )


def _select_top_terms(
    texts: DataFrame, label_cols: Sequence[str], max_terms: int, scratch: str
) -> list[list[str]]:
    """Select the terms most associated with each target's positive class, by G statistic."""

    @F.arrow_udf("array<string>")
    def extract_terms(data: pa.Array) -> pa.Array:
        return pa.array(
            [list(terms(text)) for text in data.to_pylist()], pa.list_(pa.string())
        )

    count_exprs = [
        F.expr(f"array(count_if({c} = 0), count_if({c} = 1)) AS {c}")
        for c in label_cols
    ]
    totals = texts.agg(*count_exprs).first()
    exploded = texts.select(F.explode(extract_terms("data")).alias("term"), *label_cols)
    counts = (
        exploded.groupBy("term")
        .agg(*count_exprs, F.count("*").alias("texts"))
        .filter("texts > 1")
    )
    counts = materialize_and_clean_shuffle(counts, scratch)

    def select_for_label(name: str) -> list[str]:
        g_stat = _signed_g_statistic(
            F.col(name)[0], F.col(name)[1], *map(F.lit, totals[name]), F
        )
        scored = counts.withColumn("evidence", g_stat).filter(
            F.col("evidence") > _MIN_G_STATISTIC
        )
        return [
            row.term
            for row in scored.orderBy(F.desc("evidence"), "term").take(max_terms)
        ]

    return [select_for_label(name) for name in label_cols]


def _signed_g_statistic(
    neg_count, pos_count, neg_total, pos_total, backend: ModuleType
):
    """Compute a term's G statistic, signed by the direction of its association with the target.

    The term occurs in `neg_count` negative and `pos_count` positive texts. Counts are numbers or
    columns, with `numpy` or `pyspark.sql.functions` respectively as the `backend`.
    """

    def entropy(a, b):
        n_log_n, a_log_a, b_log_b = (
            n * backend.log(n + 1 - backend.sign(n)) for n in (a + b, a, b)
        )
        return n_log_n - a_log_a - b_log_b

    split_entropy = entropy(neg_count, pos_count) + entropy(
        neg_total - neg_count, pos_total - pos_count
    )
    direction = backend.sign(pos_count * neg_total - neg_count * pos_total)
    return 2 * (entropy(neg_total, pos_total) - split_entropy) * direction


def cross_fit(
    sample: TrainingSample, target: int, inputs: Sequence[np.ndarray], penalty: float
) -> tuple[LinearModel, np.ndarray]:
    """Fit a model for a target on its terms and extra `inputs`, each with a value per sample row.

    Also returns every row's out-of-fold margin. The row's fold is held out both from fitting and
    from the G-test that filters the target's terms.
    """

    def fit(labels: np.ndarray) -> tuple[LinearModel, np.ndarray]:
        def count_labels(rows: np.ndarray) -> list[int]:
            return [np.count_nonzero(labels[rows] == label) for label in (0, 1)]

        all_rows = np.arange(len(labels))
        totals = count_labels(all_rows)
        selected = [
            term
            for term in sample.terms_by_target[target]
            if _signed_g_statistic(*count_labels(sample.features[term][0]), *totals, np)
            > _MIN_G_STATISTIC
        ]
        features = [sample.features[term] for term in selected] + [
            (all_rows, x) for x in inputs
        ]
        bias, weights, margins = fit_logistic(features, labels, penalty)
        term_weights = np.zeros(len(sample.vocabulary))
        term_weights[selected] = weights[: len(selected)]
        return LinearModel(bias, term_weights, weights[len(selected) :]), margins

    labels = sample.labels[target]
    out_of_fold = np.zeros(len(labels))
    for fold in np.unique(sample.folds):
        held_out = sample.folds == fold
        out_of_fold[held_out] = fit(np.where(held_out, np.nan, labels))[1][held_out]
    return fit(labels)[0], out_of_fold


def fit_logistic(
    features: Sequence[Feature], labels: np.ndarray, penalty: float, epochs: int = 40
) -> tuple[float, np.ndarray, np.ndarray]:
    """Fit L1-penalised logistic regression by coordinate descent. Return (bias, weights, margins).

    Rows with a NaN label are scored but excluded from training. Pseudo-counts of 1.5 negatives
    and 0.5 positives keep the bias finite, and make it negative when there are no labels.
    """
    has_label = ~np.isnan(labels)
    labels = np.nan_to_num(labels)
    bias = float(np.log((labels.sum() + 0.5) / (has_label.sum() - labels.sum() + 1.5)))
    weights = np.zeros(len(features))
    margins = np.full(len(labels), bias)
    for epoch in range(epochs):
        # Most weights stay zero, so update only the active set, with a full pass every 8 epochs.
        for column in np.flatnonzero(weights) if epoch % 8 else range(len(features)):
            rows, values = features[column]
            probs = sigmoid(margins[rows])
            masked_values = values * has_label[rows]
            hessian = (probs * (1 - probs)) @ (masked_values * values) + 1e-6
            unpenalised = (
                weights[column] - (probs - labels[rows]) @ masked_values / hessian
            )
            soft_thresholded = np.sign(unpenalised) * max(
                0.0, abs(unpenalised) - penalty / hessian
            )
            step = min(2.0, max(-2.0, soft_thresholded - weights[column]))
            weights[column] += step
            margins[rows] += step * values

        probs = sigmoid(margins[has_label])
        bias_prob = sigmoid(bias)
        gradient = (probs - labels[has_label]).sum() + 2 * bias_prob - 0.5
        hessian = (probs * (1 - probs)).sum() + 2 * bias_prob * (1 - bias_prob)
        step = min(2.0, max(-2.0, -gradient / hessian))
        bias += step
        margins += step
    return bias, weights, margins
