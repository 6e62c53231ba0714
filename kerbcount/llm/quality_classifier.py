"""Score document quality with a text classifier and hierarchical site priors.

A linear classifier gives each text a log-likelihood ratio (`evidence`). The corpus is then modelled
hierarchically: each host's rate of good documents varies around the global rate, and each path's
around its host's. The variances are estimated from the corpus itself (empirical Bayes) and set how
strongly a sparse site is shrunk toward its parent. The posterior rate of a document's path replaces
the classifier's own prior, so the site decides borderline texts but cannot override clear ones.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbcount.llm.batches import configure_arrow_batch_size
from kerbcount.llm.expressions import text_bytes
from kerbcount.llm.frames import materialize_and_clean_shuffle
from kerbcount.llm.linear import (
    LinearModel,
    TrainingConfig,
    cross_fit,
    draw_sample,
    fit_logistic,
    present_terms,
)

# Bounds on prior strength, as a pseudo-count of documents. The maximum applies if sites do not differ.
_MIN_STRENGTH, _MAX_STRENGTH = 2.0, 1e12
_MIN_SHARE = 1e-6


@dataclass(frozen=True)
class TextClassifier:
    """A low-quality text model, with its calibration and the training log-odds of a good text."""

    vocabulary: dict[str, int]
    junk: LinearModel
    offset: float
    scale: float
    prior_log_odds: float

    def evidence(self, data: Column) -> Column:
        """Return the log-likelihood ratio of good versus low quality for a UTF-8 text."""

        @F.arrow_udf("double")
        def log_ratio(texts: pa.Array) -> pa.Array:
            margins = self.junk.margins(present_terms(texts, self.vocabulary))
            return pa.array(-(self.offset + self.scale * margins) - self.prior_log_odds)

        return log_ratio(data)


def train_text_classifier(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> TextClassifier:
    """Fit on at most `config.max_rows` texts whose `quality` in `labels` is 1 (good) or 0.

    Margins are calibrated out of fold. Null labels and IDs are ignored, duplicate texts count once,
    and conflicting labels resolve to 0. Without labels, every text has a log-likelihood ratio of 0.
    """
    sample = draw_sample(docs, labels, [F.col("quality") == 0], config)
    model, oof_margins = cross_fit(sample, 0, [], config.penalty)
    is_junk = sample.labels[0]
    mean, smoothed_std = (
        (oof_margins.mean(), oof_margins.std() + 1) if len(is_junk) else (0, 1)
    )
    standardized = (np.arange(len(is_junk)), (oof_margins - mean) / smoothed_std)
    bias, (weight,), _ = fit_logistic([standardized], is_junk, config.penalty)
    junk_log_odds, _, _ = fit_logistic([], is_junk, config.penalty)
    if weight <= 0:
        return TextClassifier({}, model, junk_log_odds, 0.0, -junk_log_odds)
    scale = weight / smoothed_std
    return TextClassifier(
        sample.vocabulary, model, bias - scale * mean, scale, -junk_log_odds
    )


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Extract a URL's lowercase host and first path directory, or nulls if it cannot be parsed."""
    first_dir = F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)
    return F.lower(F.try_parse_url(url, F.lit("HOST"))), first_dir


def score_quality(
    docs: DataFrame,
    classifier: TextClassifier,
    host: Column,
    path: Column,
    threshold: float = 0.5,
) -> DataFrame:
    """Return `doc_id`, `host`, `path`, `evidence` and the `with_site_priors` columns for each row.

    Texts are not truncated, and null is treated as empty. Null and empty hosts or paths are grouped
    under the empty string. Duplicate rows each count toward their site, and IDs are only passed
    through. Other columns are ignored. Empty input gives empty output.
    """
    configure_arrow_batch_size(docs.sparkSession)
    site_key = [F.coalesce(column.cast("string"), F.lit("")) for column in (host, path)]
    scored = docs.select("doc_id", *site_key, classifier.evidence(text_bytes()))
    scored = materialize_and_clean_shuffle(
        scored.toDF("doc_id", "host", "path", "evidence")
    )
    return with_site_priors(scored, classifier.prior_log_odds, threshold)


def with_site_priors(
    scored: DataFrame, prior_log_odds: float, threshold: float = 0.5
) -> DataFrame:
    """Add probabilities of good quality to rows of (`host`, `path`, `evidence`).

    `text_score` uses only the text, `host_prior` uses the host's other paths, `path_prior` also uses
    the path's other documents, and `score` combines them all. No evidence is counted twice. `kept`
    is true if the score is at least `threshold`.
    """
    df = scored.withColumn("text_score", _sigmoid(F.col("evidence") + prior_log_odds))
    path_stats = df.groupBy("host", "path").agg(
        F.count("*").cast("double").alias("path_rows"),
        F.sum("text_score").alias("path_sum"),
        F.sum(F.pow("text_score", 2)).alias("squares"),
    )
    path_stats = materialize_and_clean_shuffle(path_stats)
    host_stats = path_stats.groupBy("host").agg(
        F.count("*").alias("paths"),
        F.sum("path_rows").alias("host_rows"),
        F.sum("path_sum").alias("host_sum"),
        F.sum("squares").alias("squares"),
        F.expr("sum(path_sum * path_sum / path_rows)").alias("explained"),
        F.expr("sum(path_rows * path_rows)").alias("squared_rows"),
    )
    host_stats = materialize_and_clean_shuffle(host_stats)
    global_mean, host_strength, path_strength = _estimate_hierarchy(host_stats)

    def shrink_to_prior(
        total: Column, count: Column, prior: Column, strength: float
    ) -> Column:
        posterior_mean = (total + strength * prior) / (count + strength)
        return F.least(
            F.greatest(posterior_mean, F.lit(_MIN_SHARE)), F.lit(1 - _MIN_SHARE)
        )

    other_path_totals = F.expr("host_sum - path_sum"), F.expr("host_rows - path_rows")
    host_prior = shrink_to_prior(
        *other_path_totals, F.lit(global_mean), host_strength
    ).alias("host_prior")
    site_stats = path_stats.join(host_stats, "host").select(
        "host", "path", "path_rows", "path_sum", host_prior
    )
    other_doc_totals = F.expr("path_sum - text_score"), F.expr("path_rows - 1")
    return (
        df.join(materialize_and_clean_shuffle(site_stats), ["host", "path"])
        .withColumn(
            "path_prior",
            shrink_to_prior(*other_doc_totals, F.col("host_prior"), path_strength),
        )
        .withColumn(
            "score", _sigmoid(F.expr("evidence + ln(path_prior / (1 - path_prior))"))
        )
        .select(*df.columns, "host_prior", "path_prior", "score")
        .withColumn("kept", F.col("score") >= threshold)
    )


def _estimate_hierarchy(host_stats: DataFrame) -> tuple[float, float, float]:
    """Estimate the global mean and the host and path prior strengths by analysis of variance."""
    totals = host_stats.selectExpr(
        "count(*) AS hosts",
        "sum(paths) AS paths",
        "sum(host_rows) AS rows",
        "sum(host_sum) AS total",
        "sum(squares) AS squares",
        "sum(explained) AS by_paths",
        "sum(host_sum * host_sum / host_rows) AS by_hosts",
        "sum(host_rows - squared_rows / host_rows) AS path_leverage",
        "sum(host_rows) - sum(host_rows * host_rows) / sum(host_rows) AS host_leverage",
    ).first()
    if not totals.hosts:
        return 0.5, _MAX_STRENGTH, _MAX_STRENGTH

    def estimate_strength(
        group_sum_sq: float,
        n_groups: int,
        parent_sum_sq: float,
        n_parents: int,
        leverage: float,
    ):
        within_variance = max(0.0, totals.squares - group_sum_sq) / max(
            1, totals.rows - n_groups
        )
        excess_sum_sq = (
            group_sum_sq - parent_sum_sq - within_variance * (n_groups - n_parents)
        )
        if n_groups in (n_parents, totals.rows) or excess_sum_sq <= 0:
            return _MAX_STRENGTH
        return min(
            _MAX_STRENGTH,
            max(_MIN_STRENGTH, within_variance * leverage / excess_sum_sq),
        )

    global_sum_sq = totals.total**2 / totals.rows
    return (
        totals.total / totals.rows,
        estimate_strength(
            totals.by_hosts, totals.hosts, global_sum_sq, 1, totals.host_leverage
        ),
        estimate_strength(
            totals.by_paths,
            totals.paths,
            totals.by_hosts,
            totals.hosts,
            totals.path_leverage,
        ),
    )


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))
