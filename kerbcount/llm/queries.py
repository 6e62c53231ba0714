"""Queries that run the operators with production parameters on the corpus tables in a directory.

For operators that rewrite text, the job reports counts and a digest per document, so runs can be
audited and compared without storing another copy of the corpus.
"""

import itertools
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.llm import bpe, mixing, tables, toxicity
from kerbcount.llm.embedding_dedup import near_duplicate_vectors
from kerbcount.llm.expressions import text_bytes, total_length, words
from kerbcount.llm.licenses import scan_licenses
from kerbcount.llm.quality_classifier import score_quality, train_text_classifier
from kerbcount.llm.quality_rules import apply_quality_rules
from kerbcount.llm.simhash import cluster_near_duplicates
from kerbcount.llm.substring_dedup import remove_repeated_passages
from kerbcount.llm.suffix_dedup import remove_repeated_bytes

SOURCE_WEIGHTS = (5, 2, 1)
MIX_SHARE = 1.5
MAX_EPOCHS = 2


def resolve_tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the production tokenizer's path in `tokenizer_dir`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"
    )


def production_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix of 150% of the total word count, using no word more than twice.

    Sources are sorted by code point, nulls last, and assigned the weights 5, 2, 1, 5, 2, 1, ...
    """
    sources = docs.select("source").distinct().orderBy(F.asc_nulls_last("source"))
    # Collecting one source over the limit is enough to fail the validation in `plan_mix`.
    source_names = [row.source for row in sources.take(mixing.MAX_SOURCES + 1)]
    weights = dict(zip(source_names, itertools.cycle(SOURCE_WEIGHTS)))
    return mixing.plan_mix(docs, weights, MIX_SHARE, MAX_EPOCHS)


def production_chain(docs: DataFrame, labels: DataFrame) -> toxicity.ClassifierChain:
    """Train a classifier chain on the two labelled categories: spam (low quality), then toxic."""
    categories = {"spam": F.col("quality") == 0, "toxic": F.col("toxic") == 1}
    return toxicity.train_chain(docs, labels, categories)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for the weighted source mix."""
    mix_plan = production_mix(tables.documents(spark, data_dir))
    return mix_plan.select("doc_id", "size", "source_size", "target", "taken", "source")


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 200-byte substrings that repeat in the corpus."""
    return remove_repeated_bytes(tables.documents(spark, data_dir)).select(
        "doc_id",
        F.length(text_bytes()).cast("long").alias("n_bytes"),
        total_length(F.col("removed")).alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the license declared in each document, if any."""
    scanned = scan_licenses(tables.documents(spark, data_dir))
    all_licenses = F.array_join("licenses", ",").alias("licenses")
    return scanned.select("doc_id", "license", "dice", all_licenses)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's spam and toxicity probabilities, and whether it is kept."""
    docs = tables.documents(spark, data_dir)
    scored = toxicity.score_categories(
        docs, production_chain(docs, tables.labels(spark, data_dir))
    )
    is_toxic = F.col("p_toxic") > toxicity.THRESHOLD
    flags = {"toxic": is_toxic, "kept": ~is_toxic}
    return scored.select("doc_id", "p_spam", "p_toxic").withColumns(flags)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing word 13-grams that occur in an earlier document."""
    return remove_repeated_passages(tables.documents(spark, data_dir)).select(
        "doc_id",
        "n_words",
        total_length(F.col("removed")).alias("n_removed"),
        F.sha2(F.array_join(words(F.col("kept_text")), " "), 256).alias("kept_sha256"),
    )


def simhash_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest ID in its near-duplicate cluster."""
    clusters = cluster_near_duplicates(tables.documents(spark, data_dir))
    return clusters.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token IDs and decoded text."""
    docs = tables.documents(spark, data_dir).select("doc_id", "text")
    return bpe.round_trip(docs, resolve_tokenizer_file()).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def embedding_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's matches at cosine similarity >= 0.9 and the first vector in its cluster."""
    return near_duplicate_vectors(tables.read_embeddings(spark, data_dir))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes its language's calibrated rules."""
    results = apply_quality_rules(
        tables.documents(spark, data_dir), tables.labels(spark, data_dir)
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    failed_rules = F.array_join("failed_rules", ",").alias("failed_rules")
    return results.select("doc_id", *metric_cols, "base_failed", "kept", failed_rules)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each document's probability of good quality from its text and site priors.

    Documents have no URL, so the source is used as the host and the language as the path.
    """
    docs = tables.documents(spark, data_dir)
    classifier = train_text_classifier(docs, tables.labels(spark, data_dir))
    return score_quality(docs, classifier, host=F.col("source"), path=F.col("lang"))
