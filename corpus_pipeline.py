"""Convert raw documents to token ids: filter, deduplicate, mix and encode.

Each stage consumes the full output of the previous one. All but the last return the `documents`
schema and drop any extra columns, regardless of name. Texts are never truncated, and empty input
produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbcount.llm import bpe, tables
from kerbcount.llm.expressions import total_length
from kerbcount.llm.frames import materialize_and_clean_shuffle
from kerbcount.llm.mixing import build_mixed_documents
from kerbcount.llm.queries import (
    production_chain,
    production_mix,
    resolve_tokenizer_file,
)
from kerbcount.llm.simhash import drop_near_duplicates
from kerbcount.llm.substring_dedup import remove_repeated_passages
from kerbcount.llm.tables import DOCUMENT_COLUMNS
from kerbcount.llm.toxicity import drop_flagged
from kerbcount.sources.storage import scratch_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier chain trained on the labelled documents.

    Each row is scored independently on its full text, with null treated as empty. Rows with a
    probability of exactly 0.5 are kept.
    """
    chain = production_chain(
        tables.documents(spark, sf_dir), tables.labels(spark, sf_dir)
    )
    return drop_flagged(docs.select(*DOCUMENT_COLUMNS), chain, "toxic")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove SimHash near-duplicates, keeping the row with the smallest id in each group.

    Identical rows collapse to one. Null texts and texts with no words form a single group, and
    null ids sort last.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages found in an earlier document, dropping documents that lose every word.

    Rows with no duplicate passages, including null and empty texts, pass through unchanged.
    """
    deduped_df = remove_repeated_passages(docs.select(*DOCUMENT_COLUMNS))
    is_unchanged = F.size("removed") == 0
    updated_columns = {
        "text": F.when(is_unchanged, F.col("text")).otherwise(F.col("kept_text")),
        "n_chars": F.when(is_unchanged, F.col("n_chars")).otherwise(
            F.length("kept_text")
        ),
    }
    remaining_df = deduped_df.filter(
        is_unchanged | (total_length(F.col("removed")) < F.col("n_words"))
    )
    return remaining_df.withColumns(updated_columns).select(*DOCUMENT_COLUMNS)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample sources to their target weights. A document sampled twice produces two rows.

    Null is treated as a separate source. Texts with no words contribute nothing and are dropped.
    """
    mixed_df = build_mixed_documents(production_mix(docs.select(*DOCUMENT_COLUMNS)))
    return mixed_df.withColumn("n_chars", F.length("text").cast("long")).select(
        *DOCUMENT_COLUMNS
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its token `ids`, the token count and a hash of the decoded text.

    Returns one row per input row, regardless of id. Null and empty texts have no tokens, and no
    text is truncated.
    """
    texts_df = docs.select("doc_id", "text", "lang", "source")
    return bpe.round_trip(texts_df, resolve_tokenizer_file()).select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result as Parquet for the next stage."""
    docs = tables.documents(spark, sf_dir)
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark, "stages") as scratch_dir:
        for stage in intermediate_stages:
            docs = materialize_and_clean_shuffle(
                stage(spark, docs, sf_dir), scratch_dir
            )
        return materialize_and_clean_shuffle(final_stage(spark, docs, sf_dir))
