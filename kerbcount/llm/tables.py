"""Corpus table readers. Each table is a Parquet file or directory, `<data_dir>/<name>.parquet`."""

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the document texts with their language and source."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read human labels for a subset of documents: `doc_id`, `quality` (0/1) and `toxic` (0/1)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embedding vectors: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")
