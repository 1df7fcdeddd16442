"""Readers for the ``documents``, ``labels`` and ``embeddings`` Parquet tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.sources.collection import table_path


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def toxicity_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the toxicity labels, renaming ``toxic`` to ``grade``. Only some documents are labelled."""
    return spark.read.parquet(table_path(data_dir, "labels")).select(
        "doc_id", F.col("toxic").alias("grade")
    )


def embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: ``vec_id`` and ``embedding``."""
    return spark.read.parquet(table_path(data_dir, "embeddings"))
