"""Queries that run the operators with production settings on the full tables of a corpus directory.

Large outputs, such as token IDs, are returned as digests.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.llm import (
    byte_bpe,
    jaccard_join,
    lm_scoring,
    packing,
    quality,
    secret_scan,
    sharding,
    token_counts,
    toxicity,
    vector_search,
)
from trackframe.llm.tables import documents, embeddings, toxicity_labels
from trackframe.llm.vocabularies import vocabulary_path

COUNTING_VOCABULARY = "piece_bpe_32k.model"
CONTEXT_TOKENS = 4096
ENCODING_VOCABULARY = "byte_bpe_50k.tiktoken"
PACKING_VOCABULARY = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_ID = 2
SHARDS = 40
SHARD_DIMENSIONS = ("lang", "source", "n_chars")
FOLDS, HELD_OUT_FOLD = 7, 2
VECTOR_SCALE = 1024
QUERY_ID_STEP = 100
NEIGHBOURS = 10
TOXIC_GRADES = 3


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask and whether it passes the standard policy."""
    verdicts_df = quality.apply_policy(
        quality.build_quality_metrics(documents(spark, data_dir))
    )
    lead_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    other_cols = [name for name in verdicts_df.columns if name not in lead_cols]
    return verdicts_df.withColumn("base_failed", ~quality.BASE.keeps()).select(
        *lead_cols, *other_cols
    )


def quality_ablations(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each quality rule, report the documents that fail it and those whose verdict depends on it alone."""
    return quality.ablations(quality.build_quality_metrics(documents(spark, data_dir)))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context window."""
    counts_df = token_counts.count_tokens(
        documents(spark, data_dir), vocabulary_path(COUNTING_VOCABULARY)
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > CONTEXT_TOKENS)


def encoding_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded bytes."""
    codec = byte_bpe.load_codec(spark, vocabulary_path(ENCODING_VOCABULARY))
    return byte_bpe.round_trip(documents(spark, data_dir), codec).select(
        "doc_id",
        byte_bpe.id_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def similarity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count."""
    return jaccard_join.similar_documents(documents(spark, data_dir))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot.

    ``grown_shard`` is null because byte-balanced shards don't determine the assignment for a larger shard count.
    """
    return sharding.shard_documents(
        documents(spark, data_dir), SHARD_DIMENSIONS, SHARDS
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under language models trained on all but the held-out fold."""
    is_held_out = lm_scoring.held_out(FOLDS, HELD_OUT_FOLD)
    scores_df = lm_scoring.score_texts(documents(spark, data_dir), ~is_held_out)
    return scores_df.select(
        "doc_id", is_held_out.alias("held_out"), *scores_df.columns[1:]
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return packing_plan(documents(spark, data_dir))


def packing_plan(docs: DataFrame) -> DataFrame:
    """Compute :func:`packed_pieces` for ``docs``, replacing token IDs with a checksum before the shuffle."""
    codec = byte_bpe.load_codec(docs.sparkSession, vocabulary_path(PACKING_VOCABULARY))
    pieces_df = packing.split_into_pieces(docs, codec, SEQUENCE_TOKENS, END_ID)
    return packing.pack(
        pieces_df.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by kind, a digest of its full regex match spans, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    def count_spans(kind: str) -> Column:
        return F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(
        documents(spark, data_dir), whole_matches=True
    ).select(
        "doc_id",
        *map(count_spans, secret_scan.PATTERNS),
        F.sha2(serialize_spans(filter_spans(*secret_scan.PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
        count_spans("novel"),
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 neighbours by inner product for each embedding whose ID is a multiple of 100."""
    vectors_df = vector_search.quantise(embeddings(spark, data_dir), VECTOR_SCALE)
    return vector_search.search(
        vectors_df, vectors_df.filter(F.col("vec_id") % QUERY_ID_STEP == 0), NEIGHBOURS
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's expected severity and toxicity flag."""
    return toxicity.score_toxicity(
        documents(spark, data_dir), toxicity_model(spark, data_dir)
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.SeverityModel:
    """Train a severity model on the labelled documents of a corpus."""
    return toxicity.train(
        documents(spark, data_dir), toxicity_labels(spark, data_dir), TOXIC_GRADES
    )
