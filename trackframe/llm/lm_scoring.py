"""Score texts by their likelihood under language models trained on the corpus."""

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.llm.context_tree import DEPTH, code_lengths
from trackframe.llm.terms import TermSpec, TermValues, count_terms, sum_term_values
from trackframe.llm.texts import split_words
from trackframe.workspace import stage


def held_out(num_folds: int, fold: int) -> Column:
    """Return a predicate for rows assigned to ``fold`` by the CRC32 of ``doc_id``. Null ids belong to no fold."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold)


def score_texts(docs: DataFrame, is_training: Column, depth: int = DEPTH) -> DataFrame:
    """Score each row with two models trained on the rows matching ``is_training``. Both lowercase ASCII letters.

    ``score`` is the log10 probability of the text's bytes and end-of-text symbol under context-tree weighting,
    and ``bits_per_byte`` is the code length per symbol. ``base_score`` is the log10 probability under a unigram
    model with add-one smoothing, whose tokens are the words plus one end-of-text token. ``n_tokens`` counts
    the text's tokens, ``n_known`` counts those seen in training, and ``train_tokens`` is the training token count.

    A null or empty text contains only the end-of-text symbol. With no training rows, every byte costs 8 bits.
    Duplicate rows and rows with null ids are preserved and each counts in training. Other columns are dropped.
    """
    is_training = F.coalesce(is_training, F.lit(False))
    word_spec = TermSpec("word", "string", _lower_case_words)
    word_counts = stage(count_terms(docs, word_spec, trained=is_training))
    train_count = F.col("trained")

    train_doc_count = docs.filter(is_training).count()
    total_words, vocab_size = word_counts.agg(
        F.coalesce(F.sum(train_count), F.lit(0)), F.count_if(train_count > 0)
    ).first()
    train_tokens = total_words + train_doc_count
    smoothed_total = train_tokens + vocab_size + bool(train_doc_count) + 1
    word_metrics = {
        "n_words": F.lit(1),
        "n_known": (train_count > 0).cast("int"),
        "base_score": F.log10((train_count + 1) / smoothed_total),
    }

    unigrams = TermValues(
        word_spec, word_counts.withColumns(word_metrics), list(word_metrics)
    )
    return sum_term_values(
        docs, unigrams, code_lengths(docs, is_training, depth)
    ).select(
        "doc_id",
        (F.col("n_words") + 1).alias("n_tokens"),
        (F.col("n_known") + int(train_doc_count > 0)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (
            F.col("base_score") + math.log10((train_doc_count + 1) / smoothed_total)
        ).alias("base_score"),
        (F.col("bits") * -math.log10(2)).alias("score"),
        (F.col("bits") / (F.col("n_bytes") + 1)).alias("bits_per_byte"),
    )


def _lower_case_words(texts: pa.Array) -> pa.LargeListArray:
    return split_words(pc.ascii_lower(texts))
