"""Score toxicity as expected severity, using ordinal regression on a text's words and word stems.

Spark selects the terms associated with high severity grades in a bounded sample of the labelled documents.
Only these sparse features are collected to fit the model. Scoring is a single pass with no shuffle.
"""

import json
import string
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe import storage
from trackframe.llm.ordinal import exceedance_probabilities, fit
from trackframe.llm.terms import TermSpec, count_terms
from trackframe.llm.texts import (
    as_lists,
    batch_udf,
    document_id,
    split_words,
    strings_from_buffers,
    utf8_bytes,
    text_or_empty,
)
from trackframe.workspace import generate_unique_id, stage

MAX_TRAINING_DOCS = 100_000
# Limits on the model's vocabulary size and on the total occurrences of those terms in the training sample.
MAX_TERMS = 20_000
MAX_TRAINING_ENTRIES = 10_000_000
MAX_TERM_CHARS = 64
# A term is selected if it meets the minimum document frequency and its documents' mean grade exceeds the
# overall mean by both a minimum effect size (in standard deviations) and z-score (in standard errors).
MIN_TERM_DOCS = 3
MIN_EFFECT = 0.25
MIN_Z_SCORE = 5.0
STEM_CHARS = (4, 6)
# Cap the term frequency per text, so that length alone doesn't inflate its severity.
MAX_REPEATS = 3
PENALTY = 0.3

# Typographic quotes, dashes and marks to trim from both ends of a word.
EDGE_PUNCTUATION = "¡«»¿–—‘’“”„…"
_PUNCTUATION_TO_SPACE = np.array(
    [ord(" ") if chr(byte) in string.punctuation else byte for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SeverityModel:
    """Ordinal model with ``weights`` for ``terms`` and ``thresholds`` between consecutive ``grades`` (0 is non-toxic)."""

    terms: list[str]
    weights: list[float]
    grades: list[int]
    thresholds: list[float]

    def predict(self, texts: pa.Array) -> pa.StructArray:
        term_indices = _get_term_indices(texts, self.terms)
        weights = np.array(self.weights)[term_indices.values.to_numpy()]
        scores = np.bincount(
            term_indices.value_parent_indices().to_numpy(), weights, len(texts)
        )
        exceedance_probs = exceedance_probabilities(
            scores, np.array([-np.inf, *self.thresholds, np.inf])
        )
        grade_probs = exceedance_probs[:, :-1] - exceedance_probs[:, 1:]
        grades = np.array(self.grades, np.int32)
        median = grades[(exceedance_probs[:, 1:] >= 0.5).sum(axis=1)]
        predictions = [
            grade_probs @ grades,
            exceedance_probs[:, np.count_nonzero(grades <= 0)].copy(),
            median,
        ]
        return pa.StructArray.from_arrays(
            predictions, ["expected_severity", "toxic_probability", "grade"]
        )


def train(
    docs: DataFrame,
    labels: DataFrame,
    flag_levels: int = 1,
    max_training_docs: int = MAX_TRAINING_DOCS,
) -> SeverityModel:
    """Fit a model to ``labels``, which have a ``doc_id`` and an integer ``grade``, where 0 is non-toxic.

    At most ``max_training_docs`` labelled documents are sampled by a hash of their id. Examples are deduplicated
    by text and grade, so that neutral words in a heavily duplicated text don't appear predictive of its grade.

    For binary (0/1) labels, ``flag_levels`` bins the positive examples into that many grades by quantile of
    their scores from an initial fit. These grades reflect the strength of the evidence, not human judgement.

    Labels with a null id or grade, or no matching document, are ignored. If an id has several labels, the highest
    grade is used. With fewer than two distinct grades, the model always predicts the only grade, or 0 if none.
    """
    sample = _sample_training_data(docs, labels, max_training_docs)
    min_grade, max_grade, mean, stddev = sample.agg(
        *[f("grade") for f in (F.min, F.max, F.avg, F.stddev_pop)]
    ).first()
    if min_grade == max_grade:
        return SeverityModel([], [], [min_grade or 0], [])

    terms = _select_toxic_terms(sample, mean, stddev)
    term_indices_udf = batch_udf(
        lambda texts: _get_term_indices(texts, terms).cast(pa.list_(pa.int32())),
        "array<int>",
    )
    examples = (
        sample.select("example", "grade", term_indices_udf("text").alias("terms"))
        .toArrow()
        .sort_by("example")
    )
    term_indices = examples["terms"].combine_chunks()
    targets = examples["grade"].to_numpy()
    doc_indices = term_indices.value_parent_indices().to_numpy()
    features = term_indices.flatten().to_numpy()
    if (min_grade, max_grade) == (0, 1) and flag_levels > 1:
        weights, _ = fit(doc_indices, features, targets, len(terms), PENALTY)
        targets = _grade_flags(
            targets,
            np.bincount(doc_indices, weights[features], len(targets)),
            flag_levels,
        )

    grades, ranks = np.unique(targets, return_inverse=True)
    weights, thresholds = fit(doc_indices, features, ranks, len(terms), PENALTY)
    return SeverityModel(terms, weights.tolist(), grades.tolist(), thresholds.tolist())


def save_model(spark: SparkSession, model: SeverityModel, path: str) -> None:
    """Save the model as JSON so later batches are scored consistently. Raise ``FileExistsError`` if ``path`` exists."""
    if storage.exists(spark, path) or not storage.create_text(
        spark, path, json.dumps(asdict(model)), generate_unique_id()
    ):
        raise FileExistsError(f"{path} exists already")


def load_model(spark: SparkSession, path: str) -> SeverityModel:
    """Load a model written by :func:`save_model`."""
    return SeverityModel(**json.loads(storage.read_text(spark, path)))


def score_toxicity(
    docs: DataFrame, model: SeverityModel, cutoff: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``expected_severity``, ``toxic_probability``, the median ``grade`` and ``toxic`` per row.

    A row is toxic if the probability of a grade above 0 is at least ``cutoff``. A null or empty text gets the
    same score as any text with none of the model's terms. Duplicate rows and null ids are preserved; other
    columns are dropped.
    """
    scored = docs.select(
        document_id(), _prediction_column(model).alias("predicted")
    ).select("doc_id", "predicted.*")
    return scored.withColumn("toxic", F.col("toxic_probability") >= cutoff)


def drop_toxic(docs: DataFrame, model: SeverityModel, cutoff: float = 0.5) -> DataFrame:
    """Drop the rows that :func:`score_toxicity` classifies as toxic, keeping all columns."""
    return docs.filter(_prediction_column(model)["toxic_probability"] < cutoff)


def _prediction_column(model: SeverityModel) -> Column:
    return batch_udf(
        model.predict, "expected_severity double, toxic_probability double, grade int"
    )(text_or_empty())


def text_features(texts: pa.Array, repeats: int = 1) -> pa.LargeListArray:
    """Extract each text's lowercase words and their hyphen-suffixed stems, each at most ``repeats`` times."""
    data, offsets = utf8_bytes(texts)
    words = split_words(strings_from_buffers(_PUNCTUATION_TO_SPACE[data], offsets))
    encoded_words = words.values.dictionary_encode()
    normalised = pc.utf8_lower(pc.utf8_trim(encoded_words.dictionary, EDGE_PUNCTUATION))
    features = pa.concat_arrays(
        [normalised, *[_extract_stems(normalised, length) for length in STEM_CHARS]]
    ).dictionary_encode()

    feature_ids = (
        features.indices.fill_null(-1)
        .to_numpy()
        .reshape(len(STEM_CHARS) + 1, -1)
        .T[encoded_words.indices.to_numpy()]
    )
    packed_keys = words.value_parent_indices().to_numpy()[:, None] << 32 | feature_ids
    packed_keys, counts = pc.value_counts(packed_keys[feature_ids >= 0]).flatten()
    doc_indices, feature_ids = np.divmod(
        np.repeat(packed_keys.to_numpy(), np.minimum(counts.to_numpy(), repeats)),
        1 << 32,
    )
    return as_lists(
        features.dictionary.take(feature_ids),
        np.bincount(doc_indices, minlength=len(texts)),
    )


def _extract_stems(words: pa.Array, length: int) -> pa.Array:
    """Return each word's first ``length`` characters plus a hyphen, or null if it is no longer than ``length``."""
    stems = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(words, 0, length), "", "-"
    )
    return pc.if_else(pc.greater(pc.utf8_length(words), length), stems, None)


def _get_term_indices(texts: pa.Array, terms: list[str]) -> pa.LargeListArray:
    """Map each text's features to their indices in ``terms``, dropping out-of-vocabulary features."""
    features = text_features(texts, MAX_REPEATS)
    term_indices = pc.index_in(features.values, pa.array(terms, pa.string()))
    doc_indices = (
        features.value_parent_indices().filter(term_indices.is_valid()).to_numpy()
    )
    return as_lists(
        term_indices.drop_null(), np.bincount(doc_indices, minlength=len(texts))
    )


def _sample_training_data(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` distinct (``text``, ``grade``) pairs, keyed by ``example``, without shuffling text."""
    valid_labels = labels.select(document_id(), F.col("grade").cast("int")).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(F.max("grade").alias("grade"))
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    labelled_docs = docs.select(document_id(), "text").join(
        F.broadcast(sampled_labels), "doc_id"
    )
    key_cols = {
        "example": F.xxhash64("text", "grade"),
        "row": F.monotonically_increasing_id(),
    }
    examples = stage(
        labelled_docs.select("grade", text_or_empty()).withColumns(key_cols)
    )
    first_row_ids = stage(
        examples.groupBy("example")
        .agg(F.min("row").alias("row"))
        .orderBy("example")
        .limit(limit)
    )
    return examples.join(F.broadcast(first_row_ids), "row", "left_semi")


def _select_toxic_terms(sample: DataFrame, mean: float, stddev: float) -> list[str]:
    """Select the terms most significantly associated with high grades, within the model and training size limits."""
    counts = count_terms(
        sample, TermSpec("term", "string", text_features), grade_sum=F.col("grade")
    )
    doc_freq = F.col("occurrences")
    effect_size = (F.col("grade_sum") / doc_freq - mean) / stddev
    z_score = effect_size * F.sqrt(doc_freq)
    is_eligible = (doc_freq >= MIN_TERM_DOCS) & (F.length("term") <= MAX_TERM_CHARS)
    significant_terms = counts.filter(
        is_eligible & (effect_size >= MIN_EFFECT) & (z_score >= MIN_Z_SCORE)
    )
    top_terms = (
        significant_terms.orderBy(z_score.desc(), "term").limit(MAX_TERMS).toArrow()
    )
    cumulative_entries = MAX_REPEATS * top_terms["occurrences"].to_numpy().cumsum()
    return (
        top_terms["term"].filter(cumulative_entries <= MAX_TRAINING_ENTRIES).to_pylist()
    )


def _grade_flags(flags: np.ndarray, scores: np.ndarray, num_levels: int) -> np.ndarray:
    bin_edges = np.quantile(scores[flags > 0], np.arange(1, num_levels) / num_levels)
    return flags * (1 + np.searchsorted(bin_edges, scores))
