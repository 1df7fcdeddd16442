"""Popularity prediction from audio and artist features, plus audio clustering and similarity search."""

import logging
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import all_of
from trackframe.functions.numbers import finite_or_null, is_finite, unit_hash
from trackframe.operators.clustering import k_means
from trackframe.operators.neighbours import nearest_neighbours
from trackframe.schemas import AUDIO_FEATURES, POPULARITY_THRESHOLD, SCORE
from trackframe.workspace import stage

log = logging.getLogger(__name__)

FEATURES = (*AUDIO_FEATURES, "artist_familiarity", "artist_hotttnesss")
TEST_FRACTION = 0.2
SPLIT_SEED = 11


@dataclass(frozen=True)
class Predictions:
    """Per-song predictions, with evaluation metrics from the held-out test set."""

    rows: DataFrame
    quality: dict[str, float | int | None]


def score_regression(songs: DataFrame) -> Predictions:
    """Predict each song's score by linear regression. Actual scores are returned alongside and never imputed."""
    examples = _prepare_examples(songs, F.col(SCORE))
    raw_score = _fit_linear_model(
        examples, LinearRegression(solver="normal"), lambda margin: margin
    )
    clipped_score = (
        F.when(raw_score < 0, 0.0).when(raw_score > 1, 1.0).otherwise(raw_score)
    )
    predictions = examples.select(
        "source_file",
        "role",
        F.col("label").alias(SCORE),
        clipped_score.alias("predicted_score"),
    )

    error = F.col("predicted_score") - finite_or_null(SCORE)
    metrics = _evaluate_on_test_set(
        predictions,
        rmse=F.sqrt(F.avg(error**2)),
        mean_absolute_error=F.avg(F.abs(error)),
    )
    log.info("Score regression on the test songs: %s", metrics)
    return Predictions(predictions, metrics)


def popular_song_classifier(
    songs: DataFrame, threshold: float = POPULARITY_THRESHOLD
) -> Predictions:
    """Predict the probability that each song's score is at least ``threshold``, using logistic regression."""
    examples = _prepare_examples(songs, (F.col(SCORE) >= threshold).cast("double"))
    probability = _fit_linear_model(
        examples, LogisticRegression(tol=1e-4), lambda margin: 1 / (1 + F.exp(-margin))
    )
    predictions = examples.withColumn("probability", probability)

    metrics = _evaluate_on_test_set(
        predictions, popular_share=F.avg("label"), mean_probability=F.avg("probability")
    )
    has_both_classes = 0 < (metrics["popular_share"] or 0) < 1
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability")
    metrics["roc_area"] = (
        evaluator.evaluate(predictions.filter(F.col("role") == "test"))
        if has_both_classes
        else None
    )
    log.info("Popularity classifier on the test songs: %s", metrics)
    return Predictions(
        predictions.select(
            "source_file",
            "role",
            F.col("label").cast("boolean").alias("popular"),
            "probability",
        ),
        metrics,
    )


def audio_clusters(songs: DataFrame, k: int = 8) -> DataFrame:
    """Group songs with valid tempo, duration and loudness into ``k`` clusters using k-means."""
    return k_means(_filter_valid_audio(songs), "source_file", AUDIO_FEATURES, k)


def similar_songs(songs: DataFrame, k: int = 5) -> DataFrame:
    """Find each song's ``k`` nearest neighbours by tempo, duration and loudness, where all three are valid.

    Features are scaled by their standard deviation, and constant features are ignored.
    """
    features = stage(_filter_valid_audio(songs).select("source_file", *AUDIO_FEATURES))
    stddevs = features.agg(
        *[
            F.when(F.min(name) < F.max(name), F.stddev_pop(name))
            for name in AUDIO_FEATURES
        ]
    ).first()
    scaled = {
        name: F.col(name) / stddev if stddev else F.lit(0.0)
        for name, stddev in zip(AUDIO_FEATURES, stddevs)
    }
    neighbours = nearest_neighbours(
        features.withColumns(scaled), "source_file", AUDIO_FEATURES, k, stored=True
    )
    return neighbours.withColumnRenamed("neighbour", "similar_file")


def _filter_valid_audio(songs: DataFrame) -> DataFrame:
    return songs.filter(
        all_of(map(is_finite, AUDIO_FEATURES))
        & (F.col("tempo") > 0)
        & (F.col("duration") > 0)
    )


def _prepare_examples(songs: DataFrame, label: Column) -> DataFrame:
    """Stage each song's split, label and finite features. The train/test split hashes only the path, not the values."""
    is_held_out = unit_hash("source_file", SPLIT_SEED) < TEST_FRACTION
    split = (
        F.when(label.isNull(), "unscored").when(is_held_out, "test").otherwise("train")
    )
    features = [finite_or_null(name).alias(name) for name in FEATURES]
    return stage(
        songs.select(
            "source_file", split.alias("role"), label.alias("label"), *features
        )
    )


def _fit_linear_model(
    examples: DataFrame,
    estimator: LinearRegression | LogisticRegression,
    inverse_link: Callable[[Column], Column],
) -> Column:
    """Fit a linear model on the training set and return its prediction as a column expression.

    Missing features are imputed with their training mean. If the label or all features have no variance,
    the prediction falls back to the mean label.
    """
    train = examples.filter((F.col("role") == "train") & is_finite("label"))
    summaries = [
        F.struct(
            F.avg(name).alias("mean"), (F.min(name) < F.max(name)).alias("varies")
        ).alias(name)
        for name in ("label", *FEATURES)
    ]
    train_stats = train.agg(*summaries).first()
    features = [
        F.coalesce(name, F.lit(train_stats[name].mean))
        for name in FEATURES
        if train_stats[name].varies
    ]
    if not features or not train_stats.label.varies:
        return F.lit(train_stats.label.mean).cast("double")

    model = estimator.fit(
        train.select(array_to_vector(F.array(*features)).alias("features"), "label")
    )
    terms = (
        feature * float(weight) for feature, weight in zip(features, model.coefficients)
    )
    return inverse_link(sum(terms, model.intercept))


def _evaluate_on_test_set(predictions: DataFrame, **metrics: Column) -> dict:
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return (
        predictions.filter(F.col("role") == "test")
        .agg(F.count("*").alias("test_songs"), *metric_exprs)
        .first()
        .asDict()
    )
