"""Machine learning queries on the song table."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans import models
from trackframe.queries.inputs import songs


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted and actual score for each song."""
    return models.score_regression(songs(spark, data_dir)).rows


def popular_song_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each song's probability of being popular."""
    return models.popular_song_classifier(songs(spark, data_dir)).rows


def audio_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group songs into eight clusters using tempo, duration and loudness as features."""
    return models.audio_clusters(songs(spark, data_dir))


def similar_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each song's five nearest neighbours by tempo, duration and loudness."""
    return models.similar_songs(songs(spark, data_dir))
