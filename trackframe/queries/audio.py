"""Queries on the audio features of the song table."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans import audio, estimates, rankings
from trackframe.queries.inputs import songs


def audio_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tempo, duration, loudness and the share of songs in a major key."""
    return audio.audio_overview(songs(spark, data_dir))


def audio_medians_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median tempo and duration."""
    return audio.exact_medians(songs(spark, data_dir))


def approx_audio_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of tempo, duration, loudness and score by decade."""
    return estimates.audio_quantiles(songs(spark, data_dir))


def key_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs by musical key."""
    return audio.key_distribution(songs(spark, data_dir))


def mode_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs by mode (major or minor)."""
    return audio.mode_distribution(songs(spark, data_dir))


def time_signature_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count songs by time signature."""
    return audio.time_signature_distribution(songs(spark, data_dir))


def tempo_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count and mean score for each 20 BPM tempo band."""
    return audio.tempo_bands(songs(spark, data_dir))


def duration_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song count and mean score for each one-minute duration band."""
    return audio.duration_bands(songs(spark, data_dir))


def top_fast_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 songs by tempo."""
    return rankings.top_fast_tracks(songs(spark, data_dir))


def audio_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of scored songs for plotting audio features against score."""
    return audio.audio_scatter(songs(spark, data_dir))


def scatter_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the :func:`audio_scatter` sample into (feature value, score) pairs."""
    return audio.scatter_pairs(audio_scatter(spark, data_dir))


def audio_trends_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise tempo, duration, loudness, mode and popularity by decade."""
    return audio.trends_by_decade(songs(spark, data_dir))


def audio_score_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of tempo, duration and loudness with score across all songs."""
    return audio.score_correlation(songs(spark, data_dir))


def audio_score_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a 2D histogram of each audio feature against score for all scored songs."""
    return audio.score_density(songs(spark, data_dir))
