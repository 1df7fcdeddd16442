"""Queries that summarise and rank the song table."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans import catalog, identity, places, rankings, summaries, trends
from trackframe.queries.inputs import read_raw_records, songs


def overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return song and artist counts, non-null field counts and the year range."""
    return summaries.overview(songs(spark, data_dir))


def coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of songs with a year and the share with an artist location."""
    return summaries.coverage(songs(spark, data_dir))


def top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most popular songs."""
    return rankings.top_songs(songs(spark, data_dir))


def top_songs_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most popular songs per release year."""
    return rankings.top_songs_per_year(songs(spark, data_dir))


def top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists by peak score, with track counts and sample titles."""
    return rankings.top_artists(songs(spark, data_dir))


def yearly_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum score per release year."""
    return trends.yearly_peak(songs(spark, data_dir))


def popular_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count popular songs by release year."""
    return trends.popular_by_year(songs(spark, data_dir))


def genre_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the scored-song count, peak score and popular-song count by genre and release year."""
    return trends.genre_year_trends(read_raw_records(spark, data_dir))


def trend_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile yearly trends between the raw records and the song table."""
    return trends.trend_reconciliation(read_raw_records(spark, data_dir))


def sorted_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full display catalog sorted by popularity."""
    return catalog.sorted_catalog(songs(spark, data_dir))


def artist_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist, with song counts, peak score and active years."""
    return identity.artist_table(songs(spark, data_dir))


def release_table_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per artist and release, summarising its songs, total duration, years and most popular title."""
    return identity.release_table(songs(spark, data_dir))


def artist_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each artist id to a connected component of ids linked by shared names."""
    return identity.artist_identity_groups(songs(spark, data_dir))


def artist_location_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute song count, artist count and mean score by artist coordinates, with one row for missing locations."""
    return places.location_map(read_raw_records(spark, data_dir))
