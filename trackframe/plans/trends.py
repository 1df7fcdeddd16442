"""Popularity trends by release year."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.text import clean_text
from trackframe.operators.aggregates import value_counts
from trackframe.operators.filters import filter_not_null
from trackframe.plans.catalog import format_for_display
from trackframe.plans.songs import (
    clean_records,
    dedup_songs,
    filter_scored_and_dated,
    song_table,
)
from trackframe.plans.tally import song_count
from trackframe.schemas import PEAK_SCORE, POPULARITY_THRESHOLD, SCORE


def peak_per_year(songs: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the unrounded maximum score for each year that has a scored song."""
    return (
        filter_not_null(songs, "year", SCORE)
        .groupBy(*by, "year")
        .agg(F.max(SCORE).alias(PEAK_SCORE))
    )


def yearly_peak(songs: DataFrame) -> DataFrame:
    """Return each year's rounded maximum score, sorted by year."""
    return format_for_display(peak_per_year(songs)).orderBy("year")


def popular_by_year(
    songs: DataFrame, threshold: float = POPULARITY_THRESHOLD, tallied: bool = False
) -> DataFrame:
    """Count songs per year with an unrounded score of at least ``threshold``, omitting years with none."""
    if tallied and threshold != POPULARITY_THRESHOLD:
        raise ValueError(
            f"A tally counts popular songs only from a score of {POPULARITY_THRESHOLD}"
        )
    popular_songs = filter_not_null(songs, "year").filter(F.col(SCORE) >= threshold)
    return value_counts(
        popular_songs, "year", "popular_song_count", song_count(tallied)
    ).orderBy("year")


def year_trends(
    records: DataFrame, threshold: float = POPULARITY_THRESHOLD, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the yearly song count, unrounded peak score and popular-song count of scored records, raw or cleaned."""
    grouped_by_year = filter_scored_and_dated(records).groupBy(*by, "year")
    return grouped_by_year.agg(
        F.count("*").alias("song_count"),
        F.max(SCORE).alias(PEAK_SCORE),
        F.count_if(F.col(SCORE) >= threshold).alias("popular_song_count"),
    )


def genre_year_trends(records: DataFrame) -> DataFrame:
    """Compute the song table's yearly trends by genre. Songs without a genre are grouped under null."""
    songs = dedup_songs(clean_records(records, keep=["genre"]))
    return year_trends(songs.withColumn("genre", clean_text("genre")), by=["genre"])


def trend_reconciliation(records: DataFrame) -> DataFrame:
    """Reconcile yearly trends between the raw records and the song table to show the effect of cleaning."""
    raw_trends = year_trends(records).toDF(
        "year", "raw_count", "raw_peak", "raw_popular"
    )
    song_trends = year_trends(song_table(records)).toDF(
        "year", "song_count", "song_peak", "song_popular"
    )
    count_columns = ["raw_count", "song_count", "raw_popular", "song_popular"]
    metrics_match = F.col("raw_peak").eqNullSafe(F.col("song_peak")) & (
        F.col("raw_popular") == F.col("song_popular")
    )
    joined = raw_trends.join(song_trends, "year", "full").fillna(0, count_columns)
    return joined.select(
        "year", *count_columns, "raw_peak", "song_peak", metrics_match.alias("agrees")
    )
