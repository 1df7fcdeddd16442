"""Size and completeness metrics for the song table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.operators.aggregates import summary_rows
from trackframe.schemas import SCORE


def overview(songs: DataFrame) -> DataFrame:
    """Return one row with the year range and counts of songs, distinct artist ids, and non-null scores, years and locations."""
    columns_by_metric = {
        "songs_with_hotness": SCORE,
        "songs_with_year": "year",
        "songs_with_location": "artist_location",
    }
    return songs.agg(
        F.count("*").alias("song_count"),
        F.count_distinct("artist_id").alias("artist_count"),
        *[F.count(name).alias(metric) for metric, name in columns_by_metric.items()],
        F.min("year").alias("min_year"),
        F.max("year").alias("max_year"),
    )


def coverage(
    songs: DataFrame, fields: Sequence[str] = ("year", "artist_location")
) -> DataFrame:
    """Return the count and share of non-null values for each field. The share is 0 for empty input."""
    total = F.count("*")
    return summary_rows(
        songs,
        (
            {
                "field": name,
                "filled_count": F.count(name),
                "song_count": total,
                "share": F.count(name) / F.greatest(total, F.lit(1)),
            }
            for name in fields
        ),
    )
