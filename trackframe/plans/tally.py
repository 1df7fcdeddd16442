"""Single-pass pre-aggregation for all reports that group songs by year, code or band.

When called with ``tallied``, these reports take the output of :func:`preaggregate_songs` instead of the
song table. The pre-aggregate supports only their default band widths and popularity threshold.
"""

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import band_start, positive_or_null
from trackframe.schemas import POPULARITY_THRESHOLD, SCORE

# Tempo in BPM, duration in seconds.
BAND_WIDTHS = {"tempo": 20, "duration": 60}

_GROUPING_SETS = [
    ["year", "is_popular"],
    ["key", "mode", "time_signature"],
    ["tempo"],
    ["duration"],
]


def preaggregate_songs(songs: DataFrame) -> DataFrame:
    """Aggregate song counts, total score and maximum score over each grouping set.

    Columns outside a row's grouping set are null. Reports filter out nulls, so songs are not double-counted.
    """
    # Represent each band by a value just above its lower bound, since zero means a missing tempo or duration.
    bands = {
        name: band_start(positive_or_null(name), width) + 0.5
        for name, width in BAND_WIDTHS.items()
    }
    binned_songs = songs.withColumns(
        {**bands, "is_popular": F.col(SCORE) >= POPULARITY_THRESHOLD}
    )
    return binned_songs.groupingSets(_GROUPING_SETS, *chain(*_GROUPING_SETS)).agg(
        F.count("*").alias("song_count"),
        F.count(SCORE).alias("scored_count"),
        F.sum(SCORE).alias("score_total"),
        F.max(SCORE).alias(SCORE),
    )


def song_count(tallied: bool) -> Column:
    """Return an aggregate expression for the song count."""
    return F.sum("song_count") if tallied else F.count("*")


def mean_score(tallied: bool) -> Column:
    """Return an aggregate expression for the mean of non-null scores (null if there are none)."""
    return (
        F.try_divide(F.sum("score_total"), F.sum("scored_count"))
        if tallied
        else F.avg(SCORE)
    )
