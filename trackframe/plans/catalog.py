"""Songs as people see them: defaults filled in, numbers rounded and codes named."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.labels import (
    DEFAULT_TEXT,
    fill_default,
    key_label,
    mode_label,
)
from trackframe.functions.numbers import nan_to_null, round_to, to_minutes
from trackframe.operators.numbering import partition_by_range, with_row_index
from trackframe.schemas import AUDIO_FEATURES, MEAN_SCORE, PEAK_SCORE, SCORE

# The decimals that each measure is shown with.
DECIMALS = {
    SCORE: 3,
    PEAK_SCORE: 3,
    MEAN_SCORE: 3,
    "tempo": 1,
    "duration": 1,
    "loudness": 1,
}

# The catalog shows the rounded score but is ordered by this unrounded copy.
EXACT_SCORE = "exact_score"

CATALOG_COLUMNS = (
    "song_id",
    "title",
    "artist_name",
    "release",
    "artist_location",
    "year",
    SCORE,
    "artist_familiarity",
    "artist_hotttnesss",
    "tempo",
    "duration",
    "loudness",
    "key",
    "mode",
    "time_signature",
    "duration_minutes",
    "key_label",
    "mode_label",
)


def format_for_display(rows: DataFrame) -> DataFrame:
    """Fill and round whichever of the usual text columns and measures the rows have."""
    filled = {name: fill_default(name) for name in DEFAULT_TEXT if name in rows.columns}
    rounded = {
        name: round_to(name, places)
        for name, places in DECIMALS.items()
        if name in rows.columns
    }
    return rows.withColumns(filled | rounded)


def catalog(songs: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """One displayed row per song: any ``keep`` columns, the ``CATALOG_COLUMNS`` and ``EXACT_SCORE``."""
    derived = {
        "duration_minutes": to_minutes("duration"),
        "key_label": key_label("key"),
        "mode_label": mode_label("mode"),
        EXACT_SCORE: F.col(SCORE),
    }
    return format_for_display(songs.withColumns(derived)).select(
        *keep, *CATALOG_COLUMNS, EXACT_SCORE
    )


def catalog_order(score: str = EXACT_SCORE) -> list[Column]:
    """Most popular first, then oldest, then by id. Missing values always come last."""
    return [
        F.desc_nulls_last(score),
        F.asc_nulls_last("year"),
        F.asc_nulls_last("song_id"),
    ]


def _catalog_sort_key() -> Column:
    """One value for each song that ascends in :func:`catalog_order`. There NaN is the highest score."""
    return F.struct(
        F.isnull(SCORE).alias("lacks_score"),
        (-nan_to_null(SCORE)).alias("negated_score"),
        F.isnull("year").alias("lacks_year"),
        "year",
        F.isnull("song_id").alias("lacks_id"),
        "song_id",
    )


def sorted_catalog(songs: DataFrame, stored: bool = False) -> DataFrame:
    """The whole catalog in its order, with a ``position`` from 1. Labels are added after the sort.

    A plain sort takes two passes, so it is used only if the songs are already ``stored`` or cached.
    """
    shown = songs.select(*[name for name in CATALOG_COLUMNS if name in songs.columns])
    if not stored:
        # Rounded values compress better in the shuffle, and rounding them again leaves them as they are.
        shown = shown.withColumns(
            {name: round_to(name, DECIMALS[name]) for name in AUDIO_FEATURES}
        )
        shown = partition_by_range(shown, _catalog_sort_key(), "song_id")
    numbered = with_row_index(
        shown, catalog_order(SCORE), "position", start=1, in_ranges=not stored
    )
    return catalog(numbered, keep=["position"]).drop(EXACT_SCORE)
