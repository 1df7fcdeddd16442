"""Join tracks to artist data and to bar, beat and tatum timings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import (
    SECONDS_PER_MINUTE,
    finite_or_null,
    is_finite,
    positive_or_null,
)
from trackframe.operators.joins import skew_join, count_rows_by_key
from trackframe.schemas import SCORE, TIMING_FIELDS

ARTIST_COLUMNS = (
    "song_id",
    "artist_name",
    "artist_familiarity",
    "artist_hotttnesss",
    "artist_latitude",
    "artist_longitude",
    "artist_location",
    "artist_id",
)
TRACK_COLUMNS = ("song_id", "track_id", "title", "duration", "year", SCORE)
RHYTHM_COLUMNS = (
    "song_id",
    "tempo",
    "bars_start",
    "beats_start",
    "time_signature",
    "tatums_start",
    "mode",
    "key",
)


def _side(extract: DataFrame, file_column: str, columns: Sequence[str]) -> DataFrame:
    return extract.select(F.col("source_file").alias(file_column), *columns)


def join_track_rhythm(tracks: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Inner join tracks and rhythm rows on the raw song id, keeping each side's source file."""
    join_inputs = [
        _side(tracks, "track_file", TRACK_COLUMNS),
        _side(rhythm, "rhythm_file", RHYTHM_COLUMNS),
    ]
    return skew_join(join_inputs, ["song_id"]).select(
        "track_file", "rhythm_file", *TRACK_COLUMNS, *RHYTHM_COLUMNS[1:]
    )


def join_song_profile(
    artists: DataFrame, tracks: DataFrame, rhythm: DataFrame
) -> DataFrame:
    """Build the 20-column song profile by inner joining the three extracts on the raw song id.

    An id in n files fans out to n cubed rows. Even a hundred duplicates cause skew, so join keys are counted exactly.
    """
    join_inputs = [
        _side(artists, "artist_file", ARTIST_COLUMNS),
        _side(tracks, "track_file", TRACK_COLUMNS),
        _side(rhythm, "rhythm_file", RHYTHM_COLUMNS),
    ]
    return skew_join(join_inputs, ["song_id"], estimate_fraction=1.0).drop(
        "artist_file", "track_file", "rhythm_file"
    )


def profile_row_counts(
    artists: DataFrame, tracks: DataFrame, rhythm: DataFrame
) -> dict[str, int]:
    """Compute the row count of each extract and each join result from per-key counts."""
    extract_names = ["artists", "tracks", "rhythm"]
    key_counts = count_rows_by_key(
        [artists, tracks, rhythm], ["song_id"], extract_names
    )
    count_exprs = {name: F.col(name) for name in extract_names}
    count_exprs["tracks_with_rhythm"] = F.when(
        F.isnotnull("song_id"), count_exprs["tracks"] * count_exprs["rhythm"]
    )
    count_exprs["profiles"] = count_exprs["artists"] * count_exprs["tracks_with_rhythm"]
    totals = key_counts.agg(*[F.sum(expr) for expr in count_exprs.values()]).first()
    return {name: total or 0 for name, total in zip(count_exprs, totals)}


def beat_tempo_check(rhythm: DataFrame) -> DataFrame:
    """Count each track's finite bar, beat and tatum timings, and compare its beat-derived and reported tempos."""
    finite_timings = rhythm.withColumns(
        {name: F.filter(name, is_finite) for name in TIMING_FIELDS}
    )
    count_exprs = {
        f"{unit}_count": F.coalesce(F.array_size(f"{unit}s_start"), F.lit(0))
        for unit in ("bar", "beat", "tatum")
    }
    span_seconds = F.array_max("beats_start") - F.array_min("beats_start")
    beat_tempo = F.try_divide(
        (count_exprs["beat_count"] - 1) * float(SECONDS_PER_MINUTE), span_seconds
    )
    tempo_ratio = F.col("beat_tempo") / positive_or_null(finite_or_null("tempo"))
    metrics = finite_timings.withColumns({**count_exprs, "beat_tempo": beat_tempo})
    return metrics.select(
        "source_file", *count_exprs, "beat_tempo", tempo_ratio.alias("tempo_ratio")
    )
