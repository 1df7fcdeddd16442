"""Reports on audio features: tempo, duration, loudness, key, mode and time signature."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions import labels
from trackframe.functions.numbers import (
    band_start,
    decade,
    is_finite,
    positive_or_null,
    round_to,
)
from trackframe.operators.aggregates import histogram, summary_rows, value_counts
from trackframe.operators.filters import filter_any_not_null, filter_not_null
from trackframe.operators.projections import label_codes
from trackframe.operators.quantiles import exact_quantile
from trackframe.operators.sampling import deterministic_sample
from trackframe.plans.catalog import DECIMALS, format_for_display
from trackframe.plans.tally import BAND_WIDTHS, mean_score, song_count
from trackframe.schemas import AUDIO_FEATURES, MEAN_SCORE, SCORE

MAJOR, MINOR = 1, 0

# Density grid resolution: cell widths in BPM, seconds and decibels, and the number of cells per unit of score.
CELL_WIDTHS = {"tempo": 10, "duration": 30, "loudness": 2}
SCORE_CELLS = 10


def _measured_features() -> dict[str, Column]:
    """Return the audio feature columns, with non-positive tempo and duration as null: zero means not measured."""
    return {
        "tempo": positive_or_null("tempo"),
        "duration": positive_or_null("duration"),
        "loudness": F.col("loudness"),
    }


def major_share() -> Column:
    """Build an aggregate for the share of major songs among those in major or minor; null if there are none."""
    mode = F.col("mode")
    return F.try_divide(F.count_if(mode == MAJOR), F.count_if(mode.isin(MAJOR, MINOR)))


def audio_overview(songs: DataFrame) -> DataFrame:
    """Return one row of counts, means and approximate medians. Only the medians include zero tempos and durations."""
    feature_exprs = _measured_features()
    agg_exprs = [
        F.count(expr).alias(f"songs_with_{name}")
        for name, expr in feature_exprs.items()
    ]
    for name, expr in feature_exprs.items():
        if name != "loudness":
            agg_exprs.append(
                round_to(F.percentile_approx(name, 0.5), DECIMALS[name]).alias(
                    f"median_{name}"
                )
            )
        agg_exprs.append(round_to(F.avg(expr), DECIMALS[name]).alias(f"avg_{name}"))
    return songs.agg(*agg_exprs, round_to(major_share(), 3).alias("major_share"))


def exact_medians(
    songs: DataFrame, features: Sequence[str] = ("tempo", "duration")
) -> DataFrame:
    """Return the lower median of each feature, without interpolation, or null if the feature has no values."""
    medians_df = exact_quantile(
        songs.unpivot([], list(features), "feature", "median"), "feature", "median", 0.5
    )

    def build_summary_row(feature: str) -> dict:
        matches_feature = F.col("feature") == feature
        count, median = (
            F.max(F.when(matches_feature, F.col(name)))
            for name in ("value_count", "median")
        )
        return {
            "feature": feature,
            "value_count": F.coalesce(count, F.lit(0)),
            "median": median,
        }

    return summary_rows(medians_df, map(build_summary_row, features))


def _count_songs_by_code(songs: DataFrame, code_col: str, tallied: bool) -> DataFrame:
    return value_counts(
        filter_not_null(songs, code_col), code_col, "song_count", song_count(tallied)
    )


def _count_labelled_codes(
    songs: DataFrame, code_col: str, code_labels: Sequence[str], tallied: bool
) -> DataFrame:
    counts_df = label_codes(
        _count_songs_by_code(songs, code_col, tallied),
        code_col,
        dict(enumerate(code_labels)),
    )
    return counts_df.orderBy(F.desc("song_count"), code_col)


def key_distribution(songs: DataFrame, tallied: bool = False) -> DataFrame:
    """Count songs per key code, most frequent first. Each unknown code gets its own row."""
    return _count_labelled_codes(songs, "key", labels.KEY_NAMES, tallied)


def mode_distribution(songs: DataFrame, tallied: bool = False) -> DataFrame:
    """Count songs per mode code, most frequent first. Each unknown code gets its own row."""
    return _count_labelled_codes(songs, "mode", labels.MODE_NAMES, tallied)


def time_signature_distribution(songs: DataFrame, tallied: bool = False) -> DataFrame:
    """Count songs per time signature, ordered by beats per bar."""
    code_col = "time_signature"
    counts_df = _count_songs_by_code(songs, code_col, tallied)
    return counts_df.withColumn(
        f"{code_col}_label", labels.time_signature_label(code_col)
    ).orderBy(code_col)


def _build_labelled_histogram(
    songs: DataFrame,
    feature: str,
    width: int,
    label_fn: Callable[[str, int], Column],
    tallied: bool,
) -> DataFrame:
    if tallied and width != BAND_WIDTHS[feature]:
        raise ValueError(
            f"A tally holds only {feature} bands of width {BAND_WIDTHS[feature]}"
        )
    agg_exprs = song_count(tallied).alias("song_count"), mean_score(tallied).alias(
        MEAN_SCORE
    )
    bands_df = histogram(songs, feature, width, *agg_exprs)
    start_col = bands_df.columns[0]
    return (
        format_for_display(bands_df)
        .withColumn(f"{feature}_band_label", label_fn(start_col, width))
        .orderBy(start_col)
    )


def tempo_bands(
    songs: DataFrame, width: int = BAND_WIDTHS["tempo"], tallied: bool = False
) -> DataFrame:
    """Return the song count and mean score per tempo band of ``width`` BPM."""
    return _build_labelled_histogram(
        songs, "tempo", width, labels.tempo_band_label, tallied
    )


def duration_bands(
    songs: DataFrame, width: int = BAND_WIDTHS["duration"], tallied: bool = False
) -> DataFrame:
    """Return the song count and mean score per duration band of ``width`` seconds."""
    return _build_labelled_histogram(
        songs, "duration", width, labels.duration_band_label, tallied
    )


def audio_scatter(
    songs: DataFrame,
    fraction: float = 0.35,
    seed: int = 7,
    limit: int = 1500,
    repeatable: bool = True,
) -> DataFrame:
    """Sample songs that have a score and at least one audio feature, for use in scatter plots.

    If ``repeatable`` is false, Spark's sampler is used and may stop at the limit, so the result depends on partitioning.
    """
    plottable_df = filter_any_not_null(filter_not_null(songs, SCORE), *AUDIO_FEATURES)
    points_df = plottable_df.select(
        "source_file", "title", "artist_name", *AUDIO_FEATURES, SCORE
    )
    if not repeatable:
        return format_for_display(
            points_df.sample(fraction=float(fraction), seed=seed).limit(limit)
        )
    return format_for_display(
        deterministic_sample(points_df, "source_file", fraction, seed, limit)
    )


def scatter_pairs(sample_df: DataFrame) -> DataFrame:
    """Unpivot the sample into points for the three scatter plots: one row per song and non-null feature."""
    pairs_df = sample_df.unpivot(
        ["source_file", SCORE], list(AUDIO_FEATURES), "feature", "feature_value"
    )
    return filter_not_null(pairs_df, "feature_value").select(
        "source_file", "feature", "feature_value", SCORE
    )


def score_density(songs: DataFrame) -> DataFrame:
    """Build a 2D histogram of score against each feature over all scored songs. Cells are keyed by their lower edges."""
    feature_edges = [
        band_start(name, width).alias(name) for name, width in CELL_WIDTHS.items()
    ]
    score_edge = band_start(F.col(SCORE) * SCORE_CELLS, 1) / SCORE_CELLS
    binned_df = filter_not_null(
        songs.select(*feature_edges, score_edge.alias("score_start")), "score_start"
    )
    points_df = binned_df.unpivot(
        ["score_start"], list(CELL_WIDTHS), "feature", "feature_start"
    )
    cells = filter_not_null(points_df, "feature_start").groupBy(
        "feature", "feature_start", "score_start"
    )
    return cells.agg(F.count("*").alias("song_count"))


def trends_by_decade(songs: DataFrame) -> DataFrame:
    """Return audio feature means, mean score and major share per decade. Songs without a year get a null decade."""
    means = [
        F.avg(expr).alias(f"avg_{name}")
        for name, expr in {**_measured_features(), SCORE: SCORE}.items()
    ]
    return songs.groupBy(decade("year").alias("decade")).agg(
        F.count("*").alias("song_count"), *means, major_share().alias("major_share")
    )


def score_correlation(songs: DataFrame) -> DataFrame:
    """Compute the Pearson correlation and least-squares regression of score on each audio feature."""

    def build_summary_row(feature: str) -> dict:
        is_valid = is_finite(feature) & is_finite(SCORE)
        x = F.when(is_valid, F.col(feature))
        y = F.when(is_valid, F.col(SCORE))
        # Comparing min and max is exact, whereas the computed variance of a constant can be slightly above zero.
        x_varies = F.min(x) < F.max(x)
        y_varies = F.min(y) < F.max(y)
        covariance = F.covar_pop(x, y)
        slope = F.when(x_varies, F.try_divide(covariance, F.var_pop(x)))
        stddev_product = F.sqrt(F.var_pop(x)) * F.sqrt(F.var_pop(y))
        return {
            "feature": feature,
            "pair_count": F.count(x),
            "correlation": F.when(
                x_varies & y_varies, F.try_divide(covariance, stddev_product)
            ),
            "slope": slope,
            "intercept": F.avg(y) - slope * F.avg(x),
        }

    return summary_rows(songs, map(build_summary_row, AUDIO_FEATURES))
