"""Test the audio scatter report with Spark's built-in sampling."""

import math

from tests.compare import collect_rows
from trackframe.plans.audio import audio_scatter
from trackframe.queries import inputs
from trackframe.workspace import stage


def test_random_sample_of_plottable_songs_respects_fraction_and_limit(
    spark, sample_dir
):
    songs = stage(inputs.songs(spark, sample_dir))
    plottable = set(collect_rows(audio_scatter(songs, fraction=1.0, limit=100_000)))

    sample = collect_rows(audio_scatter(songs, limit=100_000, repeatable=False))

    assert len(plottable.intersection(sample)) == len(sample)
    assert abs(len(sample) - 0.35 * len(plottable)) < 5 * math.sqrt(
        len(plottable) * 0.35 * 0.65
    )
    assert audio_scatter(songs, limit=50, repeatable=False).count() == 50
