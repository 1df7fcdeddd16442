"""Test the sorted catalog against a reference orderBy of the catalog rows."""

import math
import random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.compare import max_partition_fraction, collect_rows
from trackframe.plans.catalog import EXACT_SCORE, catalog, catalog_order, sorted_catalog
from trackframe.queries import inputs
from trackframe.schemas import AUDIO_FEATURES, SCORE, SONG_FIELDS
from trackframe.workspace import stage


def make_synthetic_songs(spark, count: int):
    """Generate songs where about a third have a null score and year, one has a null ID and the first five are duplicated."""
    rng = random.Random(3)
    scores = [math.nan, math.inf, -math.inf, 0.0, -0.0, 0.4996, 0.5, *[None] * 7]
    feature_values = [
        None,
        math.nan,
        math.inf,
        -0.04,
        0.25,
        0.35,
        89.95,
        123.456,
        2.0**52 / 7,
        1e308,
    ]
    columns = {
        "song_id": [f"{rng.choice('aZé～🎵')}{i}" if i else None for i in range(count)],
        SCORE: rng.choices(scores, k=count),
        "year": rng.choices([1990, 2005, None], [1, 1, 4], k=count),
        **{name: rng.choices(feature_values, k=count) for name in AUDIO_FEATURES},
    }
    arrow_types = {"string": pa.string(), "double": pa.float64(), "int": pa.int32()}
    schema = pa.schema(
        {name: arrow_types[dtype] for name, dtype in SONG_FIELDS.items()}
    )
    table = pa.table(
        {name: columns.get(name, [None] * count) for name in SONG_FIELDS}, schema
    )
    return stage(spark.createDataFrame(pa.concat_tables([table, table[:5]])))


@pytest.mark.parametrize("count", [0, 3, 500, 60_000])
def test_sorts_rows_with_nulls_ties_and_duplicates(spark, settings, count):
    settings({"spark.sql.shuffle.partitions": 40})
    songs = make_synthetic_songs(spark, count)
    expected = collect_rows(catalog(songs).orderBy(*catalog_order()).drop(EXACT_SCORE))
    assert collect_rows(sorted_catalog(songs)) == [
        (position, *row) for position, row in enumerate(expected, start=1)
    ]


def test_ties_do_not_cause_skew_and_small_catalog_uses_one_partition(spark):
    assert (
        max_partition_fraction(sorted_catalog(make_synthetic_songs(spark, 100_000)))
        < 0.2
    )
    assert (
        max_partition_fraction(sorted_catalog(make_synthetic_songs(spark, 2000))) == 1
    )


def test_full_song_rows_are_computed_only_once(spark, sample_dir):
    titles_computed = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def count_calls(title):
        titles_computed.add(1)
        return title

    rows = sorted_catalog(
        inputs.songs(spark, sample_dir).withColumn("title", count_calls("title"))
    ).collect()

    assert titles_computed.value == len(rows)
