"""Approximate aggregations using mergeable sketches, which shuffle kilobytes instead of the full table."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import decade
from trackframe.schemas import AUDIO_FEATURES, SCORE

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_PRECISION = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 4_000
# Tracking this many values bounds the error of each count to 0.03% of the total rows.
TRACKED_VALUES = 10_000
# Number of tasks that pre-aggregate the top-k sketches before the final merge.
MERGE_GROUPS = 256


def distinct_by_year(cleaned_records: DataFrame) -> DataFrame:
    """Estimate distinct song and artist counts per year, for ``undated`` records and for ``all`` records."""
    id_columns = {"approx_songs": "song_id", "approx_artists": "artist_id"}
    scope = F.coalesce(F.col("year").cast("string"), F.lit("undated"))
    yearly_sketches = cleaned_records.groupBy(scope.alias("scope")).agg(
        F.count("*").alias("record_count"),
        *[
            F.hll_sketch_agg(source, DISTINCT_PRECISION).alias(name)
            for name, source in id_columns.items()
        ],
    )
    overall_sketches = yearly_sketches.agg(
        F.lit("all").alias("scope"),
        F.coalesce(F.sum("record_count"), F.lit(0)).alias("record_count"),
        *[F.hll_union_agg(name).alias(name) for name in id_columns],
    )

    def estimate_cardinality(sketch_column: str) -> Column:
        # The self-union forces an estimate from the registers alone, making it independent of row order.
        return F.coalesce(
            F.hll_sketch_estimate(F.hll_union(sketch_column, sketch_column)), F.lit(0)
        )

    return yearly_sketches.unionByName(overall_sketches).withColumns(
        {name: estimate_cardinality(name) for name in id_columns}
    )


def audio_quantiles(
    songs: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate percentiles of each audio feature and the score per decade, without interpolation."""
    fractions = [percentile / 100 for percentile in percentiles]
    summaries = [
        F.struct(
            F.lit(name).alias("feature"),
            F.count(name).alias("value_count"),
            F.percentile_approx(name, fractions, QUANTILE_ACCURACY).alias("estimates"),
        )
        for name in (*AUDIO_FEATURES, SCORE)
    ]
    return (
        songs.groupBy(decade("year").alias("decade"))
        .agg(F.array(*summaries).alias("features"))
        .select("decade", F.inline("features"))
        .select("*", F.posexplode("estimates").alias("place", "estimate"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("place")])
        .select("decade", "feature", "percent", "value_count", "estimate")
    )


def frequent_values(
    cleaned_records: DataFrame,
    fields: Sequence[str] = ("song_id", "artist_id", "artist_name", "title"),
    min_support: float = 0.005,
) -> DataFrame:
    """Find likely hot keys: values in at least a ``min_support`` fraction of rows, with estimated counts.

    There are no false negatives, but values with a frequency as low as ``0.8 * min_support`` may be included.
    """
    cutoff = 0.9 * min_support
    num_candidates = math.ceil(1 / (0.8 * min_support)) + 1
    max_items_tracked = F.lit(max(TRACKED_VALUES, 40 * num_candidates))
    sketches = [
        F.call_function(
            "approx_top_k_accumulate", F.col(name), max_items_tracked
        ).alias(name)
        for name in fields
    ]
    partial_sketches = (
        cleaned_records.groupBy(F.spark_partition_id() % MERGE_GROUPS)
        .agg(F.count("*").alias("rows"), *sketches)
        .unpivot(["rows"], list(fields), "field", "sketch")
    )
    merged_sketches = partial_sketches.groupBy("field").agg(
        F.sum("rows").alias("rows"),
        F.call_function(
            "approx_top_k_combine", F.col("sketch"), max_items_tracked
        ).alias("sketch"),
    )
    top_values = F.inline(
        F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(num_candidates))
    )
    return (
        merged_sketches.select(
            "field", "rows", top_values.alias("field_value", "approx_count")
        )
        .filter(
            F.isnotnull("field_value")
            & (F.col("approx_count") >= F.col("rows") * cutoff)
        )
        .drop("rows")
    )
