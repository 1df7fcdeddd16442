"""Exact quantiles. Spark's built-in ``percentile`` collects every distinct value of a group in one task."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.operators.joins import lookup_join_small, null_safe_join
from trackframe.operators.numbering import RANGE_ID, sort_into_ranges
from trackframe.workspace import checkpoint

# The sketch's relative rank error is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 2_000


def exact_quantile(
    df: DataFrame, group_col: str, value_col: str, quantile: float
) -> DataFrame:
    """Return each group's non-null value count n and the value at rank ``ceil(n * quantile)``.

    The distinct values near that rank are sorted into range partitions, and a running count is computed only
    for the range that contains it. Output columns: ``group_col``, ``value_count`` and ``value_col``.
    """
    values_df = checkpoint(
        df.filter(F.isnotnull(value_col)).select(group_col, value_col)
    )
    counts_df = (
        _clamp_to_quantile_bounds(values_df, group_col, value_col, quantile)
        .groupBy(group_col, value_col)
        .agg(F.count("*").alias("repeats"))
    )
    sorted_df, _ = sort_into_ranges(counts_df, [group_col, value_col])

    group_window = Window.partitionBy(group_col)
    total = F.sum("size").over(group_window)
    offset = F.sum("size").over(group_window.orderBy(RANGE_ID)) - F.col("size")
    target_ranges_df = (
        sorted_df.groupBy(group_col, RANGE_ID)
        .agg(F.sum("repeats").alias("size"))
        .withColumns(
            {
                "value_count": total,
                "wanted": F.greatest(F.ceil(total * quantile), F.lit(1)) - offset,
            }
        )
        .filter(F.col("wanted").between(1, F.col("size")))
    )

    running_count = F.sum("repeats").over(
        Window.partitionBy(group_col, RANGE_ID).orderBy(value_col)
    )
    return (
        null_safe_join(sorted_df, target_ranges_df, [group_col, RANGE_ID])
        .withColumn("passed", running_count)
        .filter(F.col("passed") >= F.col("wanted"))
        .groupBy(group_col, "value_count")
        .agg(F.min(value_col).alias(value_col))
    )


def _clamp_to_quantile_bounds(
    df: DataFrame, group_col: str, value_col: str, quantile: float
) -> DataFrame:
    """Clamp the values to bounds guaranteed to contain the quantile, which leaves the quantile unchanged.

    Nearly all values become equal to a bound, so counting them shuffles very little data.
    """
    margin = 3 / SKETCH_ACCURACY
    bound_quantiles = [max(quantile - margin, 0.0), min(quantile + margin, 1.0)]
    # Small groups aren't clamped because the margin covers too few ranks to be reliable.
    bounds = F.when(
        F.count("*") > SKETCH_ACCURACY,
        F.percentile_approx(value_col, bound_quantiles, SKETCH_ACCURACY),
    )
    bounds_df = df.groupBy(group_col).agg(bounds.alias("bounds"))
    clamped = F.least(F.greatest(value_col, F.get("bounds", 0)), F.get("bounds", 1))
    return lookup_join_small(df, bounds_df, [group_col]).select(
        group_col, clamped.alias(value_col)
    )
