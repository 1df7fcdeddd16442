"""Value counts, histograms and whole-table summaries."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.numbers import band_start
from trackframe.operators.filters import filter_positive, filter_not_null


def value_counts(
    df: DataFrame, col_name: str, count_col: str, count_expr: Column | None = None
) -> DataFrame:
    """Return one row per distinct value of a column, including null, with its row count in ``count_col``.

    For pre-aggregated input, pass the aggregate that sums the existing counts as ``count_expr``.
    """
    return df.groupBy(col_name).agg(
        (F.count("*") if count_expr is None else count_expr).alias(count_col)
    )


def histogram(
    df: DataFrame, col_name: str, width: int, *agg_exprs: Column
) -> DataFrame:
    """Aggregate the positive values of a column in bins of ``width``, keyed by ``<col_name>_band_start``."""
    bin_col = f"{col_name}_band_start"
    binned_df = filter_positive(df, col_name).withColumn(
        bin_col, band_start(col_name, width)
    )
    return filter_not_null(binned_df, bin_col).groupBy(bin_col).agg(*agg_exprs)


def summary_rows(
    df: DataFrame, row_specs: Iterable[Mapping[str, Column | str | int]]
) -> DataFrame:
    """Compute one row per mapping of aggregates and literals in a single pass, even if the input is empty."""
    structs = [
        F.struct(*[F.lit(value).alias(name) for name, value in spec.items()])
        for spec in row_specs
    ]
    return df.agg(F.array(*structs).alias("lines")).select(F.inline("lines"))
