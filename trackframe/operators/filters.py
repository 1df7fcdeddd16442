"""Row filters for null checks and value comparisons."""

from pyspark.sql import DataFrame

from trackframe.functions.columns import all_of, any_of, column


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Keep rows where all of the given columns are non-null."""
    return df.filter(all_of(column(col_name).isNotNull() for col_name in col_names))


def filter_any_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Keep rows where at least one of the given columns is non-null."""
    return df.filter(any_of(column(col_name).isNotNull() for col_name in col_names))


def filter_positive(df: DataFrame, col_name: str) -> DataFrame:
    """Keep rows where the column is positive, excluding NaN, which Spark treats as greater than zero."""
    value = column(col_name)
    return df.filter((value > 0) & ~value.isNaN())


def filter_equals(df: DataFrame, col_name: str, value: object) -> DataFrame:
    return df.filter(column(col_name).eqNullSafe(value))


def filter_not_equal(df: DataFrame, col_name: str, value: object) -> DataFrame:
    """Keep the rows that :func:`filter_equals` drops, including nulls unless ``value`` is null."""
    return df.filter(~column(col_name).eqNullSafe(value))


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return filter_not_null(df, *df.columns)
