"""Select, rename and union helpers that treat column names literally."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from trackframe.functions.columns import column
from trackframe.functions.labels import UNKNOWN_CODE, code_label

# Spark's default name for the first CSV column when its header is blank.
UNNAMED_INDEX = "_c0"


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    return df.select(*map(column, names))


def rename_columns(df: DataFrame, new_names: Mapping[str, str]) -> DataFrame:
    """Rename columns simultaneously, so names can be swapped. Unlike Spark, raise if a column is missing."""
    if missing_cols := sorted(set(new_names) - set(df.columns)):
        raise ValueError(f"No such columns to rename: {missing_cols}")
    return df.toDF(*[new_names.get(name, name) for name in df.columns])


def drop_index_column(df: DataFrame) -> DataFrame:
    """Drop the unnamed leading index column of a CSV export."""
    return df.drop(UNNAMED_INDEX)


def label_codes(
    df: DataFrame, code_col: str, labels: Mapping[int, str], default: str = UNKNOWN_CODE
) -> DataFrame:
    """Add a ``<code_col>_label`` column with the label for each code."""
    return df.withColumn(f"{code_col}_label", code_label(code_col, labels, default))


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
