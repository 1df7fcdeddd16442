"""Type casting and inference for CSV records read as strings, and cleaning of yearly indicator files."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import column
from trackframe.functions.numbers import (
    DECIMAL_PATTERN,
    INFINITY_PATTERN,
    INTEGER_PATTERN,
    parse_number,
    parse_year,
)
from trackframe.operators.filters import drop_null_rows, filter_equals, filter_not_equal
from trackframe.operators.projections import rename_columns, select_columns
from trackframe.schemas import Fields

# Maps indicator file headers to output column names.
INDICATOR_COLUMNS = {
    "Description": "year",
    "Population (GB+NI)": "population",
    "Unemployment rate": "unemployment_rate",
}
# Value in the first indicator column that marks a row of units rather than data.
UNITS_ROW = "Units"

_TYPES_BY_WIDTH = ["bigint", "double", "string"]


def cast_columns(records: DataFrame, fields: Fields) -> DataFrame:
    """Cast string columns to the types in ``fields``. Invalid values become null; no rows are dropped."""

    def cast_column(name: str, data_type: str) -> Column:
        value = column(name).try_cast(data_type)
        # The cast alone would also accept NaN and Java literals such as 12d and 0x1p3.
        return (
            F.when(
                F.trim(column(name)).rlike(f"{DECIMAL_PATTERN}|{INFINITY_PATTERN}"),
                value,
            )
            if data_type == "double"
            else value
        )

    return records.withColumns(
        {
            name: cast_column(name, data_type)
            for name, data_type in fields.items()
            if data_type != "string"
        }
    )


def infer_types(records: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Infer the narrowest type for each given string column, along with its value count and range.

    The candidate types are ``bigint``, ``double`` and ``string``. Empty columns default to ``string``.
    """
    text, spark = F.col("text"), records.sparkSession
    values = F.array(*map(column, column_names)).cast("array<string>")
    cells = records.select(F.posexplode(values).alias("place", "text"))
    # Add one null per column so that every column appears in the result, even for empty input.
    placeholders = spark.range(0, len(column_names), numPartitions=1).select(
        F.col("id").cast("int"), F.lit(None)
    )

    is_integer = text.rlike(INTEGER_PATTERN) & text.try_cast("bigint").isNotNull()
    bigint_width, double_width, string_width = range(len(_TYPES_BY_WIDTH))
    type_width = (
        F.when(is_integer, bigint_width)
        .when(text.rlike(DECIMAL_PATTERN), double_width)
        .when(text != "", string_width)
    )
    column_stats = (
        cells.union(placeholders)
        .withColumn("width", type_width)
        .withColumn(
            "number", F.when(F.col("width") < string_width, text.try_cast("double"))
        )
        .groupBy("place")
        .agg(
            F.lit(_TYPES_BY_WIDTH)[
                F.coalesce(F.max("width"), F.lit(string_width))
            ].alias("inferred_type"),
            F.count("width").alias("value_count"),
            F.min("number").alias("min_value"),
            F.max("number").alias("max_value"),
        )
    )
    is_numeric = F.col("inferred_type") != "string"
    return column_stats.select(
        F.lit(list(column_names))
        .cast("array<string>")[F.col("place")]
        .alias("column_name"),
        "inferred_type",
        "value_count",
        *[
            F.when(is_numeric, F.col(name)).alias(name)
            for name in ("min_value", "max_value")
        ],
    )


def _select_indicator_rows(
    records: DataFrame, columns: Mapping[str, str], keep: Sequence[str]
) -> DataFrame:
    selected = select_columns(records, [*keep, *columns])
    return rename_columns(
        filter_not_equal(selected, next(iter(columns)), UNITS_ROW), columns
    )


def clean_indicators(
    records: DataFrame,
    columns: Mapping[str, str] = INDICATOR_COLUMNS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Select and rename ``columns`` without casting, dropping units rows and rows with nulls."""
    return drop_null_rows(_select_indicator_rows(records, columns, keep))


def parse_indicators(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Parse year, population and unemployment rate. Values that aren't plain numbers become null."""
    return _select_indicator_rows(records, INDICATOR_COLUMNS, keep).withColumns(
        {
            "year": parse_year("year"),
            "population": parse_number("population", "bigint"),
            "unemployment_rate": parse_number("unemployment_rate"),
        }
    )


def get_units_rows(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return the units rows for population and unemployment, which the other indicator plans exclude."""
    label_column, *measure_columns = INDICATOR_COLUMNS
    units = select_columns(
        filter_equals(records, label_column, UNITS_ROW), [*keep, *measure_columns]
    )
    return rename_columns(
        units,
        {header: f"{INDICATOR_COLUMNS[header]}_unit" for header in measure_columns},
    )
