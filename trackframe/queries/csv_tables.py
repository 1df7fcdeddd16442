"""Queries on the collection's CSV files: the two extract exports and the yearly indicators."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.jobs import csv_tables
from trackframe.operators.projections import union_by_name
from trackframe.plans.csv_tables import parse_indicators, get_units_rows
from trackframe.sources.collection import table_path
from trackframe.workspace import generate_temp_path

EXPORT_TABLES = ("analysis_csv", "metadata_csv")


def merge_exports_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the analysis and metadata exports by row position, write the result to CSV and read it back."""
    analysis_path, metadata_path = (
        table_path(data_dir, table) for table in EXPORT_TABLES
    )
    return csv_tables.merge_exports(
        spark, analysis_path, metadata_path, generate_temp_path(spark, "merged")
    ).read()


def stack_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the analysis and metadata exports and assign consecutive row numbers."""
    analysis_path, metadata_path = (
        table_path(data_dir, table) for table in EXPORT_TABLES
    )
    return csv_tables.stack_exports(spark, analysis_path, metadata_path)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inferred type and value range of each column in the exports."""
    inferred = {
        table: csv_tables.read_inferred(spark, table_path(data_dir, table))
        for table in EXPORT_TABLES
    }
    return union_by_name(
        *[
            result.columns.select(F.lit(name).alias("source"), "*")
            for name, result in inferred.items()
        ]
    )


def indicator_csv_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write complete rows of year, population and unemployment rate to CSV and read them back."""
    source_path = table_path(data_dir, "indicator_csv")
    return csv_tables.clean_indicator_csv(
        spark, source_path, generate_temp_path(spark, "indicators")
    ).written.read()


def indicator_parse_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the year, population and unemployment rate of each indicator row as numbers."""
    records = csv_tables.read_indicators(spark, table_path(data_dir, "indicator_csv"))
    return parse_indicators(records, keep=["file_id", "line_no"])


def indicator_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the indicator rows that specify the units for population and unemployment."""
    records = csv_tables.read_indicators(spark, table_path(data_dir, "indicator_csv"))
    return get_units_rows(records, keep=["file_id", "line_no"])
