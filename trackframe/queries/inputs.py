"""Input tables shared by most queries."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans.songs import clean_records, song_table
from trackframe.sources.collection import read_table, table_path


def read_raw_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "song_records")


def read_cleaned_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_records(read_raw_records(spark, data_dir))


def songs(spark: SparkSession, data_dir: str) -> DataFrame:
    return song_table(read_raw_records(spark, data_dir))


def song_files_path(data_dir: str) -> str:
    return table_path(data_dir, "song_files")
