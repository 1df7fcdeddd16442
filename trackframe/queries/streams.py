"""Queries that replay a stored feed through a streaming job and return its final table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from trackframe.queries.inputs import song_files_path
from trackframe.schemas import DELIVERY_FIELDS, packed_file_fields
from trackframe.sources.collection import table_path
from trackframe.sources.versions import current
from trackframe.streaming import deliveries, files
from trackframe.streaming.feeds import replay
from trackframe.workspace import generate_temp_path


def _backfill(
    spark: SparkSession,
    data_dir: str,
    start_job: Callable[[DataFrame, str], StreamingQuery],
) -> str:
    """Run a streaming job over all deliveries and return its target path."""
    target = generate_temp_path(spark, "stream")
    start_job(
        replay(spark, table_path(data_dir, "song_deliveries"), DELIVERY_FIELDS), target
    ).awaitTermination()
    return target


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode song files as they arrive and return a cleaned record for each valid file."""
    target = generate_temp_path(spark, "stream")
    file_stream = replay(
        spark, song_files_path(data_dir), packed_file_fields("source_file")
    )
    files.start_file_ingest(file_stream, target).awaitTermination()
    return files.read_landed_records(spark, target)


def stream_song_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery stream and return the latest version of each song."""
    return deliveries.read_current_songs(
        spark, _backfill(spark, data_dir, deliveries.start_song_upsert)
    )


def stream_yearly_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly peak scores and popular-song counts from the latest version of each song."""
    return current(
        spark, _backfill(spark, data_dir, deliveries.start_yearly_trends)
    ).read(deliveries.TRENDS_TABLE)


def stream_top_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 artists by peak score across all delivered versions."""
    return current(
        spark, _backfill(spark, data_dir, deliveries.start_top_artists)
    ).read(deliveries.RANKING_TABLE)


def stream_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily completeness and lateness metrics for the delivery feed."""
    return current(
        spark, _backfill(spark, data_dir, deliveries.start_daily_coverage)
    ).read(deliveries.COVERAGE_TABLE)
