"""Streaming ingestion that decodes song files as they land."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackframe.jobs.ingest import decode_songs
from trackframe.schemas import SONG_FIELDS, to_ddl
from trackframe.sources.song_files import skipped
from trackframe.sources.trees import RECURSIVE_GLOB, matches_glob
from trackframe.streaming.feeds import SongFileSource
from trackframe.streaming.sinks import start

_LANDED_FIELDS = {
    **SONG_FIELDS,
    "modified_at": "timestamp",
    "size_bytes": "bigint",
    "reason": "string",
    "detail": "string",
    "outcome": "string",
}


def start_file_ingest(
    files_df: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Append each file's cleaned record to a staging table, or reject the file with a reason.

    Records and rejects are two partitions of one file sink, so one commit covers both.
    """
    song_files_df = files_df.filter(matches_glob(RECURSIVE_GLOB))
    outcome = F.when(F.isnull("reason"), "record").otherwise("reject")
    decoded_df = (
        decode_songs(song_files_df)
        .withColumn("outcome", outcome)
        .select(*_LANDED_FIELDS)
    )
    writer = (
        decoded_df.writeStream.format("parquet")
        .partitionBy("outcome")
        .option("path", f"{target}/landed")
    )
    return start(writer, target, every)


def ingest_directory(
    spark: SparkSession,
    root: str,
    target: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Ingest the files under ``root``. If ``every`` is set, poll for new files at that interval until stopped."""
    source = SongFileSource(spark, root, f"{target}/arrivals", files_per_batch)
    source.record()
    query = start_file_ingest(source.stream(), target, every)
    try:
        poll_seconds = every and _parse_interval_seconds(spark, every)
        while poll_seconds and not query.awaitTermination(poll_seconds):
            source.record()
        query.awaitTermination()
    finally:
        query.stop()


def _parse_interval_seconds(spark: SparkSession, interval: str) -> int:
    epoch_plus_interval = F.timestamp_seconds(F.lit(0)) + F.lit(interval).cast(
        "interval"
    )
    return max(spark.range(1).select(F.unix_seconds(epoch_plus_interval)).first()[0], 1)


def _read_landed_partition(spark: SparkSession, target: str, outcome: str) -> DataFrame:
    return (
        spark.read.schema(to_ddl(_LANDED_FIELDS))
        .parquet(f"{target}/landed")
        .filter(F.col("outcome") == outcome)
    )


def read_landed_records(spark: SparkSession, target: str) -> DataFrame:
    """Return one cleaned record per valid file, with its ``modified_at``. Song ids are not deduplicated."""
    return _read_landed_partition(spark, target, "record").select(
        *SONG_FIELDS, "modified_at"
    )


def read_landed_rejects(spark: SparkSession, target: str) -> DataFrame:
    """Return the rejected files with their rejection reasons."""
    return skipped(_read_landed_partition(spark, target, "reject"))
