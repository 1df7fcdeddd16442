"""Streaming inputs: landing folders, replay of stored tables, and deduplication."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from trackframe import storage
from trackframe.schemas import Fields, to_ddl
from trackframe.sources.trees import glob_files, require_path
from trackframe.workspace import stage_with_count, generate_temp_path

MIN_REPLAY_FILE_BYTES = 128 << 10

_LISTING_FIELDS = {
    "source_file": "string",
    "location": "string",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
}


def read_parquet_stream(
    spark: SparkSession, folder: str, fields: Fields, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the rows of the Parquet files that land in ``folder``."""
    # By default Spark ignores files more than a week older than the newest one it has seen.
    reader = spark.readStream.schema(to_ddl(fields)).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(require_path(spark, folder))


@dataclass(frozen=True)
class SongFileSource:
    """Streaming source for song files at any depth under ``root``. Files must land atomically, e.g. by rename.

    Spark's file source would hold every name in one process, and skips empty files and names that start
    with a dot or an underscore. Instead, executors write the listing to a ``ledger`` table, which is streamed.
    """

    spark: SparkSession
    root: str
    ledger: str
    files_per_batch: int | None = None

    def record(self) -> None:
        """Append new files to the ledger. Files missed by an interrupted run are added on the next call."""
        new_files_df = glob_files(self.spark, self.root).select(*_LISTING_FIELDS)
        if storage.exists(self.spark, self.ledger):
            ledger_df = self.spark.read.schema(to_ddl(_LISTING_FIELDS)).parquet(
                self.ledger
            )
            new_files_df, new_file_count = stage_with_count(
                new_files_df.join(ledger_df, "source_file", "left_anti")
            )
            if not new_file_count:
                return
        new_files_df.write.mode("append").option(
            "maxRecordsPerFile", self.files_per_batch or 0
        ).parquet(self.ledger)

    def stream(self) -> DataFrame:
        """Return a stream with one row per file in the ledger."""
        return read_parquet_stream(
            self.spark,
            self.ledger,
            _LISTING_FIELDS,
            1 if self.files_per_batch else None,
        )


def deduplicate_stream(stream_df: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by ``key``, regardless of how often or how late duplicates arrive.

    Spark's stateful operator would shuffle every duplicate of a key to the same task, so each task first
    deduplicates its Arrow batches locally.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, first_indices = np.unique(batch[key], return_index=True)
            yield batch.take(first_indices)

    return stream_df.mapInArrow(deduplicate_batches, stream_df.schema).dropDuplicates(
        [key]
    )


def replay(
    spark: SparkSession, path: str, fields: Fields, num_batches: int = 3
) -> DataFrame:
    """Replay a Parquet table as about ``num_batches`` micro-batches, to backfill a streaming job.

    Spark builds micro-batches from whole files, so a table with too few files for every batch to use
    all cores is first repartitioned into a temporary copy.
    """
    source_df = spark.read.schema(to_ddl(fields)).parquet(require_path(spark, path))
    max_tasks_per_batch = math.ceil(
        storage.total_bytes(spark, path) / num_batches / MIN_REPLAY_FILE_BYTES
    )
    target_file_count = num_batches * max(
        min(max_tasks_per_batch, spark.sparkContext.defaultParallelism), 1
    )
    file_count = len(source_df.inputFiles())
    if file_count < target_file_count:
        path = generate_temp_path(spark, "replay")
        file_count = target_file_count
        source_df.repartition(file_count).write.parquet(path)
    return read_parquet_stream(spark, path, fields, math.ceil(file_count / num_batches))
