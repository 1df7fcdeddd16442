"""Materialization of intermediate results on shared storage, so that they survive executor loss."""

import tempfile
import threading
import uuid
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackframe import storage

SHARED_FOLDER_CONFIG_KEY = "spark.checkpoint.dir"

_run_folders: dict[str, str] = {}
_lock = threading.Lock()


def generate_unique_id() -> str:
    """Generate a random id that keeps names unique across runs and attempts."""
    return uuid.uuid4().hex[:12]


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured shared folder, falling back to the system temp folder only in local mode."""
    sc = spark.sparkContext
    if (
        configured_folder := spark.conf.get(SHARED_FOLDER_CONFIG_KEY, None)
        or sc.getCheckpointDir()
    ):
        return configured_folder
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_CONFIG_KEY} to a folder that every executor can reach"
        )
    return Path(tempfile.gettempdir()).as_uri()


def _get_or_create_run_folder(spark: SparkSession) -> str:
    """Return this application's temp folder, creating it in the cluster's shared folder on first use."""
    application_id = spark.sparkContext.applicationId
    with _lock:
        if application_id not in _run_folders:
            name = f"trackframe-{generate_unique_id()}"
            _run_folders[application_id] = storage.create_temp_folder(
                spark, get_shared_folder(spark), name
            )
        return _run_folders[application_id]


def generate_temp_path(spark: SparkSession, purpose: str) -> str:
    """Generate a unique path for data that is needed only while this application runs."""
    return f"{_get_or_create_run_folder(spark)}/{purpose}-{generate_unique_id()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate their lineage, preserving partitioning and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(generate_temp_path(spark, "checkpoints"))
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as a temporary Parquet table.

    This costs more than :func:`checkpoint`, but later scans benefit from column pruning,
    and Spark gets accurate size statistics, which determine whether a join can broadcast the table.
    """
    return stage_all(rows.sparkSession, [rows])


def stage_all(spark: SparkSession, parts: Iterable[DataFrame]) -> DataFrame:
    """Stage the union of one or more DataFrames with the same schema, holding only one query plan at a time."""
    path = generate_temp_path(spark, "staged")
    reader = spark.read
    for df in parts:
        df.write.mode("append").parquet(path)
        reader = reader.schema(df.schema)
    return reader.parquet(path)


def stage_with_count(rows: DataFrame) -> tuple[DataFrame, int]:
    """Run :func:`stage` and also return the row count observed during the write."""
    observation = Observation()
    return (
        stage(rows.observe(observation, F.count("*").alias("rows"))),
        observation.get["rows"],
    )
