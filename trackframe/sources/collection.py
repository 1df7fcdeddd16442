"""Read a collection: a directory that stores a music catalog as Parquet tables named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from trackframe import schemas, storage

PACKED_SUFFIX = ".parquet"
# Below this input size per core, Spark may create too few file splits, leaving most cores idle.
REPARTITION_BYTES_PER_CORE = 16 << 20

RECORD_TABLES = {
    "song_records": schemas.RECORD_FIELDS,
    "rhythm_records": schemas.RHYTHM_RECORD_FIELDS,
    "song_deliveries": schemas.DELIVERY_FIELDS,
    "explore_requests": schemas.REQUEST_FIELDS,
}


def table_path(data_dir: str, table: str) -> str:
    return f"{data_dir}/{table}{PACKED_SUFFIX}"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read one of the ``RECORD_TABLES``. The explicit schema avoids a job to read the Parquet footers."""
    return spark.read.schema(schemas.to_ddl(RECORD_TABLES[table])).parquet(
        table_path(data_dir, table)
    )


def is_packed(path: str) -> bool:
    """Return whether the path is a packed table: a Parquet table that represents a directory of files."""
    return str(path).rstrip("/").endswith(PACKED_SUFFIX)


def repartition_if_small(df: DataFrame, *paths: str) -> DataFrame:
    """Repartition across all cores if the input files are small, to parallelize expensive parsing."""
    spark = df.sparkSession
    parallelism = spark.sparkContext.defaultParallelism
    input_bytes = sum(storage.total_bytes(spark, path) for path in paths)
    return (
        df.repartition(parallelism)
        if input_bytes < parallelism * REPARTITION_BYTES_PER_CORE
        else df
    )
