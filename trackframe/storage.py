"""File utilities built on the Hadoop FileSystem API, so that paths resolve as they do for Spark's readers."""

from pyspark.sql import SparkSession


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the absolute form of ``path``, including its scheme."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.exists(hadoop_path)


def total_bytes(spark: SparkSession, path: str) -> int:
    """Return the size in bytes of a file, or of all files under a folder."""
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    return filesystem.getContentSummary(hadoop_path).getLength()


def read_text(spark: SparkSession, path: str) -> str:
    filesystem, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = filesystem.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, path: str, text: str, token: str) -> bool:
    """Atomically create a text file at ``path``. Return ``False`` if the path already exists."""
    filesystem, final_path = _resolve_hadoop_path(spark, path)
    temp_path = final_path.suffix(f".{token}.pending")
    stream = filesystem.create(temp_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    return not filesystem.exists(final_path) and filesystem.rename(
        temp_path, final_path
    )


def create_temp_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Create a new folder in ``parent`` that is deleted when the application exits."""
    filesystem, folder = _resolve_hadoop_path(spark, f"{parent}/{name}")
    if filesystem.exists(folder) or not filesystem.mkdirs(folder):
        raise FileExistsError(f"Cannot make a new folder {name} in {parent}")
    filesystem.deleteOnExit(folder)
    return filesystem.makeQualified(folder).toString()
