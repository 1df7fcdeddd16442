"""File discovery for a tree, which is either a directory or a packed table with one file per row.

Directories are listed on the executors, one level at a time. Spark's own file index would hold every
name in one process, and skips empty files and names that start with a dot or an underscore.
"""

import re
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe import storage
from trackframe.errors import SourceError
from trackframe.operators.projections import union_by_name
from trackframe.schemas import to_ddl, packed_file_fields
from trackframe.sources.collection import PACKED_SUFFIX, is_packed, repartition_if_small
from trackframe.sources.tasks import (
    ArrowPathResolver,
    repartition_by_path_count,
    flat_map_files,
    flat_map_values,
)
from trackframe.workspace import checkpoint

SONG_SUFFIX = ".h5"
RECURSIVE_GLOB = f"**/*{SONG_SUFFIX}"
THREE_LEVEL_GLOB = f"*/*/*/*{SONG_SUFFIX}"

FOLDERS_PER_TASK = 200

_WILDCARD_TO_REGEX = {"**/": "(?:.*/)?", "*": "[^/]*", "?": "[^/]"}
_FILE_STATUS_FIELDS = {
    "location": "string",
    "modified_at": "timestamp",
    "size_bytes": "bigint",
}


def matches_glob(pattern: str) -> Column:
    """Return whether ``source_file`` matches a glob. ``*`` and ``?`` don't match slashes; ``**/`` does."""
    tokens = re.split(r"(\*\*/|\*|\?)", pattern)
    regex = "".join(
        _WILDCARD_TO_REGEX.get(token) or re.escape(token) for token in tokens
    )
    return F.col("source_file").rlike(rf"(?s)\A{regex}\z")


def require_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, or raise ``SourceError`` if it doesn't exist."""
    if not storage.exists(spark, path):
        raise SourceError(f"Nothing exists at {path}")
    return storage.qualify_path(spark, path)


def read_packed_files(spark: SparkSession, path: str, path_column: str) -> DataFrame:
    return spark.read.schema(to_ddl(packed_file_fields(path_column))).parquet(path)


def list_files_recursive(spark: SparkSession, roots: Sequence[str]) -> DataFrame:
    """List ``location``, ``modified_at`` and ``size_bytes`` for every file at or under the qualified ``roots``."""
    resolver = ArrowPathResolver()

    def list_entries(location: str) -> Iterator[tuple]:
        filesystem, path = resolver.resolve(location)
        if (file_info := filesystem.get_file_info(path)).is_file:
            yield location, file_info.mtime, file_info.size
            return
        for child in filesystem.get_file_info(FileSelector(path)):
            if child.type in (FileType.File, FileType.Directory):
                yield f"{location.rstrip('/')}/{child.base_name}", child.mtime, child.size

    is_file = F.col("size_bytes").isNotNull()
    folders_df = spark.createDataFrame(pa.table({"location": list(roots)}))
    folder_count = len(roots)
    file_dfs = []
    while folder_count:
        repartitioned_df = repartition_by_path_count(
            folders_df, folder_count, FOLDERS_PER_TASK
        )
        entries_df = checkpoint(
            flat_map_values(
                repartitioned_df, "location", list_entries, _FILE_STATUS_FIELDS
            )
        )
        file_dfs.append(entries_df.filter(is_file))
        folders_df = entries_df.filter(~is_file)
        folder_count = folders_df.count()
    return union_by_name(*file_dfs)


def glob_files(
    spark: SparkSession, root: str, pattern: str = RECURSIVE_GLOB
) -> DataFrame:
    """Return the files whose path relative to ``root`` matches ``pattern`` (case-sensitive).

    Columns: ``source_file``, ``modified_at``, ``size_bytes``, and ``content`` or ``location``.
    """
    root = require_path(spark, root)
    if is_packed(root):
        return read_packed_files(spark, root, "source_file").filter(
            matches_glob(pattern)
        )
    relative_path = F.substr("location", F.lit(len(root.rstrip("/")) + 2))
    files_df = list_files_recursive(spark, [root]).select(
        relative_path.alias("source_file"), "*"
    )
    return files_df.filter(matches_glob(pattern))


def prepare_files_for_decoding(
    spark: SparkSession, root: str, pattern: str = RECURSIVE_GLOB
) -> DataFrame:
    """Run :func:`glob_files`, repartitioning a small packed table so that decoding uses every core."""
    files_df = glob_files(spark, root, pattern)
    return repartition_if_small(files_df, root) if is_packed(root) else files_df


def discover_files(
    spark: SparkSession, root: str, pattern: str = RECURSIVE_GLOB
) -> DataFrame:
    """Run :func:`glob_files`, raising ``SourceError`` if no files match."""
    files_df = glob_files(spark, root, pattern)
    if files_df.isEmpty():
        raise SourceError(f"No song file matches {pattern} below {root}")
    return files_df


def pack_tree(
    spark: SparkSession, root: str, path: str, pattern: str = RECURSIVE_GLOB
) -> None:
    """Copy a tree into a new packed table, so that later jobs avoid listing and opening every small file."""
    if not is_packed(path):
        raise SourceError(
            f"The name of a packed table must end in {PACKED_SUFFIX}: {path}"
        )
    files_df = discover_files(spark, root, pattern)
    metadata_columns = [
        name for name in packed_file_fields("source_file") if name != "content"
    ]
    flat_map_files(
        files_df,
        lambda stream: [(stream.read(),)],
        {"content": "binary"},
        metadata_columns,
    ).write.parquet(str(path))
