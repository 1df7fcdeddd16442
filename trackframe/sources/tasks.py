"""Apply a Python function to each file in a DataFrame, inside Spark tasks.

Each row has either ``content`` (the file's bytes) or ``location`` (a path that the task opens
directly, so that the bytes never pass through the JVM or a shuffle).
"""

import io
import math
import re
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from trackframe.schemas import Fields, to_ddl

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__package__])

FILES_PER_TASK = 2_000
BATCH_ROWS = 4_096
BATCH_VALUES = 4 << 20

_URI_PATTERN = re.compile(
    r"(?P<scheme>[^:/]+):(?://(?P<authority>[^/]*))?(?P<path>.*)", re.DOTALL
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


class ArrowPathResolver:
    """Resolves fully qualified Hadoop paths with Arrow, caching one connection per file system."""

    def __init__(self) -> None:
        self._connected: dict[str, tuple[FileSystem, str]] = {}

    def resolve(self, location: str) -> tuple[FileSystem, str]:
        scheme, authority, path = _URI_PATTERN.fullmatch(location).groups("")
        uri = f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
        if uri not in self._connected:
            self._connected[uri] = FileSystem.from_uri(uri)
        filesystem, base_path = self._connected[uri]
        return filesystem, base_path.rstrip("/") + path

    def open(self, location: str) -> BinaryIO:
        filesystem, path = self.resolve(location)
        return io.BufferedReader(filesystem.open_input_file(path), 1 << 20)


def chunk_rows_by_size(rows: Iterable[tuple]) -> Iterator[list[tuple]]:
    """Split rows into chunks by row count and total length of bytes and list values, to limit memory use."""
    chunk, chunk_size = [], 0
    for row in rows:
        chunk.append(row)
        chunk_size += sum(
            len(value) for value in row if isinstance(value, (bytes, list))
        )
        if len(chunk) >= BATCH_ROWS or chunk_size >= BATCH_VALUES:
            yield chunk
            chunk, chunk_size = [], 0
    if chunk:
        yield chunk


def flat_map_values(
    df: DataFrame,
    input_column: str,
    func: Callable[[object], Iterable[tuple]],
    fields: Fields,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Flat-map ``func`` over ``input_column``, emitting one row per yielded tuple along with the ``keep`` columns."""
    added_schema = StructType.fromDDL(to_ddl(fields))
    added_types = to_arrow_schema(added_schema).types
    output_names = [*keep, *fields]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output_rows = (
                (i, *row)
                for i, value in enumerate(batch[input_column])
                for row in func(value.as_py())
            )
            for chunk in chunk_rows_by_size(output_rows):
                input_indices, *columns = zip(*chunk)
                passthrough_columns = [batch[name].take(input_indices) for name in keep]
                yield pa.record_batch(
                    [*passthrough_columns, *map(pa.array, columns, added_types)],
                    output_names,
                )

    projected_df = df.select(*keep, input_column)
    return projected_df.mapInArrow(
        map_batches, StructType([*projected_df.schema[: len(keep)], *added_schema])
    )


def repartition_by_path_count(
    paths_df: DataFrame, path_count: int, paths_per_task: int
) -> DataFrame:
    """Repartition by path count. Spark sizes partitions by bytes, which underestimates the work per path."""
    parallelism = paths_df.sparkSession.sparkContext.defaultParallelism
    return paths_df.repartition(
        max(min(path_count, parallelism), math.ceil(path_count / paths_per_task), 1)
    )


def flat_map_files(
    files_df: DataFrame,
    read_fn: Callable[[BinaryIO], Iterable[tuple]],
    fields: Fields,
    keep: Sequence[str] = (),
    files_per_task: int = FILES_PER_TASK,
) -> DataFrame:
    """Open each file and emit the rows that ``read_fn`` yields. Any exception fails the task."""
    if "content" in files_df.columns:
        input_column, open_file = "content", io.BytesIO
    else:
        input_column, open_file = "location", ArrowPathResolver().open
        path_count = (
            files_df.sparkSession.sparkContext.defaultParallelism
            if files_df.isStreaming
            else files_df.count()
        )
        files_df = repartition_by_path_count(files_df, path_count, files_per_task)

    def read_file(source: bytes | str) -> Iterator[tuple]:
        with open_file(source) as stream:
            yield from read_fn(stream)

    return flat_map_values(files_df, input_column, read_file, fields, keep)
