"""Read CSV files as numbered lines, the same representation that packed tables use."""

import gzip
import io
import re
from collections.abc import Callable, Iterator
from itertools import islice
from typing import BinaryIO

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from trackframe.schemas import Fields
from trackframe.sources.tasks import flat_map_files
from trackframe.sources.trees import glob_files
from trackframe.workspace import checkpoint

CSV_FILES_PER_TASK = 20

_GZIP_SIGNATURE = b"\x1f\x8b"
_HIDDEN_PATH_PATTERN = r"(\A|/)[._]"
_PART_FILE_PATTERN = r"(\A|/)part-[0-9][^/]*\z"
_INSIDE_QUOTES = r'"(?:[^"]++|"")*+'
# Matches complete fields followed by an unterminated quoted field. Quotes in unquoted fields are literal.
_ENDS_INSIDE_QUOTES = re.compile(
    rf'(?:(?:{_INSIDE_QUOTES}"|(?!"))[^,]*+,)*+{_INSIDE_QUOTES}'
)


def read_file_lines(
    spark: SparkSession, root: str, file_column: str
) -> tuple[DataFrame, DataFrame]:
    """Return DataFrames of the header lines and the data lines of all files at or under ``root``.

    Both store the text in ``line``, and data lines also have a 1-based ``line_no``. ``file_column`` is the
    path relative to ``root`` without ``.csv``, so it is empty if ``root`` is the file itself. The part files
    in a directory are treated as one file named after the directory. Names that start with a dot or an
    underscore are writer metadata and are skipped.
    """
    path = F.col("source_file")
    files_df = glob_files(spark, root, "**/*").filter(~path.rlike(_HIDDEN_PATH_PATTERN))
    files_df = files_df.withColumn(
        file_column,
        F.regexp_replace(path, rf"{_PART_FILE_PATTERN}|(?i)\.csv(\.gz)?\z", ""),
    )

    def read_files(
        df: DataFrame, read_fn: Callable, fields: Fields, *keep: str
    ) -> DataFrame:
        return flat_map_files(
            df, read_fn, fields, [file_column, *keep], CSV_FILES_PER_TASK
        )

    part_counts_df = read_files(
        files_df.filter(path.rlike(_PART_FILE_PATTERN)),
        _count_records,
        {"records": "bigint"},
        "source_file",
    )
    # Order by path length first so that part 99999 sorts before part 100000.
    part_window = Window.partitionBy(file_column).orderBy(F.length(path), path)
    offsets_df = part_counts_df.select(
        path, (F.sum("records").over(part_window) - F.col("records")).alias("earlier")
    )
    files_with_offsets_df = checkpoint(
        files_df.join(offsets_df, "source_file", "left").fillna(0, ["earlier"])
    )

    records_df = read_files(
        files_with_offsets_df,
        _iter_numbered_records,
        {"place": "bigint", "line": "string"},
        "earlier",
    )
    line_no = (F.col("earlier") + F.col("place")).alias("line_no")
    return read_files(files_df, _read_header, {"line": "string"}), records_df.select(
        file_column, line_no, "line"
    )


def split_records(stream: BinaryIO) -> Iterator[str]:
    """Yield the text of each record in a plain or gzipped CSV file, preserving line breaks in quoted fields."""
    if stream.peek(2).startswith(_GZIP_SIGNATURE):
        stream = gzip.open(stream)
    pending_lines: list[str] = []
    for line in io.TextIOWrapper(stream, "utf-8-sig", errors="replace", newline=""):
        if (pending_lines or '"' in line) and _ENDS_INSIDE_QUOTES.fullmatch(
            f'"{line}' if pending_lines else line
        ):
            pending_lines.append(line)
        else:
            yield "".join(pending_lines) + line.rstrip("\r\n")
            pending_lines = []
    if pending_lines:
        yield "".join(pending_lines)


def _read_header(stream: BinaryIO) -> Iterator[tuple[str]]:
    return zip(islice(split_records(stream), 1))


def _iter_numbered_records(stream: BinaryIO) -> Iterator[tuple[int, str]]:
    return islice(enumerate(split_records(stream)), 1, None)


def _count_records(stream: BinaryIO) -> list[tuple[int]]:
    return [(sum(1 for _ in _iter_numbered_records(stream)),)]
