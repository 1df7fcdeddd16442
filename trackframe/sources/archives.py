"""Read tar archives as DataFrames with one row per member. Member names are never used as output paths.

Gzip is not splittable, so each archive is read by a single task, with one member in memory at a time.
Archive-level values, such as the status, are Spark aggregations over the member rows.
"""

import gzip
import posixpath
import tarfile
import zlib
from collections.abc import Iterator, Sequence
from os import PathLike
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.errors import SourceError
from trackframe.functions.columns import any_of
from trackframe.operators.projections import union_by_name
from trackframe.sources.collection import is_packed, repartition_if_small
from trackframe.sources.containers import format_error
from trackframe.sources.tasks import flat_map_files
from trackframe.sources.trees import (
    SONG_SUFFIX,
    read_packed_files,
    require_path,
    list_files_recursive,
)

ARCHIVE_SUFFIXES = (".tar", ".tar.gz", ".tgz")
# Archive key. An archive with a different modification time or size is treated as a new archive.
ARCHIVE_COLUMNS = ("archive_path", "modified_at", "size_bytes")

_GZIP_SIGNATURE = b"\x1f\x8b"
_CORRUPT_ARCHIVE_ERRORS = (
    tarfile.TarError,
    gzip.BadGzipFile,
    zlib.error,
    EOFError,
    ValueError,
)
_ENTRY_FIELDS = {
    "position": "bigint",
    "member_name": "string",
    "is_song": "boolean",
    "escapes": "boolean",
    "content": "binary",
    "fault": "string",
}


def is_archive_path(path: str) -> bool:
    return str(path).lower().endswith(ARCHIVE_SUFFIXES)


def list_archives(spark: SparkSession, sources: str | Sequence[str]) -> DataFrame:
    """List all files in ``sources``. Each source is an archive, or a directory or packed table of archives."""
    source_paths = [sources] if isinstance(sources, (str, PathLike)) else sources
    paths = sorted({require_path(spark, source) for source in source_paths})
    if not paths:
        raise SourceError("No archive was named")
    if all(map(is_packed, paths)):
        return repartition_if_small(
            union_by_name(
                *[read_packed_files(spark, path, "archive_path") for path in paths]
            ),
            *paths,
        )
    if any(map(is_packed, paths)):
        raise SourceError("Packed tables and archive files cannot be read in one run")
    return (
        list_files_recursive(spark, paths)
        .distinct()
        .withColumn("archive_path", F.col("location"))
    )


def scan_entries(archives_df: DataFrame, with_content: bool = True) -> DataFrame:
    """Return one row per archive member, plus a trailer row per archive.

    The trailer row has a null ``position`` and records any corruption error in ``fault``.
    Files without an archive suffix are not opened and produce only the trailer row.
    """

    def read_entries(stream: BinaryIO) -> Iterator[tuple]:
        error_message = None
        try:
            for position, (member, tar) in enumerate(_iter_tar_members(stream)):
                is_song = member.isreg() and member.name.endswith(SONG_SUFFIX)
                content = (
                    tar.extractfile(member).read() if is_song and with_content else None
                )
                yield position, member.name, is_song, _is_path_traversal(
                    member.name
                ), content, None
        except _CORRUPT_ARCHIVE_ERRORS as exc:
            error_message = format_error(exc)
        yield None, None, False, False, None, error_message

    is_archive = _has_archive_suffix()
    entries_df = flat_map_files(
        archives_df.filter(is_archive),
        read_entries,
        _ENTRY_FIELDS,
        ARCHIVE_COLUMNS,
        files_per_task=1,
    )
    return union_by_name(
        entries_df, archives_df.filter(~is_archive).select(*ARCHIVE_COLUMNS)
    )


def audit_entries(entries_df: DataFrame) -> DataFrame:
    """Aggregate entries to one row per archive, with its ``status`` and any rejection ``detail``.

    The status is the first match among ``not_archive``, ``damaged``, ``empty``, ``unsafe``,
    ``no_songs`` and ``ok``. For the last two, ``root_name`` is the top-level directory that the archive
    would extract to and ``song_file_count`` is the number of distinct song file names.
    """
    top_folder = F.get(F.array_except(F.split("member_name", "/"), F.lit(["", "."])), 0)
    by_archive = entries_df.withColumn("top_folder", top_folder).groupBy(
        *ARCHIVE_COLUMNS
    )
    summary_df = by_archive.agg(
        F.max("fault").alias("fault"),
        F.count("position").alias("member_count"),
        F.min(F.when(F.col("escapes"), F.col("member_name"))).alias("escaping_name"),
        F.min_by(
            "top_folder", F.when(F.isnotnull("top_folder"), F.col("position"))
        ).alias("root_name"),
        F.count_distinct(F.when(F.col("is_song"), F.col("member_name"))).alias(
            "song_file_count"
        ),
    )
    status = (
        F.when(~_has_archive_suffix(), "not_archive")
        .when(F.isnotnull("fault"), "damaged")
        .when(F.col("member_count") == 0, "empty")
        .when(F.isnotnull("escaping_name"), "unsafe")
        .when(F.col("song_file_count") == 0, "no_songs")
        .otherwise("ok")
    )
    is_valid = F.col("status").isin("ok", "no_songs")
    return summary_df.withColumn("status", status).select(
        *ARCHIVE_COLUMNS,
        "status",
        *[
            F.when(is_valid, F.col(name)).alias(name)
            for name in ("root_name", "song_file_count")
        ],
        F.coalesce(
            "fault", F.concat("escaping_name", F.lit(" lies outside the folder"))
        ).alias("detail"),
    )


def _has_archive_suffix() -> Column:
    return any_of(
        F.lower("archive_path").endswith(suffix) for suffix in ARCHIVE_SUFFIXES
    )


def _is_path_traversal(name: str) -> bool:
    """Return whether a member with this name would be written outside the extraction directory."""
    return posixpath.normpath(name).split("/")[0] in ("", "..")


class _LastReadTrackingStream:
    """Stream wrapper that records the bytes returned by the most recent read."""

    def __init__(self, stream: BinaryIO) -> None:
        self._stream, self.last_read = stream, b""
        self.seek, self.tell = stream.seek, stream.tell

    def read(self, size: int = -1) -> bytes:
        self.last_read = self._stream.read(size)
        return self.last_read


def _iter_tar_members(
    stream: BinaryIO,
) -> Iterator[tuple[tarfile.TarInfo, tarfile.TarFile]]:
    """Yield the members of a plain or gzipped tar in one pass, then raise if it is truncated or corrupt."""
    is_gzip = stream.read(len(_GZIP_SIGNATURE)) == _GZIP_SIGNATURE
    stream.seek(0)
    tar_stream = _LastReadTrackingStream(
        gzip.GzipFile(fileobj=stream, mode="rb") if is_gzip else stream
    )
    with tarfile.open(
        fileobj=tar_stream, mode="r:", encoding="utf-8", errors="backslashreplace"
    ) as tar:
        while member := tar.next():
            yield member, tar
            tar.members.clear()
    # tarfile also stops silently at a missing or corrupt header, so check for the end-of-archive marker.
    if tar_stream.last_read != bytes(tarfile.BLOCKSIZE):
        raise tarfile.ReadError("the archive ends without its closing block")
    # Read to EOF so that gzip verifies its checksum.
    while is_gzip and tar_stream.read(1 << 20):
        pass
