"""Raw extracts from a directory tree of song files, without cleaning or deduplication.

Each job decodes the files once into a staged table, from which both the rows and the skipped files are derived.
"""

import logging
from collections.abc import Collection, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.plans import quality, rankings, rhythm, trends
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS, SCORE
from trackframe.sources import discovery
from trackframe.sources.containers import METADATA
from trackframe.sources.song_files import (
    read_raw,
    scan_fields,
    select_fields,
    skipped,
    filter_valid_records,
)
from trackframe.sources.trees import THREE_LEVEL_GLOB, prepare_files_for_decoding
from trackframe.workspace import stage

log = logging.getLogger(__name__)

ALL_ROWS_COLUMNS = ("song_id", "title", SCORE, "genre", "year")


@dataclass(frozen=True)
class ScanReport:
    """Scan statistics: file count, total size and skipped file counts by reason."""

    file_count: int
    total_bytes: int
    skipped: dict[str, int]

    @property
    def usable_count(self) -> int:
        return self.file_count - sum(self.skipped.values())


@dataclass(frozen=True)
class Extract:
    rows: DataFrame
    skipped: DataFrame
    report: ScanReport


@dataclass(frozen=True)
class SongProfile:
    rows: DataFrame
    extracts: dict[str, Extract]
    row_counts: dict[str, int]


@dataclass(frozen=True)
class YearTrends:
    years: DataFrame
    top_songs: DataFrame
    source: Extract


@dataclass(frozen=True)
class DiscoveredTable:
    """A table whose schema is discovered from the files, available in long format or as typed columns."""

    values: DataFrame
    source: Extract

    def wide(self) -> DataFrame:
        return discovery.to_wide_table(self.source.rows)


def summarize_scan(scanned: DataFrame) -> ScanReport:
    """Compute and log statistics for a materialized scan."""
    stats_by_reason = (
        scanned.groupBy("reason").agg(F.count("*"), F.sum("size_bytes")).collect()
    )
    report = ScanReport(
        file_count=sum(count for _, count, _ in stats_by_reason),
        total_bytes=sum(size for _, _, size in stats_by_reason),
        skipped={reason: count for reason, count, _ in stats_by_reason if reason},
    )
    log.log(
        logging.WARNING if report.skipped else logging.INFO,
        "Read %d of %d files (%d bytes); skipped: %s",
        report.usable_count,
        report.file_count,
        report.total_bytes,
        report.skipped or "none",
    )
    return report


def _as_extract(scanned: DataFrame, columns: Collection[str]) -> Extract:
    return Extract(
        filter_valid_records(scanned).select("source_file", *columns),
        skipped(scanned),
        summarize_scan(scanned),
    )


def extract(
    spark: SparkSession,
    root: str,
    fields: Collection[str],
    pattern: str = THREE_LEVEL_GLOB,
) -> Extract:
    """Extract ``source_file`` and the given fields from every file that has them."""
    return _as_extract(
        stage(scan_fields(prepare_files_for_decoding(spark, root, pattern), fields)),
        fields,
    )


def extract_multiple(
    spark: SparkSession,
    root: str,
    field_sets: Mapping[str, Collection[str]],
    pattern: str = THREE_LEVEL_GLOB,
) -> dict[str, Extract]:
    """Build several extracts from a single scan. Each skips only the files missing its own required fields."""
    raw = stage(
        read_raw(
            prepare_files_for_decoding(spark, root, pattern),
            set().union(*field_sets.values()),
        )
    )
    return {
        name: _as_extract(select_fields(raw, fields), fields)
        for name, fields in field_sets.items()
    }


def extract_all_rows(
    spark: SparkSession, root: str, pattern: str = THREE_LEVEL_GLOB
) -> Extract:
    """Extract every song from every file, with its ``row_index`` in the file and the year at the same index."""
    songs = stage(
        scan_fields(
            prepare_files_for_decoding(spark, root, pattern),
            ALL_ROWS_COLUMNS,
            all_rows=True,
        )
    )
    files = songs.filter(F.col("row_index") == 0)
    valid_songs = filter_valid_records(songs).select(
        "source_file", "row_index", *ALL_ROWS_COLUMNS
    )
    return Extract(valid_songs, skipped(files), summarize_scan(files))


def extract_discovered(
    spark: SparkSession,
    root: str,
    dataset: str = METADATA,
    pattern: str = THREE_LEVEL_GLOB,
) -> DiscoveredTable:
    """Extract the first row of ``dataset`` from every file, discovering its fields at read time."""
    scanned = stage(
        discovery.scan_table(prepare_files_for_decoding(spark, root, pattern), dataset)
    )
    source = _as_extract(scanned, ["texts", "integers", "reals"])
    return DiscoveredTable(discovery.field_values(source.rows), source)


def list_songs_by_artist(
    spark: SparkSession, root: str, pattern: str = THREE_LEVEL_GLOB
) -> Extract:
    """List every artist in the files' metadata with all of their titles, ranked by peak score."""
    metadata = extract(spark, root, METADATA_FIELDS, pattern)
    return replace(metadata, rows=rankings.songs_by_artist(metadata.rows))


def year_trends_from_files(
    spark: SparkSession, root: str, pattern: str = THREE_LEVEL_GLOB
) -> YearTrends:
    """Compute yearly trends and the top ten songs with a known year, using every row of every file."""
    songs = extract_all_rows(spark, root, pattern)
    top_songs = rankings.top_dated_songs(songs.rows, ties=["source_file", "row_index"])
    return YearTrends(trends.year_trends(songs.rows), top_songs, songs)


def build_song_profile(
    spark: SparkSession, root: str, pattern: str = THREE_LEVEL_GLOB
) -> SongProfile:
    """Join the artist, track and rhythm extracts on song id."""
    field_sets = {
        "artists": rhythm.ARTIST_COLUMNS,
        "tracks": rhythm.TRACK_COLUMNS,
        "rhythm": rhythm.RHYTHM_COLUMNS,
    }
    extracts = extract_multiple(spark, root, field_sets, pattern)
    join_inputs = {name: result.rows for name, result in extracts.items()}
    row_counts = rhythm.profile_row_counts(**join_inputs)
    log.info("Rows of the song profile's steps: %s", row_counts)
    return SongProfile(rhythm.join_song_profile(**join_inputs), extracts, row_counts)


def audit_export_alignment(
    spark: SparkSession, root: str, pattern: str = THREE_LEVEL_GLOB
) -> DataFrame:
    """Report which files a positional join would pair if the tree's analysis and metadata were exported now."""
    extracts = extract_multiple(
        spark, root, {"analysis": ANALYSIS_FIELDS, "metadata": METADATA_FIELDS}, pattern
    )
    return quality.position_alignment(
        extracts["analysis"].rows, extracts["metadata"].rows
    )
