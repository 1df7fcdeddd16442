"""Queries on the directory tree of song files. Extracts read files nested three directories deep."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.jobs import exports, extracts
from trackframe.plans import quality, rhythm
from trackframe.queries.inputs import song_files_path
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS
from trackframe.sources import discovery, trees
from trackframe.workspace import generate_temp_path


def file_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """List song files recursively and flag whether each matches the three-level directory layout."""
    return quality.file_inventory(
        trees.discover_files(spark, song_files_path(data_dir))
    )


def file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and total size of song files, both at any depth and three directories deep."""
    return quality.file_stats(trees.glob_files(spark, song_files_path(data_dir)))


def file_schema_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover the fields and types of the tables in the song files, with a file count for each."""
    return discovery.discover_schema(
        trees.prepare_files_for_decoding(
            spark, song_files_path(data_dir), trees.THREE_LEVEL_GLOB
        )
    )


def metadata_discovered_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all metadata values from each file, regardless of field name."""
    return extracts.extract_discovered(spark, song_files_path(data_dir)).values


def metadata_discovered_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metadata in wide format, with one typed column per field found in any file."""
    return extracts.extract_discovered(spark, song_files_path(data_dir)).wide()


def metadata_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 20 raw metadata fields from each file."""
    return extracts.extract(spark, song_files_path(data_dir), METADATA_FIELDS).rows


def analysis_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 31 raw audio analysis fields from each file."""
    return extracts.extract(spark, song_files_path(data_dir), ANALYSIS_FIELDS).rows


def artist_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the artist fields, with one row per file rather than per artist."""
    return extracts.extract(
        spark, song_files_path(data_dir), rhythm.ARTIST_COLUMNS
    ).rows


def track_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ids, title, duration, year and score from the three tables in each file."""
    return extracts.extract(spark, song_files_path(data_dir), rhythm.TRACK_COLUMNS).rows


def rhythm_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract tempo, time signature, mode, key and the full bar, beat and tatum timing arrays from each file."""
    return extracts.extract(
        spark, song_files_path(data_dir), rhythm.RHYTHM_COLUMNS
    ).rows


def all_rows_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all song rows from each file, including files with multiple songs."""
    return extracts.extract_all_rows(spark, song_files_path(data_dir)).rows


def all_rows_year_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly peak scores and popular-song counts over all rows of all files, including duplicates."""
    return extracts.year_trends_from_files(spark, song_files_path(data_dir)).years


def all_rows_top_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring songs that have a year, across all rows of all files."""
    return extracts.year_trends_from_files(spark, song_files_path(data_dir)).top_songs


def songs_by_artist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all artists in the files with their song titles, ordered by peak score."""
    return extracts.list_songs_by_artist(spark, song_files_path(data_dir)).rows


def song_profile_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the artist, track and rhythm extracts on song id."""
    return extracts.build_song_profile(spark, song_files_path(data_dir)).rows


def metadata_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the metadata extract to CSV with row numbers and read it back."""
    target = generate_temp_path(spark, "metadata")
    return exports.export_extract(
        spark, song_files_path(data_dir), METADATA_FIELDS, target
    ).written.read()


def analysis_extract_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the analysis extract to CSV with row numbers and read it back."""
    target = generate_temp_path(spark, "analysis")
    return exports.export_extract(
        spark, song_files_path(data_dir), ANALYSIS_FIELDS, target
    ).written.read()


def export_alignment_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the metadata and analysis export rows at each position come from the same source file."""
    return extracts.audit_export_alignment(spark, song_files_path(data_dir))
