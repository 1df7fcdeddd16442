"""Queries that load and maintain the song table and the dashboard."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.jobs import dashboard, ingest, unpack
from trackframe.queries.inputs import song_files_path, read_raw_records, songs
from trackframe.schemas import SONG_FIELDS
from trackframe.sources.collection import read_table, table_path
from trackframe.sources.versions import Version, current
from trackframe.workspace import generate_temp_path

FIRST_LOAD_UNTIL = datetime(2024, 4, 1, tzinfo=UTC)


def song_table_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the song file tree and return the cleaned, deduplicated song table."""
    return ingest.ingest_tree(
        spark, song_files_path(data_dir), generate_temp_path(spark, "songs")
    ).read(ingest.SONGS)


def hdf5_song_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ingested song table with each song's ``container`` format (HDF5 or NPZ)."""
    version = ingest.ingest_tree(
        spark, song_files_path(data_dir), generate_temp_path(spark, "songs")
    )
    containers = version.read(ingest.DECODED).select("source_file", "container")
    return (
        version.read(ingest.SONGS)
        .join(containers, "source_file")
        .select(*SONG_FIELDS, "container")
    )


def file_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quarantine table of rejected song files and their rejection reasons."""
    return ingest.quarantine(
        spark, song_files_path(data_dir), generate_temp_path(spark, "quarantine")
    ).read(ingest.REJECTS)


def incremental_file_ingest(
    spark: SparkSession, data_dir: str, first_load_until: datetime = FIRST_LOAD_UNTIL
) -> DataFrame:
    """Ingest files modified before ``first_load_until``, then the rest in a second run, and return the ledger."""
    target = generate_temp_path(spark, "songs")
    ingest.ingest_new_files(
        spark, song_files_path(data_dir), target, modified_before=first_load_until
    )
    return ingest.ledger(
        ingest.ingest_new_files(spark, song_files_path(data_dir), target)
    )


def archive_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each archive in the inbox and return its status, root name and song file count."""
    audit = unpack.audit_archives(spark, table_path(data_dir, "song_archives"))
    return audit.select("archive_path", "status", "root_name", "song_file_count")


def archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the song files staged from all valid archives, with their SHA-256 checksums."""
    staged_version = unpack.unpack_archives(
        spark,
        table_path(data_dir, "song_archives"),
        generate_temp_path(spark, "staging"),
    )
    digest = F.sha2("content", 256).alias("content_sha256")
    return unpack.staged_members(staged_version).select(
        "archive_path", "member_name", "size_bytes", digest
    )


def archive_song_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archives in the inbox and return the song table."""
    inbox_path = table_path(data_dir, "song_archives")
    version = ingest.ingest_archives(
        spark,
        inbox_path,
        generate_temp_path(spark, "staging"),
        generate_temp_path(spark, "songs"),
    )
    return version.read(ingest.SONGS)


def song_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the delivery feed into the stored song table and return each song with its change type."""
    target = ingest.store_songs(
        songs(spark, data_dir), generate_temp_path(spark, "songs")
    ).target
    merged_version = ingest.upsert_songs(
        read_table(spark, data_dir, "song_deliveries"), target
    )
    return (
        merged_version.read(ingest.SONGS)
        .select(*SONG_FIELDS, "modified_at", "change")
        .fillna({"change": "kept"})
    )


def _totals_and_file_count(version: Version) -> DataFrame:
    file_count = version.read("overview").select("file_count").scalar()
    return dashboard.control_totals(version).withColumn("file_count", file_count)


def dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from the song file tree and return its control totals and file count."""
    version = dashboard.build_dashboard(
        spark, song_files_path(data_dir), generate_temp_path(spark, "dashboard")
    )
    return _totals_and_file_count(version)


def archive_dashboard_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the dashboard from the inbox and return its control totals, file count and rejected archive count."""
    inbox_path = table_path(data_dir, "song_archives")
    staging_path = generate_temp_path(spark, "staging")
    version = dashboard.build_dashboard_from_archives(
        spark, inbox_path, staging_path, generate_temp_path(spark, "dashboard")
    )
    rejected_count = (
        unpack.rejected_archives(current(spark, staging_path))
        .agg(F.count("*"))
        .scalar()
    )
    return _totals_and_file_count(version).withColumn("refused_count", rejected_count)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the dashboard's control totals before and after applying the delivery feed."""
    before = dashboard.build_dashboard_from_records(
        read_raw_records(spark, data_dir), generate_temp_path(spark, "dashboard")
    )
    after = dashboard.refresh_dashboard(
        read_table(spark, data_dir, "song_deliveries"), before.target
    )
    return dashboard.compare_dashboards(before, after)
