"""Jobs that unpack tar archives into a staging table reused by later runs.

A member's validity is known only after its entire archive has been read. Each member is therefore written
once as it is read, and a small exclusion table lists those to filter out. File content is never shuffled.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.operators.projections import union_by_name
from trackframe.sources.archives import (
    ARCHIVE_COLUMNS,
    audit_entries,
    list_archives,
    scan_entries,
)
from trackframe.sources.collection import repartition_if_small
from trackframe.sources.versions import Version, publish

log = logging.getLogger(__name__)

ENTRIES = "entries"
AUDIT = "audit"
EXCLUDED = "left_out"

# Split large archives across multiple output files so that their members can be decoded in parallel.
ENTRIES_PER_FILE = 10_000

_ARCHIVE_RUN_KEY = ["archive_path", "unpack_run"]
_ENTRY_KEY = [*_ARCHIVE_RUN_KEY, "position"]


def audit_archives(spark: SparkSession, sources: str | Sequence[str]) -> DataFrame:
    """Report each archive's status and the directory it would produce, without extracting anything."""
    return audit_entries(
        scan_entries(list_archives(spark, sources), with_content=False)
    )


def unpack_archives(
    spark: SparkSession, sources: str | Sequence[str], staging: str
) -> Version:
    """Sync ``staging`` with the source archives, reading only those that are new or have changed.

    The ``AUDIT`` table records the reason for every rejected archive. An interrupted run publishes
    nothing, so the next run reprocesses its archives.
    """
    archives = list_archives(spark, sources)
    key_columns = list(ARCHIVE_COLUMNS)
    with publish(spark, staging) as draft:
        pending, retained_audits = archives, []
        if AUDIT in draft:
            current_keys = archives.select(key_columns)
            previous_audit = draft.read(AUDIT)
            if _same_rows(current_keys, previous_audit.select(key_columns)):
                log.info("Reusing the archives unpacked at %s", staging)
                return draft
            pending = archives.join(previous_audit, key_columns, "left_anti")
            retained_audits = [
                previous_audit.join(current_keys, key_columns, "left_semi")
            ]

        run_id = F.lit(draft.number)
        scanned = scan_entries(pending).withColumn("unpack_run", run_id)
        entries = draft.append(ENTRIES, scanned, maxRecordsPerFile=ENTRIES_PER_FILE)
        new_audit = audit_entries(entries).withColumn("unpack_run", run_id)
        audit = draft.replace(AUDIT, union_by_name(new_audit, *retained_audits))
        draft.replace(EXCLUDED, _excluded_entries(draft.read(ENTRIES), audit))
    if skipped_counts := dict(
        audit.filter(F.col("status") != "ok").groupBy("status").count().collect()
    ):
        log.warning("Archives that give no song files: %s", skipped_counts)
    return draft


def rejected_archives(staged: Version) -> DataFrame:
    """Return the audit rows for damaged, empty or unsafe archives."""
    return staged.read(AUDIT).filter(F.col("status").isin("damaged", "empty", "unsafe"))


def staged_members(staged: Version) -> DataFrame:
    """Return the song files from all valid archives, with their source, size and ``content``."""
    members = (
        staged.read(ENTRIES)
        .filter("is_song")
        .join(staged.read(EXCLUDED), _ENTRY_KEY, "left_anti")
    )
    size = F.octet_length("content").cast("bigint")
    return members.select(
        "archive_path",
        "member_name",
        "modified_at",
        size.alias("size_bytes"),
        "content",
    )


def staged_files(staged: Version) -> DataFrame:
    """Return the staged members as song files, with ``source_file`` set to ``<archive>!<member>``."""
    files = staged_members(staged).withColumn(
        "source_file", F.concat_ws("!", "archive_path", "member_name")
    )
    return repartition_if_small(files, *staged.folders(ENTRIES))


def _same_rows(left: DataFrame, right: DataFrame) -> bool:
    """Check whether two DataFrames contain the same rows, assuming neither has duplicates."""
    return (
        left.union(right)
        .groupBy(*left.columns)
        .count()
        .filter(F.col("count") == 1)
        .isEmpty()
    )


def _excluded_entries(entries: DataFrame, audit: DataFrame) -> DataFrame:
    """Return keys of song entries in rejected, changed or removed archives, or superseded by a same-name entry."""
    songs = entries.filter("is_song").select(*_ENTRY_KEY, "member_name")
    latest_entries = songs.groupBy(*_ARCHIVE_RUN_KEY, "member_name").agg(
        F.max("position").alias("position")
    )
    valid_entries = latest_entries.join(
        audit.filter(F.col("status") == "ok"), _ARCHIVE_RUN_KEY, "left_semi"
    )
    return songs.join(valid_entries, _ENTRY_KEY, "left_anti").select(_ENTRY_KEY)
