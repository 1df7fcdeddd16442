"""Jobs that ingest song files into the song table.

A load publishes three tables together: ``SONGS``; ``REJECTS``, the skipped files with their reasons;
and ``DECODED``, one cleaned row per processed file, which also serves as the ingestion ledger.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trackframe.errors import SourceError, StaleResultsError
from trackframe.jobs.extracts import ScanReport, summarize_scan
from trackframe.jobs.unpack import staged_files, unpack_archives
from trackframe.operators.joins import anti_join
from trackframe.plans.songs import (
    VERSION_COLUMNS,
    compute_song_upserts,
    clean_records,
    dedup_songs,
    get_latest_versions,
)
from trackframe.schemas import SONG_FIELDS, SONG_VALUE_FIELDS
from trackframe.sources.song_files import scan_fields, skipped, filter_valid_records
from trackframe.sources.trees import prepare_files_for_decoding
from trackframe.sources.versions import DraftVersion, Version, current, publish
from trackframe.workspace import stage

SONGS = "songs"
REJECTS = "rejects"
DECODED = "decoded"


def decode_songs(files: DataFrame) -> DataFrame:
    """Decode each file into a cleaned song record or a rejection reason."""
    scanned = scan_fields(files, SONG_VALUE_FIELDS, strict_year=True)
    return clean_records(
        scanned, keep=["modified_at", "size_bytes", "container", "reason", "detail"]
    )


def read_songs(spark: SparkSession, target: str) -> DataFrame:
    """Read the song table currently published at ``target``."""
    return current(spark, target).read(SONGS).select(*SONG_FIELDS)


def load_songs(
    draft: DraftVersion, files: DataFrame, strict: bool = False
) -> ScanReport:
    """Decode each file once and overwrite the draft's ``DECODED``, ``REJECTS`` and ``SONGS`` tables."""
    decoded = draft.replace(
        DECODED, decode_songs(files).withColumn("load_run", F.lit(draft.number))
    )
    report = summarize_scan(decoded)
    if strict:
        _raise_on_rejects(skipped(decoded))
    if not report.file_count:
        raise SourceError("The source holds no song file")
    if not report.usable_count:
        raise SourceError(
            f"None of the {report.file_count} song files gives a song: {report.skipped}"
        )
    draft.replace(REJECTS, skipped(decoded))
    draft.replace(
        SONGS, dedup_songs(filter_valid_records(decoded).select(*SONG_FIELDS))
    )
    return report


def ingest_tree(
    spark: SparkSession, root: str, target: str, strict: bool = False
) -> Version:
    """Recursively load the song files under ``root``, replacing any existing table at ``target``.

    Fails without changing the published table if the root is missing or contains no valid songs, or, with
    ``strict``, if any file is rejected.
    """
    with _publish_songs(spark, target) as draft:
        load_songs(draft, prepare_files_for_decoding(spark, root), strict)
    return draft


def ingest_archives(
    spark: SparkSession,
    sources: str | Sequence[str],
    staging: str,
    target: str,
    strict: bool = False,
) -> Version:
    """Like :func:`ingest_tree`, for song files in tar archives. Each archive is unpacked to ``staging`` only once."""
    with _publish_songs(spark, target) as draft:
        load_songs(
            draft, staged_files(unpack_archives(spark, sources, staging)), strict
        )
    return draft


def ingest_new_files(
    spark: SparkSession, root: str, target: str, modified_before: datetime | None = None
) -> Version:
    """Incrementally load the files not yet in the ledger at ``target`` and merge them into the song table.

    The result matches a full load with :func:`ingest_tree`. ``modified_before`` defers newer files, whose
    writes may still be in progress, to a later run. Don't mix this with :func:`upsert_songs` on the same table:
    this function deduplicates by smallest path, whereas that one keeps the latest version.
    """
    pending = prepare_files_for_decoding(spark, root)
    if modified_before is not None:
        pending = pending.filter(F.col("modified_at") < modified_before)
    with _publish_songs(spark, target) as draft:
        is_first_run = DECODED not in draft
        if not is_first_run:
            pending = anti_join(pending, draft.read(DECODED), ["source_file"])
            (min_modified_micros,) = pending.agg(
                F.unix_micros(F.min("modified_at"))
            ).first()
            if min_modified_micros is None:
                return draft
            # This filter doesn't change the result, but lets the scan of a packed tree skip older files' content.
            pending = pending.filter(
                F.col("modified_at") >= F.timestamp_micros(F.lit(min_modified_micros))
            )

        decoded = draft.append(
            DECODED, decode_songs(pending).withColumn("load_run", F.lit(draft.number))
        )
        summarize_scan(decoded)
        draft.append(REJECTS, skipped(decoded))
        records = filter_valid_records(decoded).select(*SONG_FIELDS)
        if not is_first_run:
            records = stage(dedup_songs(records))
            records = records.union(
                draft.look_up(SONGS, records, "song_id").select(*SONG_FIELDS)
            )
        draft.upsert(SONGS, dedup_songs(records), "song_id")
        for table in (DECODED, REJECTS):
            draft.compact(table)
    return draft


def ledger(version: Version) -> DataFrame:
    """Return every processed file with its load run and outcome: kept, duplicate or rejected."""
    kept_files = version.read(SONGS).select(
        "source_file", F.lit("kept").alias("outcome")
    )
    outcome = F.coalesce(
        "outcome", F.when(F.isnull("reason"), "duplicate").otherwise("rejected")
    )
    files = version.read(DECODED).join(kept_files, "source_file", "left")
    song_id = F.when(F.isnull("reason"), F.col("song_id"))
    return files.select(
        "source_file", "load_run", song_id.alias("song_id"), outcome.alias("outcome")
    )


def quarantine(
    spark: SparkSession, root: str, target: str, strict: bool = False
) -> Version:
    """Publish only the ``REJECTS`` table for a directory tree. With ``strict``, raise if it is not empty."""
    with publish(spark, target) as draft:
        rejects = draft.replace(
            REJECTS, skipped(decode_songs(prepare_files_for_decoding(spark, root)))
        )
    if strict:
        _raise_on_rejects(rejects)
    return draft


def store_songs(songs: DataFrame, target: str) -> Version:
    """Publish a song table that was built from already decoded records."""
    with _publish_songs(songs.sparkSession, target) as draft:
        draft.replace(SONGS, songs)
    return draft


def upsert_songs(updates: DataFrame, target: str) -> Version:
    """Upsert raw ``updates`` into the song table at ``target``. Only the songs in ``updates`` are written."""
    with _publish_songs(updates.sparkSession, target) as draft:
        merge_versions(draft, SONGS, clean_records(updates, VERSION_COLUMNS))
    return draft


def merge_versions(
    draft: DraftVersion, table: str, versions: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Upsert the latest cleaned version of each song, and return those songs before and after the upsert."""
    incoming = stage(get_latest_versions(versions))
    existing = (
        stage(draft.look_up(table, incoming, "song_id"))
        if table in draft
        else incoming.limit(0)
    )
    return existing, draft.upsert(
        table, compute_song_upserts(existing, incoming), "song_id"
    )


@contextmanager
def _publish_songs(spark: SparkSession, target: str) -> Iterator[DraftVersion]:
    with publish(spark, target) as draft:
        if result_tables := sorted(set(draft.tables) - {SONGS, REJECTS, DECODED}):
            raise StaleResultsError(
                f"{target} also holds {', '.join(result_tables)}; build or refresh it as a whole"
            )
        yield draft


def _raise_on_rejects(rejects: DataFrame) -> None:
    if reject := rejects.first():
        raise SourceError(
            f"{reject.source_file} gives no song ({reject.reason}): {reject.detail}"
        )
