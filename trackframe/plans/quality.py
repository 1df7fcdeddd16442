"""Data quality checks on raw data: file inventories, column profiles and duplicate id reports."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import column
from trackframe.functions.numbers import round_to
from trackframe.operators.aggregates import summary_rows, value_counts
from trackframe.operators.filters import filter_not_null
from trackframe.operators.joins import (
    anti_join,
    count_rows_by_key,
    find_duplicate_candidates,
)
from trackframe.operators.numbering import zip_by_position
from trackframe.operators.ranking import top_k
from trackframe.plans.songs import cleaned
from trackframe.schemas import SCORE

EXPECTED_FOLDER_DEPTH = 3
BYTES_PER_GIB = 1024**3


def file_inventory(files: DataFrame) -> DataFrame:
    """List each file with its directory ``depth`` and whether it matches the fixed three-level layout."""
    depth = F.regexp_count("source_file", F.lit("/"))
    inventory = files.select(
        "source_file", "modified_at", "size_bytes", depth.alias("depth")
    )
    return inventory.withColumn(
        "in_fixed_layout", F.col("depth") == EXPECTED_FOLDER_DEPTH
    )


def file_stats(files: DataFrame) -> DataFrame:
    """Compute the count and total size of all files and of those in the fixed layout, without opening any."""

    def build_summary_row(scope: str, in_scope: Column) -> dict:
        total_bytes = F.coalesce(F.sum(F.when(in_scope, F.col("size_bytes"))), F.lit(0))
        total_gib = round_to(total_bytes / BYTES_PER_GIB, 2)
        return {
            "scope": scope,
            "file_count": F.count_if(in_scope),
            "total_bytes": total_bytes,
            "total_gib": total_gib,
        }

    summaries = [
        build_summary_row("any_depth", F.lit(True)),
        build_summary_row("three_deep", F.col("in_fixed_layout")),
    ]
    return summary_rows(file_inventory(files), summaries)


def table_profile(df: DataFrame) -> DataFrame:
    """Profile each column: its type, null count and ``marked_count``, the number of values cleaning would set to null."""
    row_count = F.count("*")

    def profile_column(position: int, name: str, data_type: str) -> dict:
        non_null_count = F.count(column(name))
        return {
            "column_name": name,
            "position": position,
            "data_type": data_type,
            "row_count": row_count,
            "column_count": len(df.columns),
            "null_count": row_count - non_null_count,
            "marked_count": non_null_count - F.count(cleaned(name, data_type)),
        }

    return summary_rows(
        df,
        (
            profile_column(position, *field)
            for position, field in enumerate(df.dtypes, start=1)
        ),
    )


def preview(df: DataFrame, order_by: Sequence[str], num_rows: int = 10) -> DataFrame:
    """Return the first rows sorted by ``order_by``, with their ``position``. Unlike ``limit``, this is deterministic."""
    return top_k(df, order_by, num_rows, rank="position")


def distinct_genres(records: DataFrame) -> DataFrame:
    """Count records per raw genre value, including the empty genre."""
    return value_counts(records, "genre", "record_count")


def duplicate_song_report(cleaned_records: DataFrame) -> DataFrame:
    """Report each duplicated song id, the file that deduplication keeps, and how the duplicates differ."""
    candidates = find_duplicate_candidates(
        cleaned_records.select("song_id", "source_file", "title", "year", SCORE),
        ["song_id"],
    )
    song_stats = candidates.groupBy("song_id").agg(
        F.count("*").alias("file_count"),
        F.min("source_file").alias("kept_file"),
        F.count_distinct("title").alias("title_count"),
        F.count_distinct("year").alias("year_count"),
        F.min(SCORE).alias("min_score"),
        F.max(SCORE).alias("max_score"),
        (F.min_by(SCORE, "source_file").isNull() & F.max(SCORE).isNotNull()).alias(
            "score_lost"
        ),
    )
    return song_stats.filter(F.col("file_count") > 1)


def join_fanout(tracks: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Report how a join on song id would fan out or drop rows, without running the join.

    The result has one row per distinct pair of per-id row counts in ``tracks`` and ``rhythm``.
    """
    count_columns = ["track_rows", "rhythm_rows"]
    counts_by_id = filter_not_null(
        count_rows_by_key([tracks, rhythm], ["song_id"], count_columns), "song_id"
    )
    return counts_by_id.groupBy(*count_columns).agg(
        F.count("*").alias("id_count"),
        F.sum(F.col("track_rows") * F.col("rhythm_rows")).alias("joined_rows"),
        F.min("song_id").alias("example_id"),
    )


def rhythm_backlog(tracks: DataFrame, rhythm: DataFrame) -> DataFrame:
    """Return the decoded files whose rhythm has not been extracted yet."""
    return anti_join(
        tracks.select("source_file", "track_id", "song_id"), rhythm, ["source_file"]
    )


def position_alignment(analysis: DataFrame, metadata: DataFrame) -> DataFrame:
    """Return the source file pairs that a positional join would produce, with a ``same_file`` flag.

    A single file missing from one extract misaligns all later rows, pairing songs with the wrong audio.
    """
    left = analysis.select(F.col("source_file").alias("analysis_file"))
    right = metadata.select(F.col("source_file").alias("metadata_file"))
    pairs = zip_by_position(left, right, left.columns, right.columns)
    return pairs.withColumn(
        "same_file", F.col("analysis_file") == F.col("metadata_file")
    )
