"""Build the song table from raw records and compute upserts from the delivery feed."""

from collections.abc import Sequence
from functools import cache

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions.columns import column
from trackframe.functions.numbers import clean_year, nan_to_null
from trackframe.functions.text import clean_text
from trackframe.operators.projections import union_by_name
from trackframe.operators.ranking import first_per_key
from trackframe.schemas import SCORE, SONG_VALUE_FIELDS

# Sort key for the versions of a song: greater values mean a later version.
VERSION_COLUMNS = ("modified_at", "delivery_id")


@cache
def cleaned(name: str, kind: str) -> Column:
    """Return an expression that replaces a raw column's missing-value sentinels with null.

    The expressions are cached because nearly every plan starts with them.
    """
    if kind == "string":
        return clean_text(name).alias(name)
    if kind == "double":
        return nan_to_null(name).alias(name)
    return clean_year(name).alias(name) if name == "year" else column(name)


def clean_records(records: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Select and clean the 17 song columns, then append the ``keep`` columns unchanged."""
    cleaned_columns = [
        cleaned(name, data_type) for name, data_type in SONG_VALUE_FIELDS.items()
    ]
    return records.select(*cleaned_columns, "source_file", *keep)


def dedup_songs(cleaned_records: DataFrame) -> DataFrame:
    """Deduplicate by song id, keeping the first whole record in path order. Null ids are treated as one song."""
    return first_per_key(cleaned_records, ["song_id"], ["source_file"])


def song_table(records: DataFrame) -> DataFrame:
    """Clean raw records and deduplicate by song id to build the table used by all reports."""
    return dedup_songs(clean_records(records))


def dedup_titles(records: DataFrame) -> DataFrame:
    """Deduplicate by exact title regardless of artist, keeping the first record in path order."""
    return first_per_key(records, ["title"], ["source_file"])


def filter_scored_and_dated(records: DataFrame) -> DataFrame:
    """Keep raw records that have a score and a nonzero year."""
    return records.filter(F.isnotnull(SCORE) & ~F.isnan(SCORE) & (F.col("year") != 0))


def get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each song, regardless of duplicates or arrival order."""
    return first_per_key(
        versions, ["song_id"], [F.desc(name) for name in VERSION_COLUMNS]
    )


def compute_song_upserts(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the row to upsert for each ``incoming`` song, using its ``stored`` version if that is later.

    Rows are versioned, so merges are idempotent and batches can be applied in any order. A stored song
    without a version is always overwritten. ``change`` is ``updated`` or ``inserted``.
    """
    versions = union_by_name(incoming, stored).select(*incoming.columns)
    is_stored = F.count("*").over(Window.partitionBy("song_id")) > 1
    return get_latest_versions(
        versions.withColumn(
            "change", F.when(is_stored, "updated").otherwise("inserted")
        )
    )
