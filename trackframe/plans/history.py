"""Song version history (SCD Type 2), built from the delivery feed."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackframe.operators.numbering import with_next
from trackframe.plans.songs import VERSION_COLUMNS, clean_records
from trackframe.schemas import SCORE


def version_history(deliveries: DataFrame) -> DataFrame:
    """Return every delivered version of each song with its validity interval.

    The interval is ``[valid_from, valid_to)``, with a null ``valid_to`` for the current version. It is empty
    for a version superseded by another with the same timestamp. Repeated deliveries are deduplicated.
    """
    cleaned_records = clean_records(deliveries, keep=VERSION_COLUMNS)
    versions = cleaned_records.select(
        "delivery_id", "song_id", "title", "artist_name", "year", SCORE, "modified_at"
    ).distinct()
    intervals = with_next(
        versions, ["song_id"], VERSION_COLUMNS, {"modified_at": "valid_to"}
    )
    return intervals.withColumnRenamed("modified_at", "valid_from")


def songs_as_of(history: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the version of each song valid at ``timestamp``, excluding songs that did not exist yet."""
    return history.filter(
        (F.col("valid_from") <= timestamp)
        & (F.isnull("valid_to") | (F.col("valid_to") > timestamp))
    )
