"""Queries that clean, deduplicate, profile and join the decoded records."""

from pyspark.sql import DataFrame, SparkSession

from trackframe.plans import estimates, history, identity, quality, rankings, rhythm
from trackframe.plans import songs as song_plans
from trackframe.queries.inputs import read_cleaned_records, read_raw_records, songs
from trackframe.schemas import SCORE
from trackframe.sources.collection import read_table, table_path


def clean_song_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records in the song schema, with missing-value sentinels replaced by null."""
    return read_cleaned_records(spark, data_dir)


def dedup_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the song table used by all reports, with one cleaned record per song id."""
    return songs(spark, data_dir)


def dedup_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw records by title across all artists."""
    deduplicated = song_plans.dedup_titles(read_raw_records(spark, data_dir))
    return deduplicated.select("source_file", "title", "song_id", "artist_name", SCORE)


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres and their record counts."""
    return quality.distinct_genres(read_raw_records(spark, data_dir))


def top_dated_songs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest-scoring raw records that have a year."""
    return rankings.top_dated_songs(read_raw_records(spark, data_dir))


def artist_song_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per song, ranking artists by peak score and their songs by score."""
    return rankings.artist_song_listing(read_raw_records(spark, data_dir))


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the record table's size, stored schema and missing values per column."""
    return quality.table_profile(
        spark.read.parquet(table_path(data_dir, "song_records"))
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten records in path order."""
    records = read_raw_records(spark, data_dir).select(
        "source_file", "song_id", "title", "artist_name", "year", SCORE
    )
    return quality.preview(records, ["source_file"])


def duplicate_song_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report song ids that appear in multiple files and how much the duplicates differ."""
    return quality.duplicate_song_report(read_cleaned_records(spark, data_dir))


def duplicate_song_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each record to a connected component of files that are duplicates of the same song."""
    return identity.duplicate_song_groups(read_cleaned_records(spark, data_dir))


def song_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every delivered version of each song with its validity interval."""
    return history.version_history(read_table(spark, data_dir, "song_deliveries"))


def approx_distinct_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct song and artist counts per year and overall, without deduplicating first."""
    return estimates.distinct_by_year(read_cleaned_records(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ids, names and titles that occur in at least 0.5% of rows."""
    return estimates.frequent_values(read_cleaned_records(spark, data_dir))


def track_rhythm_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join track records to their rhythm data on the raw song id."""
    return rhythm.join_track_rhythm(
        read_raw_records(spark, data_dir), read_table(spark, data_dir, "rhythm_records")
    )


def join_fanout_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the track-rhythm join for fan-out from duplicate keys and row loss from unmatched keys."""
    return quality.join_fanout(
        read_raw_records(spark, data_dir), read_table(spark, data_dir, "rhythm_records")
    )


def rhythm_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the decoded files that have no rhythm record yet."""
    return quality.rhythm_backlog(
        read_raw_records(spark, data_dir), read_table(spark, data_dir, "rhythm_records")
    )


def beat_tempo_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each track's reported tempo with the tempo derived from its beat timings."""
    return rhythm.beat_tempo_check(read_table(spark, data_dir, "rhythm_records"))
