"""Song and artist rankings. Every sort order ends in a unique key to break ties deterministically."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.labels import fill_default
from trackframe.functions.numbers import nan_to_null
from trackframe.operators.filters import filter_positive, filter_not_null
from trackframe.operators.joins import lookup_join, lookup_join_small
from trackframe.operators.numbering import with_row_index
from trackframe.operators.ranking import collect_sample, top_k
from trackframe.plans.catalog import format_for_display
from trackframe.plans.songs import dedup_titles, filter_scored_and_dated
from trackframe.schemas import PEAK_SCORE, SCORE
from trackframe.workspace import checkpoint

SAMPLE_TITLES = 5
MAX_SCORE = f"max_{SCORE}"


def _ranking_order(metric: str) -> list[Column]:
    return [
        F.desc(metric),
        F.asc_nulls_first("artist_name"),
        F.asc_nulls_last("song_id"),
    ]


def top_songs(songs: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` most popular songs, ranked before defaults and rounding are applied."""
    ranked = top_k(filter_not_null(songs, SCORE), _ranking_order(SCORE), k)
    return format_for_display(
        ranked.select("rank", "title", "artist_name", "release", "year", SCORE)
    )


def top_fast_tracks(songs: DataFrame, k: int = 20) -> DataFrame:
    """Return the ``k`` songs with the highest tempo, including unscored songs."""
    ranked = top_k(filter_positive(songs, "tempo"), _ranking_order("tempo"), k)
    return format_for_display(
        ranked.select(
            "rank", "title", "artist_name", "release", "tempo", "duration", SCORE
        )
    )


def top_songs_per_year(songs: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most popular songs for each release year."""
    ranked = top_k(
        filter_not_null(songs, "year", SCORE), _ranking_order(SCORE), k, by=["year"]
    )
    return format_for_display(
        ranked.select("year", "rank", "song_id", "title", "artist_name", SCORE)
    )


def top_dated_songs(
    records: DataFrame, k: int = 10, ties: Sequence[str] = ("source_file",)
) -> DataFrame:
    """Return the ``k`` highest-scoring raw records that have a year, without display formatting."""
    ranked = top_k(filter_scored_and_dated(records), [F.desc(SCORE), *ties], k)
    return ranked.select("rank", "song_id", "title", SCORE, "year", "genre")


def prepare_scored_songs(songs: DataFrame) -> DataFrame:
    """Keep scored songs and fill missing artist names and titles, so all unnamed artists rank as one."""
    return filter_not_null(songs, SCORE).withColumns(
        {name: fill_default(name) for name in ("artist_name", "title")}
    )


def artist_order(count_column: str) -> list[Column]:
    return [F.desc(PEAK_SCORE), F.desc(count_column), F.asc("artist_name")]


def rank_artists(
    songs: DataFrame, count_condition: Column, k: int, stored: bool = False
) -> DataFrame:
    """Return the top ``k`` artist names by peak score, then by number of songs matching ``count_condition``.

    Titles are looked up only for the top artists to avoid shuffling the rest.
    This takes two passes, so the songs are checkpointed unless ``stored`` marks them as already materialized or cached.
    """
    keys = ["artist_name"]
    scored = prepare_scored_songs(songs).select(
        *keys, "title", SCORE, count_condition.alias("counted")
    )
    if not stored:
        scored = checkpoint(scored)
    artist_stats = scored.groupBy(*keys).agg(
        F.max(SCORE).alias(PEAK_SCORE), F.count_if("counted").alias("track_count")
    )
    ranked = top_k(artist_stats, artist_order("track_count"), k)
    sampled = collect_sample(
        lookup_join_small(scored, ranked, keys), ranked.columns, "title", SAMPLE_TITLES
    )
    return sampled.withColumnRenamed("title", "sample_titles")


def top_artists(songs: DataFrame, k: int = 20, stored: bool = False) -> DataFrame:
    """Return the top ``k`` artist names by peak score, with scored song counts and sample titles."""
    # The limit drops no rows, but lets Spark sort the k rows without a shuffle.
    return (
        format_for_display(rank_artists(songs, F.lit(True), k, stored=stored))
        .orderBy("rank")
        .limit(k)
    )


def _get_scored_titles(records: DataFrame) -> DataFrame:
    """Deduplicate raw records by title, then keep scored ones. A title is dropped if its first record has no score."""
    return (
        dedup_titles(records)
        .filter(nan_to_null(SCORE).isNotNull())
        .select("artist_name", "title", SCORE)
    )


def songs_by_artist(records: DataFrame) -> DataFrame:
    """Return artists ordered by peak score, each with an array of titles sorted by score.

    Each array must fit in a single row. If an artist may have millions of titles, use
    :func:`artist_song_listing`, which returns the same data with one row per song.
    """
    sorted_songs = F.sort_array(
        F.collect_list(F.struct((-F.col(SCORE)).alias("order"), "title"))
    )
    artists = _get_scored_titles(records).groupBy("artist_name")
    artist_songs = artists.agg(
        F.max(SCORE).alias(MAX_SCORE), sorted_songs["title"].alias("sorted_songs")
    )
    return artist_songs.orderBy(F.desc(MAX_SCORE), F.asc_nulls_last("artist_name"))


def artist_song_listing(records: DataFrame) -> DataFrame:
    """Return one row per song, ranking artists by peak score and each artist's songs by score.

    Song positions are derived from a global row index, offset by the artist's first index. This avoids
    skew by spreading an artist with a large share of the songs across many tasks.
    """
    order_by = ["artist_name", F.desc(SCORE), F.asc_nulls_last("title")]
    songs = with_row_index(_get_scored_titles(records), order_by, "line")
    artist_stats = songs.groupBy("artist_name").agg(
        F.max(SCORE).alias(MAX_SCORE), F.min("line").alias("first_line")
    )
    peak_score_order = [F.desc(MAX_SCORE), F.asc_nulls_last("artist_name")]
    artists = with_row_index(artist_stats, peak_score_order, "artist_position", start=1)
    song_position = F.col("line") - F.col("first_line") + 1
    return lookup_join(songs, artists, ["artist_name"]).select(
        "artist_position",
        song_position.alias("song_position"),
        "artist_name",
        MAX_SCORE,
        "title",
        SCORE,
    )
