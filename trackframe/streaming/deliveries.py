"""Tables maintained from a stream of raw song deliveries, which may be duplicated, late or out of order.

Each micro-batch reads the affected key buckets and writes only the changed rows.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from trackframe.functions.numbers import round_to, utc_day
from trackframe.functions.text import sample_titles
from trackframe.jobs.ingest import SONGS, merge_versions
from trackframe.operators.filters import filter_not_null
from trackframe.operators.projections import union_by_name
from trackframe.operators.ranking import collect_smallest_values, top_k
from trackframe.plans.catalog import DECIMALS, format_for_display
from trackframe.plans.rankings import SAMPLE_TITLES, artist_order, prepare_scored_songs
from trackframe.plans.songs import VERSION_COLUMNS, clean_records
from trackframe.schemas import PEAK_SCORE, POPULARITY_THRESHOLD, SCORE, SONG_FIELDS
from trackframe.sources.versions import DraftVersion, current
from trackframe.streaming.feeds import deduplicate_stream
from trackframe.streaming.sinks import publish_each_batch
from trackframe.workspace import stage

# Output tables published for downstream readers.
TRENDS_TABLE = "trends"
RANKING_TABLE = "ranking"
COVERAGE_TABLE = "coverage"

LATE_ARRIVAL_THRESHOLD = timedelta(hours=24)

_SONG_VERSIONS_TABLE = "song_versions"
_SCORE_TALLY_TABLE = "score_tally"
_ARTIST_TOTALS_TABLE = "artist_totals"
_LEADER_TOTALS_TABLE = "leader_totals"


def start_song_upsert(
    deliveries: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Upsert deliveries into the song table at ``target``, keeping the latest version of each song."""

    def upsert_batch(batch_df: DataFrame, draft: DraftVersion) -> None:
        merge_versions(draft, SONGS, batch_df)

    return publish_each_batch(
        clean_records(deliveries, VERSION_COLUMNS), target, upsert_batch, every
    )


def read_current_songs(spark: SparkSession, target: str) -> DataFrame:
    """Return the latest record per song id by ``modified_at``, breaking ties by highest ``delivery_id``."""
    return (
        current(spark, target)
        .read(SONGS)
        .select(*SONG_FIELDS, "delivery_id", "modified_at")
    )


def start_yearly_trends(
    deliveries: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``TRENDS_TABLE``: yearly song count, popular count and peak score over current song versions.

    A maximum cannot be retracted when a song is rescored, but a count can. The job therefore counts songs
    per year and rounded score, decrementing each changed song's old group and incrementing its new one.
    """

    def update_trends(batch_df: DataFrame, draft: DraftVersion) -> None:
        old_df, new_df = merge_versions(draft, _SONG_VERSIONS_TABLE, batch_df)
        count_dfs = [
            _build_score_deltas(old_df, -1),
            _build_score_deltas(new_df, 1),
            *([draft.read(_SCORE_TALLY_TABLE)] if _SCORE_TALLY_TABLE in draft else []),
        ]
        score_counts_df = (
            union_by_name(*count_dfs)
            .groupBy("year", SCORE, "popular")
            .agg(F.sum("songs").alias("songs"))
        )
        draft.replace(
            TRENDS_TABLE,
            _aggregate_yearly_trends(
                draft.replace(
                    _SCORE_TALLY_TABLE, score_counts_df.filter(F.col("songs") > 0)
                )
            ),
        )

    versions_df = clean_records(deliveries, VERSION_COLUMNS).select(
        "song_id", "year", SCORE, *VERSION_COLUMNS
    )
    return publish_each_batch(versions_df, target, update_trends, every)


def _build_score_deltas(songs_df: DataFrame, weight: int) -> DataFrame:
    return filter_not_null(songs_df, "year", SCORE).select(
        "year",
        round_to(SCORE, DECIMALS[SCORE]).alias(SCORE),
        (F.col(SCORE) >= POPULARITY_THRESHOLD).alias("popular"),
        F.lit(weight).cast("bigint").alias("songs"),
    )


def _aggregate_yearly_trends(score_counts_df: DataFrame) -> DataFrame:
    return score_counts_df.groupBy("year").agg(
        F.sum("songs").alias("song_count"),
        F.sum(F.when(F.col("popular"), F.col("songs")).otherwise(0)).alias(
            "popular_song_count"
        ),
        F.max(SCORE).alias(PEAK_SCORE),
    )


def start_top_artists(
    deliveries: DataFrame, target: str, every: str | None = None, k: int = 20
) -> StreamingQuery:
    """Maintain ``RANKING_TABLE``: the top ``k`` artists by peak score across all deliveries.

    Peak scores and counts never decrease, so only the current top artists and those in the batch are candidates.
    """

    def update_ranking(batch_df: DataFrame, draft: DraftVersion) -> None:
        batch_df = stage(batch_df)
        totals_df = batch_df.groupBy("artist_name").agg(
            F.max(SCORE).alias(PEAK_SCORE), F.count("*").alias("delivery_count")
        )
        totals_df = stage(
            totals_df.join(
                collect_smallest_values(
                    batch_df, ["artist_name"], "title", SAMPLE_TITLES
                ),
                "artist_name",
            )
        )
        if _ARTIST_TOTALS_TABLE in draft:
            totals_df = _merge_artist_totals(
                totals_df.unionByName(
                    draft.look_up(_ARTIST_TOTALS_TABLE, totals_df, "artist_name")
                )
            )
        candidates_df = draft.upsert(_ARTIST_TOTALS_TABLE, totals_df, "artist_name")
        if _LEADER_TOTALS_TABLE in draft:
            unchanged_df = (
                draft.read(_LEADER_TOTALS_TABLE)
                .drop("rank")
                .join(candidates_df, "artist_name", "left_anti")
            )
            candidates_df = candidates_df.unionByName(unchanged_df)
        top_artists_df = draft.replace(
            _LEADER_TOTALS_TABLE,
            top_k(candidates_df, artist_order("delivery_count"), k),
        )
        ranking_df = top_artists_df.withColumn(
            "sample_titles", sample_titles("title", SAMPLE_TITLES)
        ).drop("title")
        draft.replace(RANKING_TABLE, format_for_display(ranking_df))

    scored_df = prepare_scored_songs(clean_records(deliveries, ["delivery_id"]))
    deduplicated_df = deduplicate_stream(
        scored_df.select("delivery_id", "artist_name", "title", SCORE), "delivery_id"
    )
    return publish_each_batch(deduplicated_df, target, update_ranking, every)


def _merge_artist_totals(totals_df: DataFrame) -> DataFrame:
    """Merge batch totals and stored totals into one row per artist."""
    titles = F.sort_array(F.array_distinct(F.flatten(F.collect_list("title"))))
    return totals_df.groupBy("artist_name").agg(
        F.max(PEAK_SCORE).alias(PEAK_SCORE),
        F.sum("delivery_count").alias("delivery_count"),
        F.slice(titles, 1, SAMPLE_TITLES).alias("title"),
    )


def start_daily_coverage(
    deliveries: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Maintain ``COVERAGE_TABLE``: delivery, completeness and late-arrival counts per UTC day of ``modified_at``."""
    delay_micros = F.unix_micros("arrived_at") - F.unix_micros("modified_at")
    flags = {
        "with_score": F.isnotnull(SCORE),
        "with_year": F.isnotnull("year"),
        "with_location": F.isnotnull("artist_location"),
        "late_count": delay_micros
        > LATE_ARRIVAL_THRESHOLD // timedelta(microseconds=1),
    }
    flagged_df = clean_records(
        deliveries, ["delivery_id", "modified_at", "arrived_at"]
    ).withColumns(flags)
    modified_day = utc_day("modified_at").alias("modified_day")
    coverage_df = (
        deduplicate_stream(
            flagged_df.select("delivery_id", modified_day, *flags), "delivery_id"
        )
        .groupBy("modified_day")
        .agg(
            F.count("*").alias("delivery_count"),
            *[F.count_if(name).alias(name) for name in flags]
        )
    )

    def replace_coverage(batch_df: DataFrame, draft: DraftVersion) -> None:
        draft.replace(COVERAGE_TABLE, batch_df)

    return publish_each_batch(
        coverage_df, target, replace_coverage, every, output_mode="complete"
    )
