"""Dashboard jobs that build fourteen result tables from the same song snapshot and publish them together."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from trackframe.jobs.ingest import DECODED, REJECTS, SONGS, load_songs, merge_versions
from trackframe.jobs.unpack import staged_files, unpack_archives
from trackframe.operators.projections import union_by_name
from trackframe.plans import audio, catalog, rankings, summaries, trends
from trackframe.plans.songs import VERSION_COLUMNS, clean_records, song_table
from trackframe.plans.tally import preaggregate_songs
from trackframe.schemas import PEAK_SCORE, SCORE
from trackframe.session import run_concurrently
from trackframe.sources.archives import is_archive_path
from trackframe.sources.trees import prepare_files_for_decoding
from trackframe.sources.versions import DraftVersion, Version, publish
from trackframe.workspace import stage

# Tracks files supplied as records or deliveries. Files decoded by the dashboard job itself are in DECODED.
GIVEN_FILES = "given_files"


class ResultSpec(NamedTuple):
    build: Callable[[DataFrame], DataFrame]
    # Column summed as a control total to detect changes in the result. None for sampled results.
    control_column: str | None


# List the slowest queries first so that the faster ones run concurrently with them.
RESULT_SPECS = {
    "sorted_catalog": ResultSpec(partial(catalog.sorted_catalog, stored=True), SCORE),
    "top_artists": ResultSpec(partial(rankings.top_artists, stored=True), PEAK_SCORE),
    "overview": ResultSpec(summaries.overview, "song_count"),
    "audio_overview": ResultSpec(audio.audio_overview, "songs_with_tempo"),
    "top_songs": ResultSpec(rankings.top_songs, SCORE),
    "top_fast_tracks": ResultSpec(rankings.top_fast_tracks, "tempo"),
    "yearly_peak": ResultSpec(trends.yearly_peak, PEAK_SCORE),
    "popular_by_year": ResultSpec(trends.popular_by_year, "popular_song_count"),
    "key_distribution": ResultSpec(audio.key_distribution, "song_count"),
    "mode_distribution": ResultSpec(audio.mode_distribution, "song_count"),
    "time_signature_distribution": ResultSpec(
        audio.time_signature_distribution, "song_count"
    ),
    "tempo_bands": ResultSpec(audio.tempo_bands, "song_count"),
    "duration_bands": ResultSpec(audio.duration_bands, "song_count"),
    "audio_scatter": ResultSpec(audio.audio_scatter, None),
}

# Results that can be built from pre-aggregated data and therefore share a single scan of the songs.
PREAGGREGATED_QUERIES = {
    "yearly_peak": trends.yearly_peak,
    "popular_by_year": partial(trends.popular_by_year, tallied=True),
    "key_distribution": partial(audio.key_distribution, tallied=True),
    "mode_distribution": partial(audio.mode_distribution, tallied=True),
    "time_signature_distribution": partial(
        audio.time_signature_distribution, tallied=True
    ),
    "tempo_bands": partial(audio.tempo_bands, tallied=True),
    "duration_bands": partial(audio.duration_bands, tallied=True),
}


def build_dashboard(spark: SparkSession, source: str, target: str) -> Version:
    """Load song files from a directory tree or tar archive, and publish the song table and all results."""
    if is_archive_path(source):
        return build_dashboard_from_archives(
            spark, source, f"{target}/_staging", target
        )
    return _build_from_files(prepare_files_for_decoding(spark, source), target)


def build_dashboard_from_archives(
    spark: SparkSession, sources: str | Sequence[str], staging: str, target: str
) -> Version:
    """Like :func:`build_dashboard`, for multiple archives. Dashboards sharing ``staging`` unpack each only once."""
    return _build_from_files(
        staged_files(unpack_archives(spark, sources, staging)), target
    )


def _build_from_files(files: DataFrame, target: str) -> Version:
    with publish(files.sparkSession, target) as draft:
        draft.retire(GIVEN_FILES)
        file_count = load_songs(draft, files).file_count
        _write_results(draft, draft.read(SONGS), file_count)
    return draft


def build_dashboard_from_records(records: DataFrame, target: str) -> Version:
    """Like :func:`build_dashboard`, for already decoded input with one raw record per file."""
    with publish(records.sparkSession, target) as draft:
        draft.retire(DECODED, REJECTS)
        songs = draft.replace(SONGS, song_table(records))
        observation = Observation()
        draft.replace(
            GIVEN_FILES,
            records.select("source_file").observe(
                observation, F.count("*").alias("files")
            ),
        )
        _write_results(draft, songs, observation.get["files"])
    return draft


def refresh_dashboard(updates: DataFrame, target: str) -> Version:
    """Upsert ``updates`` into the songs at ``target`` and recompute every result, since scores can also decrease."""
    with publish(updates.sparkSession, target) as draft:
        file_count = draft.read("overview").first().file_count
        incoming_files = updates.select("source_file").distinct()
        file_lists = [
            draft.read(table).select("source_file")
            for table in (DECODED, GIVEN_FILES)
            if table in draft
        ]
        existing_files = union_by_name(*file_lists).join(
            incoming_files, "source_file", "left_semi"
        )
        file_count += draft.append(
            GIVEN_FILES, incoming_files.join(existing_files, "source_file", "left_anti")
        ).count()
        draft.compact(GIVEN_FILES)

        merge_versions(draft, SONGS, clean_records(updates, VERSION_COLUMNS))
        # Reading the songs now joins the base table with its deltas. Stage it to avoid repeating the join per result.
        _write_results(draft, stage(draft.read(SONGS)), file_count)
    return draft


@contextmanager
def live_dashboard(records: DataFrame) -> Iterator[dict[str, DataFrame]]:
    """Yield the results by name for interactive use, caching the song table until the context exits."""
    songs = song_table(records).persist()
    try:
        yield {name: spec.build(songs) for name, spec in RESULT_SPECS.items()}
    finally:
        songs.unpersist()


def control_totals(version: Version) -> DataFrame:
    """Return each published result's ``row_count`` and the sum of its control column as ``check_sum``."""
    control_columns = {
        name: spec.control_column
        for name, spec in RESULT_SPECS.items()
        if spec.control_column
    }
    control_values = [
        version.read(name).selectExpr(
            f"'{name}' AS result", "true AS is_row", f"double({column}) AS value"
        )
        for name, column in control_columns.items()
    ]
    names = version.spark.range(0, 1, numPartitions=1).select(
        F.explode(F.lit(list(RESULT_SPECS))).alias("result")
    )
    has_control_column = F.col("result").isin(*control_columns)
    totals = {
        "row_count": F.count("is_row"),
        "check_sum": F.coalesce(F.sum("value"), F.lit(0.0)),
    }
    grouped = union_by_name(*control_values, names).groupBy("result")
    return grouped.agg(
        *[
            F.when(has_control_column, total).alias(name)
            for name, total in totals.items()
        ]
    )


def compare_dashboards(before: Version, after: Version) -> DataFrame:
    """Return the control totals of two versions side by side."""
    old_totals = control_totals(before).toDF("result", "rows_before", "sum_before")
    new_totals = control_totals(after).toDF("result", "rows_after", "sum_after")
    return old_totals.join(new_totals, "result").select(
        "result", "rows_before", "rows_after", "sum_before", "sum_after"
    )


def _write_results(draft: DraftVersion, songs: DataFrame, file_count: int) -> None:
    # The aggregate has one row per year, code or band regardless of song count. A single partition avoids shuffles.
    aggregated = stage(preaggregate_songs(songs)).coalesce(1)

    def write_result(name: str) -> None:
        df = (
            PREAGGREGATED_QUERIES[name](aggregated)
            if name in PREAGGREGATED_QUERIES
            else RESULT_SPECS[name].build(songs)
        )
        if name == "overview":
            df = df.withColumn("file_count", F.lit(file_count).cast("bigint"))
        draft.replace(name, df)

    run_concurrently(draft.spark, write_result, RESULT_SPECS)
