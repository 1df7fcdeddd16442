"""Tests that dashboard results match the standalone queries and are published atomically."""

import math
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.builders import song_file, tar, write_tree
from tests.collections_built import write_collection
from tests.compare import assert_same_rows, get_physical_plan, collect_rows, run_sql
from trackframe.errors import SourceError, StaleResultsError
from trackframe.jobs import dashboard, ingest
from trackframe.plans import audio, trends
from trackframe.plans.tally import preaggregate_songs
from trackframe.queries import inputs, loads, sql
from trackframe.schemas import SCORE, SONG_FIELDS
from trackframe.sources.collection import read_table
from trackframe.sources.versions import DraftVersion, current


def expected_totals(data_dir: str) -> dict[str, tuple]:
    """Compute the expected control totals for a collection's records using SQL."""
    tempo_count = run_sql(
        data_dir, f"FROM ({sql.load_statement('dedup_songs')}) WHERE tempo > 0"
    ).num_rows
    totals = {"audio_scatter": (None, None), "audio_overview": (1, float(tempo_count))}
    for name in set(dashboard.RESULT_SPECS) - set(totals):
        values = run_sql(data_dir, sql.load_statement(name))[
            dashboard.RESULT_SPECS[name].control_column
        ].to_pylist()
        totals[name] = (len(values), float(sum(filter(None, values))))
    return totals


def test_build_from_files(spark, data_dir, tmp_path):
    files = brute_force.song_files(data_dir)
    songs = [dict(zip(SONG_FIELDS, song)) for song in brute_force.song_table(files)]
    totals = expected_totals(write_collection(tmp_path, song_records=songs))

    assert len(totals) == 14
    assert_same_rows(
        loads.dashboard_build(spark, data_dir),
        [(n, *t, len(files)) for n, t in totals.items()],
    )


def test_refresh_matches_full_rebuild(spark, data_dir, tmp_path):
    merged = (
        run_sql(data_dir, sql.load_statement("song_table_upsert"))
        .select(list(SONG_FIELDS))
        .to_pylist()
    )
    before = expected_totals(data_dir)
    after = expected_totals(write_collection(tmp_path, song_records=merged))
    expected = [
        (name, before[name][0], after[name][0], before[name][1], after[name][1])
        for name in before
    ]
    assert_same_rows(loads.dashboard_refresh(spark, data_dir), expected)


def test_refresh_merges_once_and_grouped_results_share_preaggregation(
    spark, sample_dir, tmp_path, monkeypatch, capsys
):
    dashboard.build_dashboard_from_records(
        inputs.read_raw_records(spark, sample_dir), tmp_path
    )
    written, replace = {}, DraftVersion.replace
    monkeypatch.setattr(
        DraftVersion,
        "replace",
        lambda self, name, df: replace(self, name, written.setdefault(name, df)),
    )

    dashboard.refresh_dashboard(
        read_table(spark, sample_dir, "song_deliveries"), tmp_path
    )

    plans = {
        name: get_physical_plan(written[name], capsys)
        for name in dashboard.RESULT_SPECS
    }
    assert [name for name, plan in plans.items() if "LeftAnti" in plan] == []
    grouped = [
        name
        for name in plans
        if written[name].inputFiles() == written["yearly_peak"].inputFiles()
    ]
    assert len(grouped) == 7
    assert not any("Exchange" in plans[name] for name in grouped)


@pytest.mark.parametrize("collection", ["awkward_dir", "bare_dir", "empty_dir"])
def test_refreshed_results_match_standalone_reports_row_by_row(
    spark, request, tmp_path, collection
):
    collection_dir = request.getfixturevalue(collection)
    records = inputs.read_raw_records(spark, collection_dir)
    initial = dashboard.build_dashboard_from_records(records.union(records), tmp_path)
    assert initial.read("overview").first().file_count == 2 * records.count()

    refreshed = dashboard.refresh_dashboard(
        read_table(spark, collection_dir, "song_deliveries"), tmp_path
    )

    for name, spec in dashboard.RESULT_SPECS.items():
        assert collect_rows(refreshed.read(name).drop("file_count")) == collect_rows(
            spec.build(refreshed.read(ingest.SONGS))
        )


def test_preaggregation_preserves_nulls_and_band_boundaries(spark):
    # Synthetic songs covering every combination of missing, invalid and boundary values.
    measures = [
        None,
        math.nan,
        math.inf,
        -1.0,
        0.0,
        0.1,
        20.0,
        59.99,
        60.0,
        2.0**31 - 1,
        2.0**31,
    ]
    combinations = product(
        [None, 0.0, 0.4999, 0.5, 1.0], [None, 1990], measures, [None, 0, 99]
    )
    values = [
        (score, year, measure, measure, code, 1, code)
        for score, year, measure, code in combinations
    ]
    schema = f"{SCORE} double, year int, tempo double, duration double, key int, mode int, time_signature int"
    songs = spark.createDataFrame(
        [*values, (None, 2000, 500.0, 500.0, 3, None, None)], schema
    ).coalesce(1)

    for name, build in dashboard.PREAGGREGATED_QUERIES.items():
        actual = build(preaggregate_songs(songs))
        expected = dashboard.RESULT_SPECS[name].build(songs)
        assert (actual.dtypes, collect_rows(actual)) == (
            expected.dtypes,
            collect_rows(expected),
        )
    for report, setting in ((audio.tempo_bands, 10), (trends.popular_by_year, 0.8)):
        with pytest.raises(ValueError, match="A tally"):
            report(preaggregate_songs(songs), setting, tallied=True)


def test_build_from_archive_inbox(spark, data_dir, tmp_path):
    archives = {
        row["archive_path"]: row["content"]
        for row in brute_force.table_rows(data_dir, "song_archives")
    }
    files = brute_force.extract_archived_files(archives)
    songs = [dict(zip(SONG_FIELDS, song)) for song in brute_force.song_table(files)]
    totals = expected_totals(write_collection(tmp_path, song_records=songs))
    rejected = sum(
        brute_force.open_archive(*pair)[0] in ("damaged", "empty", "unsafe")
        for pair in archives.items()
    )

    expected = [(name, *total, len(files), rejected) for name, total in totals.items()]
    assert_same_rows(loads.archive_dashboard_build(spark, data_dir), expected)


def test_second_dashboard_reuses_staged_extraction(spark, awkward_dir, tmp_path):
    inbox = f"{awkward_dir}/song_archives.parquet"
    staging = tmp_path / "staging"
    first, second = (
        dashboard.build_dashboard_from_archives(spark, inbox, staging, tmp_path / n)
        for n in "ab"
    )
    assert current(spark, staging).number == 1
    assert_same_rows(dashboard.control_totals(second), dashboard.control_totals(first))


def test_direct_upsert_is_rejected_and_refresh_counts_distinct_files(
    spark, awkward_dir, tmp_path
):
    records = inputs.read_raw_records(spark, awkward_dir)
    feed = read_table(spark, awkward_dir, "song_deliveries")
    dashboard.build_dashboard_from_records(records, tmp_path)
    with pytest.raises(StaleResultsError, match="overview"):
        ingest.upsert_songs(feed, tmp_path)

    existing_path_feed = feed.withColumn(
        "source_file", F.lit(records.first().source_file)
    )
    paths = {row.source_file for df in (records, feed) for row in df.collect()}
    for deliveries in (feed, feed.union(existing_path_feed)):
        assert dashboard.refresh_dashboard(deliveries, tmp_path).read(
            "overview"
        ).first().file_count == len(paths)


def test_interrupted_refresh_preserves_published_results(
    spark, awkward_dir, tmp_path, stop_before_publishing
):
    dashboard.build_dashboard_from_records(
        inputs.read_raw_records(spark, awkward_dir), tmp_path
    )

    with stop_before_publishing():
        dashboard.refresh_dashboard(
            read_table(spark, awkward_dir, "song_deliveries"), tmp_path
        )

    published = current(spark, tmp_path)
    for name in filter(sql.has_statement, dashboard.RESULT_SPECS):
        assert_same_rows(
            published.read(name).drop("file_count"),
            run_sql(awkward_dir, sql.load_statement(name)),
        )


def test_build_from_single_archive(spark, tmp_path):
    members = [
        ("set/a.h5", song_file("A", year=1990)),
        ("set/b.h5", song_file("A")),
        ("set/c.h5", b""),
    ]
    write_tree(tmp_path, {"set.tgz": tar(members, gzipped=True)})

    overview = (
        dashboard.build_dashboard(spark, tmp_path / "set.tgz", tmp_path / "out")
        .read("overview")
        .first()
    )

    assert (overview.song_count, overview.min_year, overview.file_count) == (1, 1990, 3)


@pytest.mark.parametrize("source", ["absent", "absent.tar.gz"])
def test_missing_source_raises(spark, tmp_path, source):
    with pytest.raises(SourceError, match="Nothing exists"):
        dashboard.build_dashboard(spark, tmp_path / source, tmp_path / "out")


def test_live_dashboard_caches_songs_and_unpersists_on_exit(spark, awkward_dir):
    with dashboard.live_dashboard(
        inputs.read_raw_records(spark, awkward_dir)
    ) as results:
        assert inputs.songs(spark, awkward_dir).storageLevel.useMemory
        assert_same_rows(
            results["top_songs"], run_sql(awkward_dir, sql.load_statement("top_songs"))
        )
    assert not inputs.songs(spark, awkward_dir).storageLevel.useMemory
