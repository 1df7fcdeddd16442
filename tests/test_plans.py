"""Test the physical plan properties that queries rely on to scale."""

import re

import pytest

from tests.compare import assert_same_rows, get_physical_plan
from trackframe.jobs import ingest
from trackframe.plans import rankings, requests
from trackframe.queries import get_queries_by_name, inputs
from trackframe.sources.collection import read_table
from trackframe.workspace import stage

ONE_PASS_REPORTS = [
    "dedup_songs",
    "overview",
    "coverage",
    "top_songs",
    "top_songs_per_year",
    "yearly_peak",
    "tempo_bands",
    "audio_overview",
    "audio_scatter",
    "audio_score_correlation",
    "audio_score_density",
    "artist_table_build",
    "release_table_build",
    "genre_year_trends",
    "catalog_search",
    "explore_page",
    "explore_yearly_peak",
]


@pytest.fixture
def plan(spark, sample_dir, settings, capsys, monkeypatch):
    """Provide a function that returns a query's physical plan, or its staging plan if it uses a staged catalog."""
    settings({"spark.sql.maxMetadataStringLength": 2000})
    staged_dfs = []
    monkeypatch.setattr(
        requests, "stage", lambda df: staged_dfs.append(df) or stage(df)
    )

    def explain(name: str) -> str:
        result_df = get_queries_by_name()[name](spark, sample_dir)
        return "".join(
            get_physical_plan(df, capsys) for df in staged_dfs or [result_df]
        )

    return explain


def columns_read(plan_text: str) -> set[str]:
    return set(re.findall(r"(\w+):", re.search(r"ReadSchema: (.*)", plan_text)[1]))


@pytest.mark.parametrize("name", ONE_PASS_REPORTS)
def test_reports_scan_once_and_deduplicate_before_shuffle(plan, name):
    plan_text = plan(name)
    assert plan_text.count("FileScan") == 1
    assert re.search(r"WindowGroupLimit \[song_id#\d+\].*Partial", plan_text)
    assert not re.search("Python|Arrow|Join|Cartesian", plan_text)


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("yearly_peak", {"song_id", "source_file", "year", "song_hotttnesss"}),
        (
            "explore_yearly_peak",
            {
                "song_id",
                "source_file",
                "year",
                "song_hotttnesss",
                "artist_name",
                "title",
            },
        ),
        ("distinct_genres", {"genre"}),
        ("file_stats", {"source_file", "size_bytes"}),
    ],
)
def test_scans_prune_unused_columns(plan, name, columns):
    assert columns_read(plan(name)) == columns


@pytest.mark.parametrize(
    "name",
    ["top_songs", "top_fast_tracks", "top_dated_songs", "table_preview", "top_artists"],
)
def test_rankings_avoid_global_sort(plan, name):
    plan_text = plan(name)
    assert "TakeOrderedAndProject" in plan_text
    assert not re.search("rangepartitioning|Exchange SinglePartition", plan_text)


def test_filters_on_raw_values_are_pushed_down(plan):
    assert "Not(EqualTo(year,0))" in plan("top_dated_songs")


@pytest.mark.parametrize(
    "name", ["sorted_catalog", "stack_exports", "artist_song_listing"]
)
def test_row_numbering_avoids_window(plan, name):
    assert not re.search("Window|SinglePartition", plan(name))


def test_small_upsert_and_read_do_not_shuffle_song_table(
    spark, sample_dir, tmp_path, capsys
):
    feed_df = read_table(spark, sample_dir, "song_deliveries")
    version = ingest.store_songs(inputs.songs(spark, sample_dir), tmp_path)
    matched_df = version.look_up(
        ingest.SONGS, stage(feed_df.select("song_id").distinct()), "song_id"
    )
    merged_df = ingest.upsert_songs(feed_df, tmp_path).read(ingest.SONGS)
    assert "hashpartitioning" not in get_physical_plan(
        matched_df, capsys
    ) + get_physical_plan(merged_df, capsys)


def test_top_artists_reads_stored_song_table_directly(spark, sample_dir, capsys):
    songs = stage(inputs.songs(spark, sample_dir))
    ranked_df = rankings.top_artists(songs, stored=True)
    assert columns_read(get_physical_plan(ranked_df, capsys)) == {
        "title",
        "artist_name",
        "song_hotttnesss",
    }
    assert_same_rows(ranked_df, rankings.top_artists(songs))


def test_each_csv_line_is_parsed_once(plan):
    assert plan("indicator_parse_numbers").count("from_csv(") == 1
