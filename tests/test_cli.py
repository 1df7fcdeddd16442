"""End-to-end CLI tests, from song file ingestion to exports. All test data is synthetic."""

import pytest

from tests.builders import song_file, tar, write_tree
from tests.collections_built import make_edge_case_deliveries, write_table
from trackframe import current, read_csv, read_songs
from trackframe.cli import main
from trackframe.schemas import DELIVERY_FIELDS
from trackframe.streaming.files import read_landed_records

FILES = {
    "a/b/c/1.h5": song_file(
        "S1", title="Rain", artist_name="Ash", year=1999, song_hotttnesss=0.8
    ),
    "a/b/c/2.h5": song_file(
        "S2", title="River", artist_name="Birch", year=1960, song_hotttnesss=0.6
    ),
}


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args) -> str:
        assert main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_ingest_filter_and_export(spark, run, tmp_path):
    root = write_tree(tmp_path / "tree", FILES)
    songs = tmp_path / "songs"

    assert "version 1" in run("ingest", root, songs, "--strict")
    assert "version 1" in run("ingest-new", root, songs)
    assert "River" in run("show", songs, "songs")
    catalog = run(
        "export-catalog",
        songs,
        tmp_path / "catalog",
        "--year-from",
        1990,
        "--single-file",
    )
    artists = run("export-artists", songs, tmp_path / "artists", "--search", "river")
    run("view", songs, tmp_path / "view", "--min-score", 0.7)

    assert all(
        "Rain" in run("show", tmp_path / "view", table)
        for table in ("explore_page", "catalog_csv")
    )
    assert [row.title for row in read_csv(spark, catalog.strip()).collect()] == ["Rain"]
    assert [row.artist_name for row in read_csv(spark, artists.strip()).collect()] == [
        "Birch"
    ]


def test_extracts_are_exported_merged_and_stacked(spark, run, tmp_path):
    root = write_tree(tmp_path / "tree", FILES)
    for table in ("analysis", "metadata"):
        run("export-extract", root, tmp_path / table, "--table", table)

    run(
        "merge-exports",
        tmp_path / "analysis",
        tmp_path / "metadata",
        tmp_path / "merged",
    )
    run(
        "stack-exports",
        tmp_path / "analysis",
        tmp_path / "metadata",
        tmp_path / "stacked",
    )

    assert read_csv(spark, tmp_path / "stacked").count() == 4
    merged = read_csv(spark, tmp_path / "merged")
    assert sorted(merged.select("row_index", "title").collect()) == [
        ("0", "Rain"),
        ("1", "River"),
    ]


def test_archive_and_feed_commands(spark, run, tmp_path):
    inbox = write_tree(
        tmp_path / "inbox", {"a.tar": tar(list(FILES.items())), "b.tgz": b""}
    )
    (tmp_path / "feed").mkdir()
    write_table(
        tmp_path / "feed" / "1.parquet",
        DELIVERY_FIELDS,
        make_edge_case_deliveries()[:1],
    )

    assert "damaged" in run("audit-archives", inbox)
    run("ingest-archives", inbox, tmp_path / "staging", tmp_path / "songs")
    run("upsert", tmp_path / "feed", tmp_path / "songs")
    run("stream-deliveries", tmp_path / "feed", tmp_path / "days", "--keep", "coverage")

    assert read_songs(spark, tmp_path / "songs").count() == 3
    assert "coverage" in run("show", tmp_path / "days")


def test_dashboard_builds_from_packed_files_and_refreshes_from_feed(
    spark, run, tmp_path
):
    packed = tmp_path / "files.parquet"
    target = tmp_path / "dashboard"
    write_table(
        tmp_path / "feed.parquet", DELIVERY_FIELDS, make_edge_case_deliveries()[:1]
    )

    run("pack", write_tree(tmp_path / "tree", FILES), packed)
    run("dashboard", packed, target)
    run("refresh", tmp_path / "feed.parquet", target)

    overview = current(spark, target).read("overview").first()
    assert (overview.song_count, overview.file_count) == (3, 3)


def test_landing_files_are_streamed(spark, run, tmp_path):
    run(
        "stream-files",
        write_tree(tmp_path / "tree", FILES),
        tmp_path / "out",
        "--files-per-batch",
        1,
    )
    assert read_landed_records(spark, tmp_path / "out").count() == 2


def test_indicators_are_cleaned(spark, run, tmp_path):
    text = b"Description,Population (GB+NI),Unemployment rate\nUnits,000s,%\n1901,101,4.5\n"
    output = run(
        "clean-indicators",
        write_tree(tmp_path / "in", {"north.csv": text}),
        tmp_path / "out",
    )
    assert [row.year for row in read_csv(spark, output.strip()).collect()] == ["1901"]


def test_named_query_prints_results(run, sample_dir):
    assert "Major" in run("query", sample_dir, "mode_distribution")


def test_missing_source_exits_with_error_message(spark, tmp_path, capsys):
    assert main(["dashboard", str(tmp_path / "absent"), str(tmp_path / "out")]) == 1
    assert "Nothing exists at" in capsys.readouterr().err
