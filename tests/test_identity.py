"""Tests comparing artist and duplicate song groups with brute-force connected components."""

import random
from collections import Counter, defaultdict

from tests import brute_force
from tests.collections_built import write_collection
from tests.compare import assert_same_rows, run_sql
from trackframe.queries import records, reports, sql


def test_duplicates_are_grouped_transitively_by_id_or_artist_and_title(spark, data_dir):
    edges = []
    for row in run_sql(data_dir, sql.load_statement("clean_song_records")).to_pylist():
        keys = [
            ("file", row["source_file"]),
            ("id", row["song_id"]),
            ("name", row["artist_id"], row["title"]),
        ]
        edges += [(row["source_file"], key) for key in keys if None not in key]
    expected = [
        (path, min(group), len(group))
        for path, group in brute_force.components(edges).items()
    ]

    assert_same_rows(records.duplicate_song_groups(spark, data_dir), expected)


def test_artist_ids_are_grouped_transitively_by_shared_names(spark, data_dir):
    songs = [
        song
        for song in run_sql(data_dir, sql.load_statement("dedup_songs")).to_pylist()
        if song["artist_id"]
    ]
    counts = Counter(song["artist_id"] for song in songs)
    names = defaultdict(set)
    for song in songs:
        names[song["artist_id"]] |= {song["artist_name"]} - {None}
    edges = [
        (artist, key) for artist in counts for key in [("self", artist), *names[artist]]
    ]
    expected = [
        (
            artist,
            min(group),
            len(group),
            len(set().union(*map(names.get, group))),
            sum(map(counts.get, group)),
        )
        for artist, group in brute_force.components(edges).items()
    ]

    assert_same_rows(reports.artist_identity_groups(spark, data_dir), expected)


def test_long_duplicate_chain_forms_one_group(spark, tmp_path):
    paths = [f"{n}.h5" for n in random.Random(4).sample(range(10_000), 600)]
    chain = [
        {
            "source_file": path,
            "song_id": f"S{i // 2}",
            "artist_id": "A",
            "title": f"T{(i + 1) // 2}",
        }
        for i, path in enumerate(paths)
    ]
    groups = records.duplicate_song_groups(
        spark, write_collection(tmp_path, song_records=chain)
    )
    assert_same_rows(groups, [(path, min(paths), 600) for path in paths])
