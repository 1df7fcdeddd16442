"""Tests comparing raw song file extracts with a brute-force reference implementation."""

import math
from collections import Counter, defaultdict

import pytest

from tests import brute_force
from tests.builders import npz, song_datasets, song_file, table, write_tree
from tests.collections_built import packed, write_collection
from tests.compare import assert_same_rows, max_partition_fraction, collect_rows
from trackframe.jobs import extracts
from trackframe.plans.rhythm import ARTIST_COLUMNS, RHYTHM_COLUMNS, TRACK_COLUMNS
from trackframe.queries import files as queries
from trackframe.schemas import ANALYSIS_FIELDS, METADATA_FIELDS, SCORE

EXTRACTS = {
    queries.artist_extract: ARTIST_COLUMNS,
    queries.track_extract: TRACK_COLUMNS,
    queries.rhythm_extract: RHYTHM_COLUMNS,
    queries.metadata_extract: METADATA_FIELDS,
    queries.analysis_extract: ANALYSIS_FIELDS,
}


@pytest.fixture
def files(data_dir) -> dict[str, bytes]:
    return brute_force.song_files(data_dir, three_deep=True)


def expected_all_rows(files) -> list[tuple]:
    fields = ("song_id", "title", SCORE, "genre")
    rows = []
    for path, content in files.items():
        datasets = brute_force.load_datasets(content)
        years = dict(
            enumerate(
                row.get("year")
                for row in brute_force.records(datasets, "musicbrainz/songs")
            )
        )
        for row_index, song in enumerate(
            brute_force.records(datasets, "metadata/songs")
        ):
            if set(fields) <= set(song):
                rows.append(
                    (path, row_index, *map(song.get, fields), years.get(row_index))
                )
    return rows


@pytest.mark.parametrize("query", EXTRACTS, ids=lambda query: query.__name__)
def test_extracts_preserve_raw_values(spark, data_dir, files, query):
    df = query(spark, data_dir)
    assert df.columns == ["source_file", *EXTRACTS[query]]
    assert_same_rows(df, brute_force.extract(files, EXTRACTS[query]))


@pytest.mark.parametrize(
    ("query", "fields"),
    [
        (queries.metadata_extract_export, METADATA_FIELDS),
        (queries.analysis_extract_export, ANALYSIS_FIELDS),
    ],
)
def test_exports_round_trip_with_row_index_in_path_order(
    spark, data_dir, files, query, fields
):
    expected = [
        (index, *(None if value == "" or value != value else value for value in values))
        for index, (_, *values) in enumerate(brute_force.extract(files, fields))
    ]
    exported_df = query(spark, data_dir)
    assert exported_df.dtypes == [("row_index", "bigint"), *fields.items()]
    assert_same_rows(exported_df, expected)


def test_alignment_audit_pairs_files_by_export_row_index(spark, data_dir, files):
    pairs = zip(
        brute_force.extract(files, ANALYSIS_FIELDS),
        brute_force.extract(files, METADATA_FIELDS),
    )
    expected = [
        (index, left[0], right[0], left[0] == right[0])
        for index, (left, right) in enumerate(pairs)
    ]
    assert_same_rows(queries.export_alignment_audit(spark, data_dir), expected)


def test_all_rows_match_years_by_position(spark, data_dir, files):
    assert_same_rows(queries.all_rows_scan(spark, data_dir), expected_all_rows(files))


def test_multi_song_file_is_fully_read_and_reported_once(spark, tmp_path):
    songs = [{"song_id": f"S{i}", "year": i} for i in range(10_000)]
    files = {
        "many.h5": npz(song_datasets(*songs)),
        "bad.h5": npz(song_datasets(*songs[:3], without=("genre",))),
    }

    result = extracts.extract_all_rows(
        spark, write_tree(tmp_path, files), pattern="*.h5"
    )

    assert_same_rows(
        result.rows.select("row_index", "song_id", "year"),
        [(n, f"S{n}", n) for n in range(10_000)],
    )
    assert (
        result.report.file_count,
        result.report.skipped,
        result.skipped.count(),
    ) == (2, {"missing_field": 1}, 1)


def test_mismatched_field_types_are_cast(spark, tmp_path):
    layouts = [
        {"tempo": "120.5", "key": 3.9, "track_id": 7},
        {"tempo": "fast", "key": 1, "track_id": "T"},
    ]
    root = write_tree(
        tmp_path,
        {
            f"{n}.h5": npz({"analysis/songs": table([{}], row)})
            for n, row in enumerate(layouts)
        },
    )

    result = extracts.extract(spark, root, ["tempo", "key", "track_id"], pattern="*.h5")

    assert collect_rows(result.rows) == [("0.h5", 120.5, 3, "7")]
    assert result.skipped.first().detail == "lacks tempo"


def test_year_trends_and_top_songs_count_every_row(spark, data_dir, files):
    valid_rows = [
        row for row in expected_all_rows(files) if row[6] and not math.isnan(row[4])
    ]
    year_scores = defaultdict(list)
    for row in valid_rows:
        year_scores[row[6]].append(row[4])
    trends = [
        (year, len(scores), max(scores), sum(s >= 0.5 for s in scores))
        for year, scores in year_scores.items()
    ]
    top_songs = sorted(valid_rows, key=lambda row: (-row[4], row[0], row[1]))[:10]

    assert_same_rows(queries.all_rows_year_trends(spark, data_dir), trends)
    assert_same_rows(
        queries.all_rows_top_songs(spark, data_dir),
        [
            (rank, *row[2:5], row[6], row[5])
            for rank, row in enumerate(top_songs, start=1)
        ],
    )


def test_songs_by_artist_deduplicates_titles_and_sorts_by_max_score(
    spark, data_dir, files
):
    records = [
        dict(zip(METADATA_FIELDS, values))
        for _, *values in brute_force.extract(files, METADATA_FIELDS)
    ]
    by_artist = defaultdict(list)
    for song in {record["title"]: record for record in reversed(records)}.values():
        if not math.isnan(song[SCORE]):
            by_artist[song["artist_name"]].append((-song[SCORE], song["title"]))
    expected = [
        (name, -min(songs)[0], tuple(title for _, title in sorted(songs)))
        for name, songs in by_artist.items()
    ]

    assert collect_rows(queries.songs_by_artist(spark, data_dir)) == sorted(
        expected, key=lambda row: (-row[1], row[0])
    )


def test_song_profile_keeps_all_join_matches_and_reports_row_counts(
    spark, data_dir, files
):
    artists, tracks, rhythm = (
        brute_force.extract(files, n)
        for n in (ARTIST_COLUMNS, TRACK_COLUMNS, RHYTHM_COLUMNS)
    )
    pairs = [
        (*track[1:], *rhythm_row[2:])
        for track in tracks
        for rhythm_row in rhythm
        if track[1] == rhythm_row[1]
    ]
    triples = [
        (*artist[1:], *pair[1:])
        for artist in artists
        for pair in pairs
        if artist[1] == pair[0]
    ]

    profile = extracts.build_song_profile(spark, f"{data_dir}/song_files.parquet")

    assert profile.rows.columns == [
        *ARTIST_COLUMNS,
        *TRACK_COLUMNS[1:],
        *RHYTHM_COLUMNS[1:],
    ]
    assert_same_rows(profile.rows, triples)
    assert list(profile.row_counts.values()) == [
        len(rows) for rows in (artists, tracks, rhythm, pairs, triples)
    ]
    assert profile.extracts["rhythm"].skipped.count() == len(files) - len(rhythm)


def test_song_profile_spreads_skewed_join_key_across_partitions(spark, tmp_path):
    duplicates = {f"a/b/c/{i}.h5": song_file("SAME") for i in range(120)}

    profile = queries.song_profile_join(
        spark, write_collection(tmp_path, song_files=packed("source_file", duplicates))
    )

    assert profile.count() == 120**3
    assert max_partition_fraction(profile) < 0.3


def test_schema_discovery_counts_files_per_field(spark, data_dir, files):
    spark_types = {"S": "string", "i": "int", "f": "double"}
    counts = Counter(
        (path, name, spark_types[array.dtype[name].kind])
        for content in files.values()
        for path, array in (brute_force.load_datasets(content) or {}).items()
        for name in array.dtype.names or ()
    )
    assert_same_rows(
        queries.file_schema_discovery(spark, data_dir),
        [(*key, n) for key, n in counts.items()],
    )


def test_discovered_metadata_in_long_and_wide_format(spark, data_dir, files):
    metadata = {
        path: brute_force.records(brute_force.load_datasets(data), "metadata/songs")
        for path, data in files.items()
    }
    first_rows = {path: rows[0] for path, rows in metadata.items() if rows}
    fields = sorted(set().union(*first_rows.values()))
    expected_long = [
        (
            path,
            name,
            *((value, None) if isinstance(value, str) else (None, float(value))),
        )
        for path, row in first_rows.items()
        for name, value in row.items()
    ]

    assert_same_rows(queries.metadata_discovered_scan(spark, data_dir), expected_long)
    wide_df = queries.metadata_discovered_table(spark, data_dir)
    assert wide_df.columns == ["source_file", *fields]
    assert_same_rows(
        wide_df, [(path, *map(row.get, fields)) for path, row in first_rows.items()]
    )


def test_mixed_type_field_uses_widest_type(spark, tmp_path):
    layouts = [
        {"gain": 2, "note": 7, "odd.name": 1},
        {"gain": 0.5, "note": "live", "odd.name": 2},
    ]
    root = write_tree(
        tmp_path,
        {
            f"{n}.h5": npz({"metadata/songs": table([{}], row)})
            for n, row in enumerate(layouts)
        },
    )

    wide_df = extracts.extract_discovered(spark, root, pattern="*.h5").wide()

    assert wide_df.dtypes[1:] == [
        ("gain", "double"),
        ("note", "string"),
        ("odd.name", "bigint"),
    ]
    assert_same_rows(wide_df, [("0.h5", 2.0, "7", 1), ("1.h5", 0.5, "live", 2)])


def test_extract_reports_skipped_files(spark, awkward_dir):
    files = brute_force.song_files(awkward_dir, three_deep=True)

    rhythm = extracts.extract(
        spark, f"{awkward_dir}/song_files.parquet", RHYTHM_COLUMNS
    )

    skipped = {"unreadable": 4, "no_metadata": 2, "no_analysis": 1, "missing_field": 2}
    assert rhythm.report == extracts.ScanReport(
        len(files), sum(map(len, files.values())), skipped
    )
    details = {row.source_file: row.detail for row in rhythm.skipped.collect()}
    assert details["x/y/z/no tatums.h5"] == "lacks tatums_start"


def test_unknown_field_raises(spark, awkward_dir):
    with pytest.raises(ValueError, match="lyrics"):
        extracts.extract(
            spark, f"{awkward_dir}/song_files.parquet", ["title", "lyrics"]
        )
