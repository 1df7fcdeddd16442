"""Tests for full and incremental song table loads from directory trees, and for upserts from delivery feeds."""

import random
from datetime import UTC, datetime
from importlib.util import find_spec

import numpy as np
import pytest
from pyspark.errors import PythonException

from tests import brute_force
from tests.builders import song_datasets, song_file, write_tree
from tests.collections_built import (
    make_edge_case_deliveries,
    make_edge_case_files,
    packed,
    write_collection,
)
from tests.compare import assert_same_rows, collect_rows
from trackframe.errors import SourceError
from trackframe.jobs import ingest
from trackframe.queries import inputs, loads
from trackframe.schemas import DELIVERY_FIELDS, SONG_FIELDS, to_ddl
from trackframe.sources import trees
from trackframe.sources.containers import HDF5_SIGNATURE
from trackframe.sources.versions import current


def test_song_table_matches_reference_load(spark, data_dir):
    songs = loads.song_table_ingest(spark, data_dir)
    assert songs.dtypes == list(SONG_FIELDS.items())
    assert_same_rows(songs, brute_force.song_table(brute_force.song_files(data_dir)))


def test_rejects_report_first_applicable_reason(spark, data_dir):
    reasons = [
        (p, len(data), brute_force.reject_reason(data))
        for p, data in brute_force.song_files(data_dir).items()
    ]
    rejects = loads.file_rejects(spark, data_dir)
    assert_same_rows(rejects.drop("detail"), [row for row in reasons if row[2]])
    assert all(row.detail for row in rejects.collect())


def test_directory_load_matches_packed_table(spark, awkward_dir, tmp_path):
    root = write_tree(tmp_path / "my songs 100%", make_edge_case_files())
    files = brute_force.song_files(awkward_dir)

    version = ingest.ingest_tree(spark, root, tmp_path / "table")

    assert_same_rows(
        ingest.read_songs(spark, tmp_path / "table"), brute_force.song_table(files)
    )
    file_sizes_df = version.read(ingest.DECODED).select("source_file", "size_bytes")
    assert_same_rows(
        file_sizes_df, [(path, len(content)) for path, content in files.items()]
    )


def test_pack_tree_preserves_every_song_file_byte_for_byte(
    spark, awkward_dir, tmp_path
):
    root = write_tree(tmp_path / "tree", make_edge_case_files())

    trees.pack_tree(spark, root, tmp_path / "song_files.parquet")

    assert brute_force.song_files(tmp_path) == brute_force.song_files(awkward_dir)
    with pytest.raises(SourceError, match="must end in"):
        trees.pack_tree(spark, root, tmp_path / "packed")


@pytest.mark.parametrize(
    ("pattern", "expected"),
    [
        (
            trees.RECURSIVE_GLOB,
            {"top.h5", "a/b/c/(1).h5", "a/b/c/d/deep.h5", "a/line\nbreak.h5"},
        ),
        (trees.THREE_LEVEL_GLOB, {"a/b/c/(1).h5"}),
        ("a/**/(?).h5", {"a/b/c/(1).h5"}),
    ],
)
def test_glob_patterns_match_files_by_depth(spark, tmp_path, pattern, expected):
    paths = [
        "top.h5",
        "topxh5",
        "a/b/c/(1).h5",
        "a/b/c/2.H5",
        "a/b/c/d/deep.h5",
        "a/line\nbreak.h5",
        "e.h5/f.txt",
    ]
    root = write_tree(tmp_path, dict.fromkeys(paths, b""))
    assert {
        row.source_file for row in trees.discover_files(spark, root, pattern).collect()
    } == expected


def test_discovery_raises_on_missing_root_or_no_song_files(spark, tmp_path):
    with pytest.raises(SourceError, match="Nothing exists"):
        trees.discover_files(spark, tmp_path / "absent")
    with pytest.raises(SourceError, match="No song file"):
        trees.discover_files(spark, tmp_path)


def test_full_load_overwrites_table_only_on_success(spark, tmp_path):
    target = tmp_path / "table"
    ingest.ingest_tree(
        spark, write_tree(tmp_path / "first", {"a.h5": song_file("FIRST")}), target
    )
    mixed_dir = write_tree(
        tmp_path / "mixed", {"b.h5": song_file("SECOND"), "c.h5": b""}
    )

    with pytest.raises(SourceError, match="no song file"):
        ingest.ingest_tree(
            spark, write_tree(tmp_path / "notes", {"a.txt": b""}), target
        )
    with pytest.raises(SourceError, match="None of the 1"):
        ingest.ingest_tree(
            spark, write_tree(tmp_path / "broken", {"a.h5": b""}), target
        )
    with pytest.raises(SourceError, match=r"c\.h5 gives no song \(unreadable\)"):
        ingest.ingest_tree(spark, mixed_dir, target, strict=True)
    assert [song.song_id for song in ingest.read_songs(spark, target).collect()] == [
        "FIRST"
    ]

    ingest.ingest_tree(spark, mixed_dir, target)
    assert [song.song_id for song in ingest.read_songs(spark, target).collect()] == [
        "SECOND"
    ]


def test_strict_quarantine_raises_after_writing_rejects(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"a.h5": song_file("A"), "b.h5": b""})
    with pytest.raises(SourceError, match=r"b\.h5"):
        ingest.quarantine(spark, root, tmp_path / "rejects", strict=True)
    assert current(spark, tmp_path / "rejects").read(ingest.REJECTS).count() == 1


def test_songs_are_tagged_with_container_format(spark, awkward_dir):
    expected = brute_force.song_table(brute_force.song_files(awkward_dir))
    assert_same_rows(
        loads.hdf5_song_ingest(spark, awkward_dir),
        [(*song, "npz") for song in expected],
    )


@pytest.mark.skipif(
    find_spec("h5py") is not None, reason="needs a machine without h5py"
)
def test_missing_h5py_fails_job(spark, tmp_path):
    # The second file is synthetic: it has the HDF5 signature but is not valid HDF5.
    root = write_tree(
        tmp_path / "tree", {"a.h5": song_file("A"), "b.h5": HDF5_SIGNATURE + bytes(100)}
    )
    with pytest.raises(PythonException, match="need the h5py package"):
        ingest.ingest_tree(spark, root, tmp_path / "table")


@pytest.fixture
def install_h5py(spark, tmp_path, monkeypatch):
    """Return a function that installs a stub h5py module on the Python workers for one test."""

    def install(source: str) -> None:
        packages_dir = write_tree(tmp_path / "packages", {"h5py.py": source.encode()})
        monkeypatch.setitem(spark.sparkContext.environment, "PYTHONPATH", packages_dir)

    return install


def test_broken_h5py_fails_job_without_updating_ledger(spark, tmp_path, install_h5py):
    install_h5py("raise ValueError('built for another NumPy')")
    root = write_tree(
        tmp_path / "tree", {"a.h5": song_file("A"), "b.h5": HDF5_SIGNATURE + bytes(100)}
    )
    with pytest.raises(PythonException, match="need the h5py package.*another NumPy"):
        ingest.ingest_new_files(spark, root, tmp_path / "table")
    assert current(spark, tmp_path / "table").number == 0


def test_hdf5_files_are_decoded_with_h5py(spark, tmp_path, install_h5py):
    # The stub reads synthetic files: NPZ bytes prefixed with a user block and the HDF5 signature.
    header = bytes(512) + HDF5_SIGNATURE
    install_h5py(
        f"import io, numpy\ndef File(file, mode): return numpy.load(io.BytesIO(file.read()[{len(header)}:]))"
    )
    files = {
        "a.h5": song_file("H", title=" Café ", without=("musicbrainz/songs",)),
        "b.h5": song_file("N", year=1999),
    }
    tree = packed(
        "source_file", {**files, "a.h5": header + files["a.h5"], "damaged.h5": header}
    )

    songs = loads.hdf5_song_ingest(spark, write_collection(tmp_path, song_files=tree))

    assert_same_rows(
        songs,
        [
            (*song, "hdf5" if song[0] == "H" else "npz")
            for song in brute_force.song_table(files)
        ],
    )


def test_real_hdf5_load_matches_npz_load(spark, tmp_path):
    h5py = pytest.importorskip("h5py")
    values = {
        "title": " Café ",
        "year": 1999,
        "tempo": 120.5,
        "song_hotttnesss": np.nan,
    }
    (tmp_path / "tree").mkdir()
    with h5py.File(tmp_path / "tree" / "a.h5", "w") as hdf5:
        hdf5.update(song_datasets({"song_id": "H", **values}))

    version = ingest.ingest_tree(spark, tmp_path / "tree", tmp_path / "table")

    assert_same_rows(
        version.read(ingest.SONGS),
        brute_force.song_table({"a.h5": song_file("H", **values)}),
    )


def test_ledger_after_two_runs(spark, data_dir):
    files = brute_force.song_files(data_dir)
    modified_at = {
        row["source_file"]: row["modified_at"]
        for row in brute_force.table_rows(data_dir, "song_files")
    }
    song_ids = {record[-1]: record[0] for record in brute_force.clean_records(files)}
    outcomes = dict.fromkeys(song_ids, "duplicate") | {
        song[-1]: "kept" for song in brute_force.song_table(files)
    }
    expected = [
        (
            path,
            1 if modified_at[path] < loads.FIRST_LOAD_UNTIL else 2,
            song_ids.get(path),
            outcomes.get(path, "rejected"),
        )
        for path in files
    ]
    assert_same_rows(loads.incremental_file_ingest(spark, data_dir), expected)


def test_incremental_load_recovers_from_interruption_and_skips_processed_files(
    spark, tmp_path, stop_before_publishing
):
    root = tmp_path / "tree"
    target = tmp_path / "table"
    initial_files = {
        "m.h5": song_file("S", title="Early"),
        "n.h5": song_file("N"),
        "bad.h5": b"",
    }
    new_files = {"a.h5": song_file("S", title="Late"), "z.h5": song_file("N")}
    ingest.ingest_new_files(spark, write_tree(root, initial_files), target)
    # Truncate the processed files so they would be rejected if read again.
    write_tree(root, dict.fromkeys(initial_files, b"") | new_files)

    with stop_before_publishing():
        ingest.ingest_new_files(spark, root, target)
    assert_same_rows(
        ingest.read_songs(spark, target), brute_force.song_table(initial_files)
    )

    ingest.ingest_new_files(spark, root, target)
    rerun_version = ingest.ingest_new_files(spark, root, target)

    assert rerun_version.number == current(spark, target).number == 2
    assert_same_rows(
        ingest.read_songs(spark, target),
        brute_force.song_table(initial_files | new_files),
    )
    assert sorted(collect_rows(ingest.ledger(rerun_version))) == [
        ("a.h5", 2, "S", "kept"),
        ("bad.h5", 1, None, "rejected"),
        ("m.h5", 1, "S", "duplicate"),
        ("n.h5", 1, "N", "kept"),
        ("z.h5", 2, "N", "duplicate"),
    ]


def test_empty_first_run_increments_run_number(spark, tmp_path):
    root = write_tree(tmp_path / "tree", {"a.h5": song_file("A")})
    target = tmp_path / "table"
    ingest.ingest_new_files(
        spark, root, target, modified_before=datetime(1990, 1, 1, tzinfo=UTC)
    )
    assert collect_rows(
        ingest.ledger(ingest.ingest_new_files(spark, root, target))
    ) == [("a.h5", 2, "A", "kept")]


def test_batched_upserts_are_idempotent_and_match_single_upsert(
    spark, awkward_dir, tmp_path, stop_before_publishing
):
    feed = make_edge_case_deliveries()
    random.Random(5).shuffle(feed)
    first, second = (
        spark.createDataFrame(batch, to_ddl(DELIVERY_FIELDS))
        for batch in (feed[:150], feed[150:])
    )
    ingest.store_songs(inputs.songs(spark, awkward_dir), tmp_path)

    with stop_before_publishing():
        ingest.upsert_songs(first, tmp_path)
    assert_same_rows(
        ingest.read_songs(spark, tmp_path), inputs.songs(spark, awkward_dir)
    )

    for batch in (second, first, second):
        ingest.upsert_songs(batch, tmp_path)
    single_upsert_df = loads.song_table_upsert(spark, awkward_dir)
    assert_same_rows(
        ingest.read_songs(spark, tmp_path), single_upsert_df.select(*SONG_FIELDS)
    )


def test_new_file_or_delivery_writes_one_row_without_rewriting_base(spark, tmp_path):
    root = write_tree(
        tmp_path / "tree", {f"{n}.h5": song_file(f"T{n}") for n in range(9)}
    )
    target = tmp_path / "table"
    (base,) = ingest.ingest_tree(spark, root, target).folders(ingest.SONGS)

    ingest.ingest_new_files(
        spark, write_tree(tmp_path / "tree", {"new.h5": song_file("NEW")}), target
    )
    merged = ingest.upsert_songs(
        spark.createDataFrame(make_edge_case_deliveries()[:1], to_ddl(DELIVERY_FIELDS)),
        target,
    )

    assert merged.folders(ingest.SONGS)[0] == base
    assert [
        spark.read.parquet(folder).count() for folder in merged.folders(ingest.SONGS)
    ] == [9, 1, 1]
    assert ingest.read_songs(spark, target).count() == 11
