"""Test auditing, unpacking and loading tar archives."""

from hashlib import sha256

import pytest

from tests import brute_force
from tests.builders import song_file, tar, write_tree
from tests.collections_built import make_edge_case_archives
from tests.compare import assert_same_rows
from trackframe.errors import SourceError
from trackframe.jobs import ingest, unpack
from trackframe.queries import loads
from trackframe.sources.versions import current


@pytest.fixture
def archives(data_dir) -> dict[str, bytes]:
    return {
        row["archive_path"]: row["content"]
        for row in brute_force.table_rows(data_dir, "song_archives")
    }


def member_names(staged) -> list[str]:
    return sorted(row.member_name for row in unpack.staged_members(staged).collect())


def test_audit_matches_python_reference(spark, data_dir, archives):
    opened = {
        path: brute_force.open_archive(path, content)
        for path, content in archives.items()
    }
    expected = [
        (path, status, root, None if songs is None else len(songs))
        for path, (status, root, songs) in opened.items()
    ]
    assert_same_rows(loads.archive_audit(spark, data_dir), expected)


def test_audit_reports_status_for_each_failure_type(spark, awkward_dir):
    statuses = {
        row.archive_path: row.status
        for row in loads.archive_audit(spark, awkward_dir).collect()
    }
    assert {
        status
        for path, status in statuses.items()
        if path.startswith("cut") or "noise" in path
    } == {"damaged"}
    assert statuses["climbs.tar"] == statuses["absolute.tgz"] == "unsafe"
    assert statuses["inside.tar"] == statuses["gzip named plain.tar"] == "ok"
    assert (statuses["empty.tar"], statuses["no songs.tar"]) == ("empty", "no_songs")
    assert statuses["backup.tar.bak"] == "not_archive"


def test_members_are_staged_byte_for_byte(spark, data_dir, archives):
    files = brute_force.extract_archived_files(archives)
    expected = [
        (*path.split("!"), len(content), sha256(content).hexdigest())
        for path, content in files.items()
    ]
    assert_same_rows(loads.archive_members(spark, data_dir), expected)


def test_loads_songs_from_valid_archives(spark, data_dir, archives):
    expected = brute_force.song_table(brute_force.extract_archived_files(archives))
    assert_same_rows(loads.archive_song_ingest(spark, data_dir), expected)


def test_archive_files_load_without_writing_outside_staging_and_target(spark, tmp_path):
    inbox = write_tree(tmp_path / "deep" / "inbox", make_edge_case_archives())
    paths_before = set(tmp_path.rglob("*"))

    loaded = ingest.ingest_archives(
        spark, inbox, tmp_path / "staging", tmp_path / "table"
    )

    archive_files = {
        f"file:{inbox}/{name}": content
        for name, content in make_edge_case_archives().items()
    }
    assert_same_rows(
        loaded.read(ingest.SONGS),
        brute_force.song_table(brute_force.extract_archived_files(archive_files)),
    )
    new_paths = set(tmp_path.rglob("*")) - paths_before
    assert {path.relative_to(tmp_path).parts[0] for path in new_paths} == {
        "staging",
        "table",
    }
    assert not [path for path in new_paths if path.suffix == ".h5"]


def test_unpack_is_retryable_idempotent_and_incremental(
    spark, tmp_path, stop_before_publishing
):
    inbox = tmp_path / "inbox"
    staging = tmp_path / "staging"
    write_tree(
        inbox, {f"{name}.tar": tar([(f"{name}.h5", song_file(name))]) for name in "abc"}
    )

    with stop_before_publishing():
        unpack.unpack_archives(spark, inbox, staging)
    assert member_names(unpack.unpack_archives(spark, inbox, staging)) == [
        "a.h5",
        "b.h5",
        "c.h5",
    ]

    files_before = set(staging.rglob("*"))
    assert member_names(unpack.unpack_archives(spark, inbox, staging)) == [
        "a.h5",
        "b.h5",
        "c.h5",
    ]
    assert set(staging.rglob("*")) == files_before

    write_tree(
        inbox,
        {
            "b.tar": tar([("b2.h5", song_file("b"))], gzipped=True),
            "d.tar": tar([("d.h5", b"")]),
        },
    )
    staged = unpack.unpack_archives(
        spark, [inbox / f"{name}.tar" for name in "abd"], staging
    )
    assert member_names(staged) == ["a.h5", "b2.h5", "d.h5"]
    runs = {
        row.archive_path[-5:]: row.unpack_run
        for row in current(spark, staging).read(unpack.AUDIT).collect()
    }
    assert runs == {"a.tar": 1, "b.tar": 2, "d.tar": 2}


def test_ingest_fails_on_missing_archive_or_no_songs(spark, tmp_path):
    inbox = write_tree(
        tmp_path / "inbox", {"unsafe.tar": tar([("../a.h5", song_file("A"))])}
    )
    with pytest.raises(SourceError, match="Nothing exists"):
        ingest.ingest_archives(
            spark,
            [inbox, tmp_path / "absent.tar"],
            tmp_path / "staging",
            tmp_path / "table",
        )
    with pytest.raises(SourceError, match="no song file"):
        ingest.ingest_archives(spark, inbox, tmp_path / "staging", tmp_path / "table")
    audit_row = current(spark, tmp_path / "staging").read(unpack.AUDIT).first()
    assert (audit_row.status, audit_row.detail) == (
        "unsafe",
        "../a.h5 lies outside the folder",
    )
