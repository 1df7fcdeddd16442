"""Test versioned table publishing and the shared folder for intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.compare import (
    assert_same_rows,
    get_physical_plan,
    collect_rows,
    count_scanned_rows,
)
from trackframe import workspace
from trackframe.errors import ConcurrentWriteError, SourceError
from trackframe.sources import versions
from trackframe.sources.versions import current, publish


def test_publish_replaces_appends_and_preserves_tables(spark, tmp_path):
    with publish(spark, tmp_path) as first_draft:
        for table in ("replaced", "extended", "untouched"):
            first_draft.replace(table, spark.range(1))
    with publish(spark, tmp_path) as second_draft:
        second_draft.replace("replaced", spark.range(5, 6))
        second_draft.append("extended", spark.range(5, 6))

    latest = current(spark, tmp_path)
    rows_by_table = {
        table: sorted(collect_rows(latest.read(table))) for table in latest.tables
    }
    assert rows_by_table == {
        "replaced": [(5,)],
        "extended": [(0,), (5,)],
        "untouched": [(0,)],
    }
    assert collect_rows(first_draft.read("replaced")) == [(0,)]


def test_publish_commits_nothing_on_exception(spark, tmp_path):
    with pytest.raises(ZeroDivisionError), publish(spark, tmp_path) as draft:
        draft.replace("table", spark.range(1))
        raise ZeroDivisionError
    with pytest.raises(SourceError, match="No table 'table'"):
        current(spark, tmp_path).read("table")


def test_concurrent_publish_rejects_later_commit(spark, tmp_path):
    with pytest.raises(ConcurrentWriteError), publish(spark, tmp_path) as slow_writer:
        slow_writer.replace("table", spark.range(1))
        with publish(spark, tmp_path) as fast_writer:
            fast_writer.replace("table", spark.range(2))
    assert current(spark, tmp_path).read("table").count() == 2


def test_compaction_limits_folder_count_and_preserves_rows(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 3)

    folder_counts = []
    for number in range(1, 9):
        with publish(spark, tmp_path) as draft:
            draft.append("numbers", spark.range(number, number + 1, numPartitions=1))
            draft.compact("numbers")
        folder_counts.append(len(draft.folders("numbers")))

    assert folder_counts == [1, 2, 3, 1, 2, 3, 1, 2]
    assert_same_rows(current(spark, tmp_path).read("numbers"), spark.range(1, 9))


def test_upsert_rewrites_base_only_when_deltas_reach_half_its_size(
    spark, tmp_path, monkeypatch, capsys
):
    monkeypatch.setattr(versions, "MAX_FOLDERS", 3)
    expected = {}

    def upsert(keys, value: int):
        expected.update(dict.fromkeys(keys, value))
        with publish(spark, tmp_path) as draft:
            draft.upsert(
                "table",
                spark.createDataFrame(
                    [(key, value) for key in keys], "key long, value int"
                ),
                "key",
            )
        assert_same_rows(draft.read("table"), list(expected.items()))
        return draft.folders("table")

    (base_folder,) = upsert(range(20_000), 0)
    for value, key in enumerate([5, None, 5, -1, None], 1):
        folders = upsert([key], value)
        assert folders[0] == base_folder and len(folders) <= 3
    assert "SortMergeJoin" not in get_physical_plan(
        current(spark, tmp_path).read("table"), capsys
    )
    upsert(range(15_000), 6)
    assert base_folder not in upsert([7], 7)


def test_lookup_skips_files_without_matching_keys(spark, tmp_path, many_partitions):
    with publish(spark, tmp_path) as draft:
        draft.upsert(
            "table", spark.range(80_000).selectExpr("string(id) AS key", "id"), "key"
        )

    matched_df = draft.look_up(
        "table", spark.createDataFrame([("7",)], "key string"), "key"
    )

    assert collect_rows(matched_df) == [("7", 7)]
    assert 0 < count_scanned_rows(matched_df) < 80_000 / 4


def test_staging_and_checkpoints_use_configured_shared_folder(spark, shared_folder):
    staged_df = workspace.stage(spark.range(3))
    checkpointed_df = workspace.checkpoint(spark.range(3))

    assert (
        collect_rows(checkpointed_df)
        == sorted(collect_rows(staged_df))
        == [(0,), (1,), (2,)]
    )
    for uri in (*staged_df.inputFiles(), spark.sparkContext.getCheckpointDir()):
        assert shared_folder in Path(urlparse(uri).path).parents


def test_shared_folder_config_is_required_outside_local_mode():
    def make_fake_session(master):
        return SimpleNamespace(
            sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
            conf={},
        )

    assert workspace.get_shared_folder(make_fake_session("local[2]")).startswith(
        "file:"
    )
    for cluster_master in ("yarn", "local-cluster[3,2,1024]"):
        with pytest.raises(RuntimeError, match=workspace.SHARED_FOLDER_CONFIG_KEY):
            workspace.get_shared_folder(make_fake_session(cluster_master))
