"""Test nearest-neighbour search against brute-force pairwise distances."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from trackframe import workspace
from trackframe.operators.neighbours import nearest_neighbours
from trackframe.plans import models
from trackframe.plans.songs import dedup_songs
from trackframe.queries import inputs, sql
from trackframe.schemas import AUDIO_FEATURES

FEATURES = list(AUDIO_FEATURES)


def assert_nearest_neighbours(actual, songs: pd.DataFrame) -> None:
    songs = songs[
        np.isfinite(songs[FEATURES]).all(axis=1)
        & (songs.tempo > 0)
        & (songs.duration > 0)
    ]
    features = songs.set_index("source_file")[FEATURES].sort_index()
    points = (features / features.std(ddof=0).replace(0, 1)).to_numpy()
    distances = np.sqrt(sum((values[:, None] - values) ** 2 for values in points.T))
    np.fill_diagonal(distances, np.inf)
    k = min(5, len(points) - 1)

    actual = actual.toPandas().sort_values(["source_file", "rank"])
    assert list(zip(actual.source_file, actual["rank"])) == [
        (path, i + 1) for path in features.index for i in range(k)
    ]
    assert not actual.duplicated(["source_file", "similar_file"]).any()
    pairs = features.index.get_indexer(actual.source_file), features.index.get_indexer(
        actual.similar_file
    )
    np.testing.assert_allclose(actual.distance, distances[pairs], atol=1e-12)
    np.testing.assert_allclose(
        actual.distance, np.sort(np.partition(distances, k)[:, :k]).ravel(), atol=1e-12
    )


def test_similar_songs_match_brute_force(spark, data_dir):
    songs = run_sql(data_dir, sql.load_statement("dedup_songs")).to_pandas()
    assert_nearest_neighbours(
        models.similar_songs(inputs.songs(spark, data_dir)), songs
    )


def test_handles_duplicate_vectors_ties_and_outliers(spark, many_partitions):
    rng = np.random.default_rng(0)
    duplicates = np.full((1000, 3), 99)
    tied = rng.integers(90, 99, (1000, 3))
    songs = pd.DataFrame(
        np.vstack([duplicates, tied, 100 + rng.standard_cauchy((1000, 3))]),
        columns=FEATURES,
    )
    songs["source_file"] = songs.index.astype(str)
    assert_nearest_neighbours(models.similar_songs(spark.createDataFrame(songs)), songs)


@pytest.mark.parametrize("tempos", [[90.0], [90.0, 90.0, 120.0]])
def test_handles_fewer_songs_than_neighbours_and_constant_features(spark, tempos):
    paths = [f"{i}.h5" for i in range(len(tempos))]
    songs = pd.DataFrame(
        {"source_file": paths, "tempo": tempos, "duration": 60.0, "loudness": -5.0}
    )
    assert_nearest_neighbours(models.similar_songs(spark.createDataFrame(songs)), songs)


def test_stages_only_features_points_and_neighbour_lists(spark, monkeypatch):
    songs = pd.DataFrame(
        np.random.default_rng(1).uniform(1, 200, (2000, 3)), columns=FEATURES
    )
    songs["source_file"] = songs.index.astype(str)
    staged_dfs, stage_all = [], workspace.stage_all
    monkeypatch.setattr(
        workspace,
        "stage_all",
        lambda *args: staged_dfs.append(stage_all(*args)) or staged_dfs[-1],
    )

    assert_nearest_neighbours(models.similar_songs(spark.createDataFrame(songs)), songs)

    assert sum(df.count() for df in staged_dfs) == 3 * len(songs)


def test_handles_missing_features_duplicate_ids_and_signed_zeros(spark):
    # Synthetic records: "b" and "d" have duplicate IDs, "e" to "g" have invalid features, and "a" and "h" have equal ones.
    records = [
        ("a", "one", 90.0, 60.0, -0.0),
        ("b", "one", 95.0, 60.0, -1.0),
        ("c", None, 120.0, 80.0, -3.0),
        ("d", None, 121.0, 80.0, -3.0),
        ("e", "two", None, 60.0, -1.0),
        ("f", "three", 90.0, 0.0, -1.0),
        ("g", "four", 90.0, 60.0, np.inf),
        ("h", "five", 90.0, 60.0, 0.0),
    ]
    songs = dedup_songs(
        spark.createDataFrame(records, ["source_file", "song_id", *FEATURES])
    )
    assert_nearest_neighbours(models.similar_songs(songs), songs.toPandas())
    assert models.similar_songs(songs.where(F.isnull("tempo"))).collect() == []


def test_breaks_distance_ties_across_cells_by_id(spark, many_partitions):
    points_df = spark.range(600).withColumn("x", F.col("id").cast("double"))
    expected = [
        (point_id, rank, neighbour_id, float(distance))
        for point_id in range(600)
        for rank, (distance, neighbour_id) in enumerate(
            sorted((abs(point_id - n), n) for n in range(600))[1:3], start=1
        )
    ]
    assert_same_rows(nearest_neighbours(points_df, "id", ["x"], 2), expected)
