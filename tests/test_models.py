"""Test the models against NumPy reference fits, evaluated on held-out songs."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, run_sql
from trackframe.plans import models
from trackframe.queries import inputs, sql
from trackframe.schemas import AUDIO_FEATURES, SCORE, SONG_FIELDS, to_ddl


@pytest.fixture(scope="module")
def large_dir(data_root) -> str:
    return str(data_root / "sf0.1")


def join_with_songs(data_dir: str, predictions_df) -> pd.DataFrame:
    songs = run_sql(data_dir, sql.load_statement("dedup_songs")).to_pandas()
    return songs.merge(
        predictions_df.drop(SCORE).toPandas(),
        on="source_file",
        how="outer",
        validate="one_to_one",
    )


def design_matrix(songs: pd.DataFrame) -> np.ndarray:
    features = songs[list(models.FEATURES)].replace([np.inf, -np.inf], np.nan)
    centred = (features - features[songs.role == "train"].mean()).fillna(0)
    return np.column_stack([np.ones(len(songs)), centred])


def roc_area(labels: pd.Series, scores: np.ndarray) -> float:
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    positives = labels.sum()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def make_songs_df(spark, rows: list[dict]):
    return spark.createDataFrame(
        [{"source_file": f"{n}.h5", **row} for n, row in enumerate(rows)],
        to_ddl(SONG_FIELDS),
    )


def test_regression_matches_least_squares_baseline(spark, large_dir):
    fitted = models.score_regression(inputs.songs(spark, large_dir))
    songs = join_with_songs(large_dir, fitted.rows)
    train = songs.role == "train"
    test = songs.role == "test"
    features = design_matrix(songs)
    weights = np.linalg.lstsq(features[train], songs[SCORE][train])[0]

    def compute_rmse(predicted) -> float:
        return np.sqrt(np.mean((predicted - songs[SCORE])[test] ** 2))

    assert ((songs.role == "unscored") == songs[SCORE].isna()).all()
    assert 0.15 <= test.sum() / (train | test).sum() <= 0.25
    assert songs.predicted_score.between(0, 1).all()
    assert fitted.quality["rmse"] == pytest.approx(compute_rmse(songs.predicted_score))
    assert fitted.quality["rmse"] <= 1.001 * compute_rmse(features @ weights)


def test_classifier_matches_logistic_regression_baseline(spark, large_dir):
    fitted = models.popular_song_classifier(inputs.songs(spark, large_dir))
    songs = join_with_songs(large_dir, fitted.rows)
    train = songs.role == "train"
    test = songs.role == "test"
    popular = songs[SCORE] >= 0.5
    features = design_matrix(songs)
    x_train = features[train]
    weights = np.zeros(features.shape[1])
    for _ in range(20):
        probs = 1 / (1 + np.exp(-x_train @ weights))
        weights += np.linalg.solve(
            x_train.T * (probs * (1 - probs)) @ x_train,
            x_train.T @ (popular[train] - probs),
        )

    assert (songs.popular[train | test] == popular[train | test]).all()
    assert songs.probability.between(0, 1).all()
    assert (
        roc_area(popular[test], songs.probability[test])
        >= roc_area(popular[test], features[test] @ weights) - 0.002
    )
    assert fitted.quality["roc_area"] == pytest.approx(
        roc_area(popular[test], songs.probability[test]), abs=0.001
    )
    assert abs(songs.probability[test].mean() - popular[test].mean()) < 0.02


@pytest.mark.parametrize(
    "fit", [models.score_regression, models.popular_song_classifier]
)
def test_held_out_scores_do_not_leak_into_training(spark, awkward_dir, fit):
    songs = inputs.songs(spark, awkward_dir)
    baseline_df = fit(songs).rows
    flipped = F.when(F.col("role") == "test", 1 - F.col(SCORE)).otherwise(F.col(SCORE))

    refit_df = fit(
        songs.join(baseline_df.select("source_file", "role"), "source_file").withColumn(
            SCORE, flipped
        )
    ).rows

    before, after = (
        {row[0]: row[3] for row in df.collect()} for df in (baseline_df, refit_df)
    )
    assert after == pytest.approx(before, abs=1e-6)
    assert all(0 <= prediction <= 1 for prediction in before.values())


@pytest.mark.parametrize(
    ("rows", "score", "probability"),
    [
        ([{"tempo": 100.0}] * 3, None, None),
        ([{SCORE: 0.75, "tempo": float(n)} for n in range(9)], 0.75, 1.0),
        ([{SCORE: 0.25}] * 9, 0.25, 0.0),
    ],
)
def test_predicts_mean_for_missing_or_constant_labels(spark, rows, score, probability):
    songs = make_songs_df(spark, rows)
    assert {
        row.predicted_score for row in models.score_regression(songs).rows.collect()
    } == {score}
    assert {
        row.probability for row in models.popular_song_classifier(songs).rows.collect()
    } == {probability}


def best_k_means_cost(points: np.ndarray, num_runs: int = 10) -> float:
    rng, costs = np.random.default_rng(0), []
    for _ in range(num_runs):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < 8:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(points, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(60):
            sq_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
            assignments = sq_distances.argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(sq_distances.min(axis=1).sum())
    return min(costs)


def test_clustering_converges_near_best_reference_cost(spark, data_dir):
    clusters_df = models.audio_clusters(inputs.songs(spark, data_dir))
    songs = join_with_songs(data_dir, clusters_df)
    has_valid_features = (
        np.isfinite(songs[list(AUDIO_FEATURES)]).all(axis=1)
        & (songs.tempo > 0)
        & (songs.duration > 0)
    )
    assert (songs.cluster.notna() == has_valid_features).all()

    songs = songs[has_valid_features]
    stddev = songs[list(AUDIO_FEATURES)].std(ddof=0).to_numpy()
    points = songs[list(AUDIO_FEATURES)].to_numpy() / stddev
    centroids = songs[[f"centre_{name}" for name in AUDIO_FEATURES]].to_numpy() / stddev
    sq_distances = ((points - centroids) ** 2).sum(axis=1)
    assert set(songs.cluster) == set(range(8))
    assert (
        sq_distances
        <= ((points[:, None] - np.unique(centroids, axis=0)) ** 2)
        .sum(axis=2)
        .min(axis=1)
        + 1e-9
    ).all()
    for cluster in range(8):
        assert (
            np.linalg.norm((points - centroids)[songs.cluster == cluster].mean(axis=0))
            <= 0.0201
        )
    assert sq_distances.sum() <= 1.1 * best_k_means_cost(points)
    assert_same_rows(
        models.audio_clusters(inputs.songs(spark, data_dir).repartition(5)), clusters_df
    )


def test_recovers_eight_imbalanced_clusters(spark):
    labels_df = spark.range(1, 51_000).selectExpr(
        "id", "int(log2(id / 200 + 1)) AS sound"
    )
    features = [
        f"100 + 60 * bit_get(sound, {bit}) + randn({bit * 99}) AS {n}"
        for bit, n in enumerate(AUDIO_FEATURES)
    ]
    songs = labels_df.selectExpr("string(id) AS source_file", "sound", *features)

    pairs = (
        models.audio_clusters(songs)
        .join(songs, "source_file")
        .select("sound", "cluster")
        .distinct()
        .collect()
    )

    assert len(pairs) == len({pair.cluster for pair in pairs}) == 8


def test_outlier_gets_its_own_cluster(spark):
    features = [
        "100 + randn(1) AS tempo",
        "if(id = 7, 1e9, 200 + randn(2)) AS duration",
        "-9e0 AS loudness",
    ]
    clusters_df = models.audio_clusters(
        spark.range(100_000).selectExpr("string(id) AS source_file", *features)
    )
    assert [
        row.source_file for row in clusters_df.where("centre_duration > 1e3").collect()
    ] == ["7"]


@pytest.mark.parametrize("tempos", [[], [90.0], [90.0, 90.0], [90.0, 120.0, 120.0]])
def test_handles_fewer_distinct_points_than_clusters(spark, tempos):
    songs = make_songs_df(
        spark,
        [{"tempo": tempo, "duration": 60.0, "loudness": -5.0} for tempo in tempos],
    )
    clusters_df = models.audio_clusters(songs)
    assert_same_rows(
        clusters_df.drop("cluster"),
        [(f"{n}.h5", tempo, 60.0, -5.0) for n, tempo in enumerate(tempos)],
    )
