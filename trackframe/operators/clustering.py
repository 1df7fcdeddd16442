"""Deterministic k-means over all rows, independent of row order and partitioning.

Spark ML fits several seeded models, each initialised with k-means|| (Bahmani et al., "Scalable k-means++",
2012). The model with the lowest cost on the full table is selected.
"""

import math
from collections.abc import Sequence

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.session import run_concurrently
from trackframe.workspace import stage

NUM_RESTARTS = 8
# Outliers dominate the first initialisation steps, so Spark's default of two leaves too few centres for the other rows.
INIT_STEPS = 5
MAX_ITERATIONS = 100
ROWS_PER_PARTITION = 500_000
# Aggregates are rounded to this many significant digits, so that floating-point summation order doesn't affect them.
SIGNIFICANT_DIGITS = 10


def k_means(
    df: DataFrame,
    id_col: str,
    features: Sequence[str],
    k: int,
    seed: int = 7,
    tolerance: float = 0.02,
) -> DataFrame:
    """Assign each row to one of ``k`` clusters based on its standardised ``features``, which must be finite.

    Each row is assigned to its nearest centre, and each centre converges to within ``tolerance`` standard deviations
    of its cluster's mean. Output columns: ``id_col``, ``cluster`` and ``centre_<feature>`` in original units.
    """
    df = stage(df.select(id_col, *features))
    num_rows, means, stddevs = _compute_feature_stats(df, features)
    scaled_cols = [
        ((F.col(name) - mean) / stddev if stddev else F.lit(0.0)).alias(name)
        for name, mean, stddev in zip(features, means.tolist(), stddevs.tolist())
    ]
    points = df.select(id_col, *scaled_cols)

    centres = np.zeros((1, len(features)))
    if stddevs.any():
        centres = _refine_centres(
            points,
            features,
            _fit_best_centres(points, id_col, features, num_rows, k, seed, tolerance),
            tolerance,
        )

    unscaled_centres = (centres * stddevs + means).T.tolist()
    return points.select(
        id_col, _nearest_centre_index(features, centres).alias("cluster")
    ).withColumns(
        {
            f"centre_{name}": F.lit(values)[F.col("cluster")]
            for name, values in zip(features, unscaled_centres)
        }
    )


def _compute_feature_stats(
    df: DataFrame, features: Sequence[str]
) -> tuple[int, np.ndarray, np.ndarray]:
    """Return the row count and each feature's mean and standard deviation (0 for a constant feature)."""
    means = [F.coalesce(F.avg(name), F.lit(0.0)) for name in features]
    stddevs = [
        F.when(F.min(name) < F.max(name), F.stddev_pop(name)).otherwise(0.0)
        for name in features
    ]
    num_rows, means, stddevs = df.agg(
        F.count("*"), F.array(*means), F.array(*stddevs)
    ).first()
    return num_rows, _round_significant(means), _round_significant(stddevs)


def _round_significant(aggregates: Sequence[float]) -> np.ndarray:
    return np.array([float(f"{value:.{SIGNIFICANT_DIGITS}g}") for value in aggregates])


def _fit_best_centres(
    points: DataFrame,
    id_col: str,
    features: Sequence[str],
    num_rows: int,
    k: int,
    seed: int,
    tolerance: float,
) -> np.ndarray:
    """Fit ``NUM_RESTARTS`` models and return the centres of the one with the lowest cost.

    Spark seeds each partition separately, so the input is first repartitioned and sorted deterministically.
    """
    partitioned_df = points.repartition(
        math.ceil(num_rows / ROWS_PER_PARTITION), id_col
    ).sortWithinPartitions(id_col)
    vectors = partitioned_df.select(
        array_to_vector(F.array(*features)).alias("features")
    ).persist()

    def fit(restart: int) -> tuple[float, int, list[np.ndarray]]:
        estimator = KMeans(
            k=k,
            seed=seed + restart,
            initSteps=INIT_STEPS,
            tol=tolerance,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(vectors)
        return (
            *_round_significant([model.summary.trainingCost]),
            restart,
            model.clusterCenters(),
        )

    try:
        *_, centres = min(
            run_concurrently(points.sparkSession, fit, range(NUM_RESTARTS))
        )
    finally:
        vectors.unpersist()
    return np.unique(centres, axis=0)


def _refine_centres(
    points: DataFrame, features: Sequence[str], centres: np.ndarray, tolerance: float
) -> np.ndarray:
    """Run Lloyd's algorithm until no centre would move by more than ``tolerance``."""
    for _ in range(MAX_ITERATIONS):
        new_centres = centres.copy()
        clusters = points.groupBy(
            _nearest_centre_index(features, centres).alias("cluster")
        )
        for cluster, *mean in clusters.avg(*features).collect():
            new_centres[cluster] = _round_significant(mean)
        if not np.linalg.norm(new_centres - centres, axis=1).max() > tolerance:
            return centres
        centres = new_centres
    raise ArithmeticError(
        f"The centres still move by more than {tolerance} after {MAX_ITERATIONS} iterations"
    )


def _nearest_centre_index(features: Sequence[str], centres: np.ndarray) -> Column:
    """Return the index of the nearest centre. The point's squared norm is constant across centres, so it is omitted."""
    feature_cols = [F.col(name) for name in features]
    scores = F.array(
        *[
            sum(
                (
                    value * (-2 * coord)
                    for value, coord in zip(feature_cols, centre.tolist())
                ),
                float(centre @ centre),
            )
            for centre in centres
        ]
    )
    return (F.array_position(scores, F.array_min(scores)) - 1).cast("int")
