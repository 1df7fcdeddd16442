"""In-memory nearest-neighbour search that runs within a single task."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

LEAF_SIZE = 128


class Split(NamedTuple):
    """A node of a k-d tree. Points below the ``cut`` belong to ``lower``; a leaf is ``None``."""

    dimension: int
    cut: float
    lower: "Split | None"
    upper: "Split | None"


def build_tree(points: np.ndarray, leaf_size: int) -> Split | None:
    """Build a k-d tree, splitting the widest dimension until at most ``leaf_size`` points, or only duplicates, remain."""
    if len(points) <= leaf_size or not (widths := np.ptp(points, axis=0)).any():
        return None
    dimension = int(widths.argmax())
    values = points[:, dimension]
    cut = max(
        np.quantile(values, 0.5, method="higher"), values[values > values.min()].min()
    )
    return Split(
        dimension,
        cut,
        *(
            build_tree(points[mask], leaf_size)
            for mask in (values < cut, values >= cut)
        ),
    )


def iter_leaf_indices(
    tree: Split | None, points: np.ndarray, rows: np.ndarray | None = None
) -> Iterator[np.ndarray]:
    """Yield the row indices of the points in each leaf."""
    rows = np.arange(len(points)) if rows is None else rows
    if tree is None:
        yield rows
    else:
        is_lower = points[rows, tree.dimension] < tree.cut
        yield from iter_leaf_indices(tree.lower, points, rows[is_lower])
        yield from iter_leaf_indices(tree.upper, points, rows[~is_lower])


def box_distance(
    low: np.ndarray, high: np.ndarray, other_low: np.ndarray, other_high: np.ndarray
) -> np.ndarray:
    """Return the minimum distance between bounding boxes, each given by two corners. Pass a point as both corners."""
    return np.linalg.norm(
        np.maximum(other_low - high, low - other_high).clip(min=0), axis=-1
    )


def find_k_nearest(
    queries: np.ndarray, points: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and distances of each query's ``k`` nearest points. Missing ones have infinite distance."""
    tree = build_tree(points, LEAF_SIZE)
    leaves = list(iter_leaf_indices(tree, points))
    lows, highs = (
        np.array([agg_fn(points[leaf], axis=0) for leaf in leaves])
        for agg_fn in (np.min, np.max)
    )
    indices = np.zeros((len(queries), k), np.int64)
    distances = np.full((len(queries), k), np.inf)

    for query_indices in filter(len, iter_leaf_indices(tree, queries)):
        query_points = queries[query_indices]
        leaf_distances = box_distance(
            query_points.min(axis=0), query_points.max(axis=0), lows, highs
        )
        for leaf in leaf_distances.argsort():
            radii = distances[query_indices, -1]
            if leaf_distances[leaf] >= radii.max():
                break
            active = query_indices[
                box_distance(query_points, query_points, lows[leaf], highs[leaf])
                < radii
            ]
            candidates = np.hstack(
                [indices[active], np.tile(leaves[leaf], (len(active), 1))]
            )
            candidate_distances = np.hstack(
                [
                    distances[active],
                    np.linalg.norm(
                        queries[active, None] - points[leaves[leaf]], axis=2
                    ),
                ]
            )
            nearest = candidate_distances.argpartition(k - 1)[:, :k]
            indices[active], distances[active] = np.take_along_axis(
                candidates, nearest, 1
            ), np.take_along_axis(candidate_distances, nearest, 1)
    return indices, distances
