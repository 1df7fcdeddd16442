"""Exact k-nearest-neighbour search over low-dimensional numeric features.

Points are deduplicated and spatially partitioned into cells with roughly equal point counts. Each point
is first queried against its own cell. That gives an upper bound on the distance to its true neighbours,
so only the other cells within that radius need to be searched. For most points there are none.
"""

import math
import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from trackframe.operators import nearest_points
from trackframe.operators.joins import (
    lookup_join,
    null_safe_join,
    get_shuffle_partitions,
)
from trackframe.operators.nearest_points import (
    box_distance,
    build_tree,
    iter_leaf_indices,
    find_k_nearest,
)
from trackframe.operators.ranking import top_k
from trackframe.workspace import stage, stage_with_count

# Pickle task functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(nearest_points)
cloudpickle.register_pickle_by_value(sys.modules[__name__])

POINTS_PER_CELL = 250_000
# Points sampled per cell to choose cell boundaries. Boundaries affect load balancing, not results.
SAMPLE_PER_CELL = 64


def nearest_neighbours(
    df: DataFrame, id_col: str, features: Sequence[str], k: int, stored: bool = False
) -> DataFrame:
    """Find each row's ``k`` nearest neighbours by Euclidean distance, or all other rows if there are fewer.

    ``id_col`` must be unique and the ``features`` finite. Tie-breaking between equidistant rows is
    unspecified. Output columns: ``id_col``, 1-based ``rank``, ``neighbour`` and ``distance``.
    The input is read several times, so it is staged unless it is already ``stored``.
    """
    df = df.select(id_col, *features)
    if not stored:
        df = stage(df)
    # Search for one extra neighbour because each row matches itself. No point needs to keep more ids than that.
    search_k = k + 1
    points_df, num_points = stage_with_count(
        _group_distinct_points(df, id_col, features, search_k)
    )
    in_cell_df = stage(
        _search_within_cells(
            _assign_cells(points_df, features, num_points), features, search_k
        )
    )

    joined_df = null_safe_join(
        in_cell_df,
        _find_cross_cell_neighbours(in_cell_df, features, search_k),
        features,
        "left",
    )
    closest = F.coalesce(
        _smallest_k(F.concat("closest", "abroad"), search_k), "closest"
    )
    neighbours_df = joined_df.select(*features, closest.alias("closest"))

    without_self = F.slice(
        F.filter("closest", lambda candidate: candidate["neighbour"] != F.col(id_col)),
        1,
        k,
    )
    exploded_df = lookup_join(df, neighbours_df, features, "inner").select(
        id_col, F.posexplode(without_self).alias("place", "near")
    )
    return exploded_df.select(
        id_col, (F.col("place") + 1).alias("rank"), "near.neighbour", "near.distance"
    )


def _group_distinct_points(
    df: DataFrame, id_col: str, features: Sequence[str], k: int
) -> DataFrame:
    """Return one row per distinct point, with its first ``k`` ids as ``members``."""
    ranked_df = top_k(df, [id_col], k, by=features)
    # This window reuses the ranking's shuffle. Grouping by floating-point columns would add another.
    members_df = ranked_df.withColumn(
        "members", F.collect_list(id_col).over(Window.partitionBy(*features))
    )
    return members_df.filter(F.col("rank") == 1).select(*features, "members")


def _smallest_k(candidates: Column, k: int) -> Column:
    return F.slice(F.sort_array(candidates), 1, k)


def _to_coordinate_matrix(
    table: pa.Table | pa.RecordBatch, features: Sequence[str]
) -> np.ndarray:
    return np.column_stack([table[name].to_numpy() for name in features])


def _assign_cells(
    points_df: DataFrame, features: Sequence[str], num_points: int
) -> DataFrame:
    sample_size = SAMPLE_PER_CELL * max(
        math.ceil(num_points / POINTS_PER_CELL), get_shuffle_partitions(points_df)
    )
    sample_df = points_df.filter(
        F.pmod(F.xxhash64(*features), F.lit(max(num_points, 1))) < sample_size
    ).limit(2 * sample_size)
    tree = build_tree(
        _to_coordinate_matrix(sample_df.select(*features).toArrow(), features),
        SAMPLE_PER_CELL,
    )

    def add_cell_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cell_ids = np.empty(len(batch), np.int32)
            for cell_id, indices in enumerate(
                iter_leaf_indices(tree, _to_coordinate_matrix(batch, features))
            ):
                cell_ids[indices] = cell_id
            yield batch.append_column("cell", pa.array(cell_ids))

    return points_df.mapInArrow(
        add_cell_ids, points_df.withColumn("cell", F.lit(None).cast("int")).schema
    )


def _search_within_cells(
    points_df: DataFrame,
    features: Sequence[str],
    k: int,
    queries_df: DataFrame | None = None,
) -> DataFrame:
    """Add each query's ``k`` nearest members in its ``cell`` as ``closest``, an array of (distance, neighbour) structs.

    ``reach`` is the search radius: no point beyond it can be nearer. ``queries_df`` defaults to the points themselves.
    """

    def search_cell(queries: pa.Table, points: pa.Table) -> pa.Table:
        point_indices, distances = find_k_nearest(
            _to_coordinate_matrix(queries, features),
            _to_coordinate_matrix(points, features),
            k,
        )
        query_indices, slots = np.nonzero(np.isfinite(distances))
        members = (
            points["members"].combine_chunks().take(point_indices[query_indices, slots])
        )
        parent_indices = members.value_parent_indices().to_numpy()
        query_indices = query_indices[parent_indices]
        slots = slots[parent_indices]
        neighbours = pa.StructArray.from_arrays(
            [distances[query_indices, slots], members.flatten()],
            ["distance", "neighbour"],
        )
        closest = pa.ListArray.from_arrays(
            np.searchsorted(query_indices, np.arange(len(queries) + 1)), neighbours
        )
        return pa.table([*queries.columns, closest, distances[:, -1]], schema.names)

    points_df = points_df.select("cell", *features, "members")
    id_type = points_df.schema["members"].dataType.elementType.simpleString()
    result_types = {
        "closest": f"array<struct<distance: double, neighbour: {id_type}>>",
        "reach": "double",
    }
    input_df = points_df if queries_df is None else queries_df
    schema = input_df.withColumns(
        {name: F.lit(None).cast(result_types[name]) for name in result_types}
    ).schema
    if queries_df is None:
        result_df = points_df.groupBy("cell").applyInArrow(
            lambda points: search_cell(points, points), schema
        )
    else:
        result_df = (
            queries_df.groupBy("cell")
            .cogroup(points_df.groupBy("cell"))
            .applyInArrow(search_cell, schema)
        )
    return result_df.withColumn("closest", _smallest_k(F.col("closest"), k))


def _find_cross_cell_neighbours(
    in_cell_df: DataFrame, features: Sequence[str], k: int
) -> DataFrame:
    """Return the points whose search radius contains members of other cells, with the nearest ``k`` as ``abroad``."""
    queries_df = _replicate_to_candidate_cells(in_cell_df, features).withColumnRenamed(
        "reach", "home_reach"
    )
    candidates_df = _search_within_cells(in_cell_df, features, k, queries_df).select(
        *features, "home_reach", F.inline("closest")
    )
    within_radius_df = candidates_df.filter(F.col("distance") <= F.col("home_reach"))
    closest_by_point = top_k(
        within_radius_df, ["distance", "neighbour"], k, by=features
    ).groupBy(*features)
    return closest_by_point.agg(
        F.collect_list(F.struct("distance", "neighbour")).alias("abroad")
    )


def _replicate_to_candidate_cells(
    in_cell_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Replicate each point to every other ``cell`` whose bounding box is within its search radius."""
    corners = [F.array(*map(agg_fn, features)) for agg_fn in (F.min, F.max)]
    boxes = in_cell_df.groupBy("cell").agg(*corners).collect()
    cell_ids, lows, highs = (np.array([box[i] for box in boxes]) for i in range(3))

    def replicate_points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = _to_coordinate_matrix(batch, features)
            radii = batch["reach"].to_numpy()
            source_cells = batch["cell"].to_numpy()
            for i in np.flatnonzero(
                box_distance(points.min(axis=0), points.max(axis=0), lows, highs)
                < radii.max()
            ):
                within_radius = box_distance(points, points, lows[i], highs[i]) < radii
                queries = batch.filter(within_radius & (source_cells != cell_ids[i]))
                yield queries.set_column(
                    0, "cell", pa.array(np.full(len(queries), cell_ids[i], np.int32))
                )

    queries_df = in_cell_df.select("cell", *features, "reach")
    return queries_df.mapInArrow(replicate_points, queries_df.schema)
