"""Global row numbering without moving all data to a single partition.

The rows are sorted into range partitions and checkpointed, which fixes the sampled range boundaries.
A row's global index is then its index within its partition plus the sizes of all earlier partitions.
"""

import json
import math
from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from trackframe.functions.columns import column, array_literal
from trackframe.functions.numbers import unit_hash
from trackframe.operators.joins import null_safe_join, get_shuffle_partitions
from trackframe.operators.ranking import Order
from trackframe.workspace import checkpoint

RANGE_ID = "_range"
INDEX_IN_RANGE = "_place_in_range"
_RANGE_KEY = "_range_key"

# Fraction of rows sampled to choose range boundaries. It affects load balancing, not results.
SAMPLE_FRACTION = 0.01
# Approximate minimum number of sampled rows per range, so a small table gets few ranges.
SAMPLE_PER_RANGE = 100

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = (1 << 33) - 1
# Spark's limit on the number of items tracked by a frequency sketch.
_MAX_RANGES = 1_000_000


def partition_by_range(df: DataFrame, key: Column, id_col: str) -> DataFrame:
    """Range-partition the rows in ascending order of ``key``, a struct of booleans, numbers and strings.

    Spark's built-in range shuffle computes its whole input twice, the first time only to sample it. Here the
    sample is a filter on the unique ``id_col``, which Spark pushes below any earlier shuffle on that column.
    """
    keyed_df = df.withColumn(_RANGE_KEY, key)
    boundaries = _compute_range_boundaries(
        keyed_df.filter(unit_hash(id_col, seed=0) < SAMPLE_FRACTION).select(_RANGE_KEY)
    )
    if not boundaries:
        return df.repartitionByRange(key)

    # Binary search for the last boundary less than or equal to the row's key.
    boundary_array = array_literal(
        boundaries, keyed_df.schema[_RANGE_KEY].dataType.simpleString()
    )
    assigned_df = keyed_df.withColumn(RANGE_ID, F.lit(0))
    for power in reversed(range(len(boundaries).bit_length())):
        probe = F.col(RANGE_ID) + 2**power
        assigned_df = assigned_df.withColumn(
            RANGE_ID,
            F.when(F.get(boundary_array, probe) <= F.col(_RANGE_KEY), probe).otherwise(
                F.col(RANGE_ID)
            ),
        )
    return (
        assigned_df.drop(_RANGE_KEY)
        .repartitionById(len(boundaries), RANGE_ID)
        .drop(RANGE_ID)
    )


def _compute_range_boundaries(sample_df: DataFrame) -> list[dict]:
    """Return the sorted lower bounds of equal-sized ranges of the sample. Collects only one key per shuffle partition."""
    grouped = sample_df.repartitionByRange(
        get_shuffle_partitions(sample_df), _RANGE_KEY
    ).groupBy(F.spark_partition_id())
    partitions = sorted(
        grouped.agg(
            F.min(_RANGE_KEY).alias("start"), F.count("*").alias("size")
        ).collect()
    )
    if not partitions:
        return []
    partitions_per_range = math.ceil(
        SAMPLE_PER_RANGE
        * len(partitions)
        / sum(partition.size for partition in partitions)
    )
    return [
        partition.start.asDict() for partition in partitions[::partitions_per_range]
    ]


def sort_into_ranges(
    df: DataFrame, order: Order, in_ranges: bool = False
) -> tuple[DataFrame, dict[int, int]]:
    """Return the sorted rows with ``RANGE_ID`` and a 0-based ``INDEX_IN_RANGE``, and the size of each range.

    The sizes are observed during the checkpoint. The sketch is exact because it has capacity for every range.
    Set ``in_ranges`` to skip the shuffle if :func:`partition_by_range` has already partitioned the rows in ``order``.
    """
    if get_shuffle_partitions(df) > _MAX_RANGES:
        raise ValueError(
            f"Rows can be numbered in at most {_MAX_RANGES} shuffle partitions"
        )
    local_index = F.monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK)
    sorted_df = df.sortWithinPartitions(*order) if in_ranges else df.orderBy(*order)
    indexed_df = sorted_df.withColumns(
        {RANGE_ID: F.spark_partition_id(), INDEX_IN_RANGE: local_index}
    )
    observation = Observation()
    sizes = F.expr(f"approx_top_k({RANGE_ID}, {_MAX_RANGES}, {_MAX_RANGES})")
    indexed_df = checkpoint(
        indexed_df.observe(observation, F.to_json(sizes).alias("sizes"))
    )
    return indexed_df, {
        entry["item"]: entry["count"] for entry in json.loads(observation.get["sizes"])
    }


def with_row_index(
    df: DataFrame,
    order: Order,
    index_col: str = "row_index",
    start: int = 0,
    in_ranges: bool = False,
) -> DataFrame:
    """Sort the rows by ``order`` and prepend a consecutive row index beginning at ``start``.

    The index is deterministic if ``order`` has no ties. Only one count per partition is collected.
    """
    indexed_df, sizes = sort_into_ranges(df, order, in_ranges)
    offsets = accumulate(
        (sizes.get(range_id, 0) for range_id in range(max(sizes, default=0))),
        initial=start,
    )
    offset = array_literal(offsets, "bigint")[F.col(RANGE_ID)]
    return indexed_df.select(
        (offset + F.col(INDEX_IN_RANGE)).alias(index_col), "*"
    ).drop(RANGE_ID, INDEX_IN_RANGE)


def zip_by_position(
    left: DataFrame,
    right: DataFrame,
    left_order: Order,
    right_order: Order,
    index_col: str = "row_index",
) -> DataFrame:
    """Join two DataFrames by row position, truncating to the shorter one."""
    return with_row_index(left, left_order, index_col).join(
        with_row_index(right, right_order, index_col), index_col
    )


def with_next(
    df: DataFrame, keys: Sequence[str], order: Order, aliases: Mapping[str, str]
) -> DataFrame:
    """Add values from the next row with the same key in ``order``, or nulls for a key's last row.

    ``aliases`` maps each source column to its output column. Unlike ``lead``, this doesn't move all of a
    key's rows to one task: adjacent rows are matched by a self-join on their unique row indices.
    """
    indexed_df = with_row_index(df, [*keys, *order], "_line")
    next_values = [column(name).alias(alias) for name, alias in aliases.items()]
    next_df = indexed_df.select(
        *keys, (F.col("_line") - 1).alias("_line"), *next_values
    )
    return null_safe_join(indexed_df, next_df, [*keys, "_line"], "left").drop("_line")
