"""Top-k selection, globally or per group.

A filter on ``row_number`` makes Spark apply the limit in every task before the shuffle, so even a
heavily skewed group shuffles only its top rows from each task. Spark does so for limits
up to ``spark.sql.optimizer.windowGroupLimitThreshold``, which is 1,000 by default. For larger limits,
each group is first reduced by taking the top rows of each salt bucket.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from trackframe.functions.columns import ColumnOrName, column
from trackframe.functions.text import sample_titles
from trackframe.operators.joins import row_hash, get_shuffle_partitions
from trackframe.schemas import quote

Order = Sequence[ColumnOrName]

# Approximate number of a group's salt buckets whose top rows are merged in one task.
SLICE_FAN_IN = 64

_ROW_NUMBER = "_place"


def top_k(
    rows: DataFrame, order: Order, k: int, by: Sequence[str] = (), rank: str = "rank"
) -> DataFrame:
    """Return the first ``k`` rows in ``order``, globally or per ``by`` group.

    The result has the ``by`` columns, then the 1-based ``rank``, then the other columns.
    """
    candidates_df, partition_cols = rows, by
    if not by:
        # Only k rows reach the window. A constant partition key avoids Spark's unpartitioned window warning.
        candidates_df = rows.orderBy(*order).limit(k)
        partition_cols = [F.spark_partition_id() * 0]
    elif k > int(
        rows.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        candidates_df = _salted_top_k(rows, by, order, k)
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*order)
    )
    other_cols = [quote(name) for name in rows.columns if name not in by]
    return candidates_df.select(*by, row_number.alias(rank), *other_cols).filter(
        column(rank) <= k
    )


def first_per_key(rows: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Deduplicate by key, keeping the first row in ``order``. Null keys are treated as equal."""
    return _top_k_per_key(rows, keys, order, 1)


def _top_k_per_key(
    rows: DataFrame, keys: Sequence[ColumnOrName], order: Order, k: int
) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return (
        rows.withColumn(_ROW_NUMBER, row_number)
        .filter(F.col(_ROW_NUMBER) <= k)
        .drop(_ROW_NUMBER)
    )


def _salted_top_k(
    rows: DataFrame, by: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Keep the top ``k`` rows per salt bucket, with fewer buckets each round. Returns a superset of each group's top ``k``."""
    num_buckets = get_shuffle_partitions(rows)
    while num_buckets > 1:
        rows = _top_k_per_key(
            rows, [*by, F.pmod(row_hash(rows), F.lit(num_buckets))], order, k
        )
        num_buckets //= SLICE_FAN_IN
    return rows


def collect_smallest_values(
    rows: DataFrame, keys: Sequence[str], name: str, count: int
) -> DataFrame:
    """Collect the ``count`` smallest distinct non-empty values of a string column into an array per key.

    The limit is applied before aggregation, so a whole group is never held in memory.
    """
    distinct_df = rows.filter(column(name) != "").select(*keys, name).distinct()
    smallest_df = top_k(distinct_df, [name], count, by=keys, rank=_ROW_NUMBER)
    return smallest_df.groupBy(*keys).agg(
        F.sort_array(F.collect_list(name)).alias(name)
    )


def collect_sample(
    rows: DataFrame, keys: Sequence[str], name: str, count: int = 5
) -> DataFrame:
    """Format the result of :func:`collect_smallest_values` as a single string per key."""
    return collect_smallest_values(rows, keys, name, count).withColumn(
        name, sample_titles(name, count)
    )
