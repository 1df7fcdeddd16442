"""Equi-joins that handle skewed join keys by salting.

For each hot key, every side is split into salt buckets and each combination of buckets is joined in
its own task. Salting only affects partitioning: the result is the same as that of an unsalted join.
A row's salt is a hash of its values, so rows need some column that distinguishes duplicates.
"""

from collections.abc import Sequence
from functools import reduce
from operator import mul

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from trackframe.functions.columns import all_of, column
from trackframe.operators.projections import union_by_name
from trackframe.workspace import stage, stage_with_count

MAX_BROADCAST_ROWS = 20_000
ROWS_PER_SALT_BUCKET = 50_000
# Fraction of rows sampled to detect hot keys.
ESTIMATE_FRACTION = 0.05
# A key has high fan-out if its output row count exceeds that of its largest side by this factor.
FANOUT_THRESHOLD = 100


def count_rows_by_key(
    dfs: Sequence[DataFrame], keys: Sequence[str], count_cols: Sequence[str]
) -> DataFrame:
    """Return one row per key found in any input, with its row count in each input as ``count_cols``."""
    tagged_dfs = [
        df.select(*keys, F.lit(side).alias("_side")) for side, df in enumerate(dfs)
    ]
    count_exprs = [
        F.count_if(F.col("_side") == side).alias(name)
        for side, name in enumerate(count_cols)
    ]
    return union_by_name(*tagged_dfs).groupBy(*keys).agg(*count_exprs)


def null_safe_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an inner, left, semi or anti join that treats null keys as equal."""
    right_aliases = {key: f"_right_{key}" for key in keys}

    def build_key_condition(key: str) -> Column:
        left_key = column(key)
        right_key = column(right_aliases[key])
        return (
            left_key.eqNullSafe(right_key)
            if left.schema[key].nullable
            else left_key == right_key
        )

    return left.join(
        right.withColumnsRenamed(right_aliases),
        all_of(map(build_key_condition, keys)),
        how,
    ).drop(*right_aliases.values())


def anti_join(
    rows: DataFrame, excluded_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Remove the rows whose key occurs in ``excluded_df``. Rows with a null key are always kept."""
    unmatched_df = rows.join(
        excluded_df.select(*map(column, keys)).distinct(), list(keys), "left_anti"
    )
    return unmatched_df.select(*map(column, rows.columns))


def get_shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _salt_columns(num_sides: int) -> list[str]:
    return [f"_slice_{side}" for side in range(num_sides)]


def _estimate_counts(
    dfs: Sequence[DataFrame], keys: Sequence[str], fraction: float
) -> DataFrame:
    count_cols = _salt_columns(len(dfs))
    counts_df = count_rows_by_key(
        [df.select(*keys).sample(fraction, seed=0) for df in dfs], keys, count_cols
    )
    return counts_df.withColumns({name: F.col(name) / fraction for name in count_cols})


def _plan_salt_buckets(
    counts_df: DataFrame, keys: Sequence[str], rows_per_slice: int
) -> tuple[DataFrame | None, bool]:
    """Return each hot key's bucket count per side (``None`` if no key is hot) and whether any has high fan-out."""
    salt_cols = counts_df.columns[len(keys) :]
    sizes = [F.greatest(name, F.lit(1.0)) for name in salt_cols]
    output_size = reduce(mul, sizes)
    num_tasks = F.least(
        output_size / rows_per_slice, F.lit(8.0 * get_shuffle_partitions(counts_df))
    )
    # Raising every size to this power gives bucket counts whose product is the number of tasks.
    exponent = F.log(num_tasks) / F.log(output_size)
    salt_plan, num_hot_keys = stage_with_count(
        counts_df.filter(output_size > rows_per_slice).select(
            *keys,
            *[
                F.ceil(F.pow(size, exponent)).cast("int").alias(name)
                for size, name in zip(sizes, salt_cols)
            ],
            all_of(output_size > size * FANOUT_THRESHOLD for size in sizes).alias(
                "_multiplies"
            ),
        )
    )
    if not num_hot_keys:
        return None, False
    return (
        broadcast_if_small(salt_plan.drop("_multiplies"), num_hot_keys),
        not salt_plan.filter("_multiplies").isEmpty(),
    )


def broadcast_if_small(table: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a small table. A larger one is shuffled, and Spark splits its skewed partitions."""
    return F.broadcast(table) if row_count <= MAX_BROADCAST_ROWS else table


def _salt_and_replicate(
    rows: DataFrame, salt_plan: DataFrame, keys: Sequence[str], own_salt_col: str | None
) -> DataFrame:
    """Assign each row to one salt bucket of its own side and replicate it across the other sides' buckets."""
    salted_df = null_safe_join(rows, salt_plan, keys, "left")
    for salt_col in salt_plan.columns[len(keys) :]:
        num_buckets = F.coalesce(F.col(salt_col), F.lit(1))
        if salt_col == own_salt_col:
            salt = F.when(
                num_buckets > 1, F.pmod(row_hash(rows), num_buckets)
            ).otherwise(0)
        else:
            salt = F.explode(F.sequence(F.lit(0), num_buckets - 1))
        salted_df = salted_df.withColumn(salt_col, salt)
    return salted_df


def row_hash(rows: DataFrame) -> Column:
    """Hash all columns that contain no maps. Unlike a random salt, the hash is stable across task retries."""
    return F.hash(*[column(name) for name, dtype in rows.dtypes if "map<" not in dtype])


def skew_join(
    dfs: Sequence[DataFrame],
    keys: Sequence[str],
    estimate_fraction: float = ESTIMATE_FRACTION,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Inner join two or more DataFrames on ``keys``, which may have duplicates on every side.

    Adaptive query execution splits partitions by input size, so it cannot detect that a thousand rows
    on each of three sides produce a billion. This join salts keys based on their output size.
    """
    dfs = [df.filter(all_of(column(key).isNotNull() for key in keys)) for df in dfs]
    salt_plan, has_high_fanout = _plan_salt_buckets(
        _estimate_counts(dfs, keys, estimate_fraction), keys, rows_per_slice
    )
    salt_cols = [] if salt_plan is None else _salt_columns(len(dfs))
    if salt_plan is not None:
        dfs = [
            _salt_and_replicate(df, salt_plan, keys, salt_col)
            for df, salt_col in zip(dfs, salt_cols)
        ]
    if has_high_fanout:
        # An explicit partition count prevents Spark from coalescing the small inputs into a few tasks.
        dfs = [
            df.repartition(get_shuffle_partitions(df), *keys, *salt_cols) for df in dfs
        ]
    return reduce(lambda left, right: left.join(right, [*keys, *salt_cols]), dfs).drop(
        *salt_cols
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    row_count: str | None = None,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` that has at most one row per key, including the null key.

    If ``table`` has a column with the row count of each key, pass its name as ``row_count`` to save a scan.
    """
    (salt_col,) = _salt_columns(1)
    if row_count:
        counts_df = table.select(*keys, F.col(row_count).alias(salt_col))
    else:
        counts_df = _estimate_counts([rows], keys, ESTIMATE_FRACTION)
    salt_plan, _ = _plan_salt_buckets(counts_df, keys, rows_per_slice)
    if salt_plan is None:
        return null_safe_join(rows, table, keys, how)
    salted_df = _salt_and_replicate(rows, salt_plan, keys, salt_col)
    replicated_df = _salt_and_replicate(table, salt_plan, keys, None)
    return null_safe_join(salted_df, replicated_df, [*keys, salt_col], how).drop(
        salt_col
    )


def lookup_join_small(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    max_broadcast: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a lookup table by broadcasting it, falling back to :func:`lookup_join` if it is too large."""
    arrow_table = table.limit(max_broadcast + 1).toArrow()
    if arrow_table.num_rows > max_broadcast:
        return lookup_join(rows, table, keys, "inner")
    return null_safe_join(
        rows, F.broadcast(rows.sparkSession.createDataFrame(arrow_table)), keys
    )


def find_duplicate_candidates(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return every row with a duplicate key, plus rare false positives from 64-bit hash collisions.

    Counting hashes is far cheaper than grouping whole rows, so use this as a prefilter when only duplicates matter.
    """
    hashed_df = rows.withColumn("_key_hash", F.xxhash64(*keys))
    duplicate_hashes_df = stage(
        hashed_df.groupBy("_key_hash")
        .agg(F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    return lookup_join(
        hashed_df, duplicate_hashes_df, ["_key_hash"], "inner", row_count="_rows"
    ).drop("_key_hash", "_rows")
