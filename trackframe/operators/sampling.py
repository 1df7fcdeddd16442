"""Sampling without replacement."""

from pyspark.sql import DataFrame

from trackframe.functions.numbers import unit_hash


def deterministic_sample(
    df: DataFrame, id_col: str, fraction: float, seed: int, limit: int
) -> DataFrame:
    """Sample each row with probability ``fraction`` and return at most ``limit`` rows.

    Rows are selected by a hash of ``id_col``, so the sample is independent of row order and partitioning.
    """
    id_hash = unit_hash(id_col, seed)
    return df.filter(id_hash < fraction).orderBy(id_hash, id_col).limit(limit)
