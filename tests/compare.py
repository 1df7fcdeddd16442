"""Helpers for comparing tables regardless of row order."""

import math
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _normalize_value(value):
    if isinstance(value, float) and math.isnan(value):
        return "NaN"
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def collect_rows(table) -> list[tuple]:
    """Collect a DataFrame, Arrow table or list as row tuples, normalized so that NaNs compare equal."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    if isinstance(table, pa.Table):
        table = zip(*(column.to_pylist() for column in table.columns))
    return [_normalize_value(row) for row in table]


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_key, [
        repr(value + 0.0) if isinstance(value, float) else "" for value in row
    ]


def assert_same_rows(actual, expected) -> None:
    actual, expected = (
        sorted(collect_rows(table), key=_sort_key) for table in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            assert actual_row == tuple(
                pytest.approx(v, rel=1e-11) if isinstance(v, float) else v
                for v in expected_row
            )
    assert len(actual) == len(expected)


def run_sql(data_dir: str, statement: str) -> pa.Table:
    """Run DuckDB SQL over a collection's tables."""
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(path)).create_view(path.stem)
        return conn.sql(statement).to_arrow_table()


def max_partition_fraction(df: DataFrame) -> float:
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_physical_plan(df: DataFrame, capsys) -> str:
    """Return the physical plan as text. After an action, this is the final executed plan."""
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


def count_scanned_rows(df: DataFrame) -> int:
    """Count the rows output by a query's Parquet scans, after Parquet-level data skipping."""
    spark = df.sparkSession
    aqe_key = "spark.sql.adaptive.enabled"
    spark.conf.set(aqe_key, False)
    try:
        replanned_df = df.select("*")
        replanned_df.collect()
    finally:
        spark.conf.set(aqe_key, True)
    leaves = replanned_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)
