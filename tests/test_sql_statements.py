"""Test that every query with a reference SQL statement matches that statement's results exactly."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa

from tests.compare import assert_same_rows, run_sql
from trackframe.queries import get_queries_by_name, sql

QUERIES_WITH_SQL = {
    name: query
    for name, query in get_queries_by_name().items()
    if sql.has_statement(name)
}


def column_types(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def assert_queries_match_sql(spark, subtests, data_dir: str, names) -> None:
    """Check each query in its own subtest. Queries run concurrently because latency dominates on small inputs."""
    with ThreadPoolExecutor(4) as pool:
        futures = {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES_WITH_SQL[name]
            )
            for name in names
        }
        for name, future in futures.items():
            with subtests.test(name):
                actual, expected = future.result(), run_sql(
                    data_dir, sql.load_statement(name)
                )
                assert column_types(actual) == column_types(expected)
                assert_same_rows(actual, expected)


def test_queries_match_sql_on_sample_collection(spark, subtests, sample_dir):
    assert_queries_match_sql(spark, subtests, sample_dir, QUERIES_WITH_SQL)


def test_queries_match_sql_on_edge_cases_across_partitions(
    spark, subtests, awkward_dir, many_partitions
):
    assert_queries_match_sql(spark, subtests, awkward_dir, QUERIES_WITH_SQL)


def test_queries_match_sql_on_missing_values(spark, subtests, bare_dir):
    assert_queries_match_sql(spark, subtests, bare_dir, QUERIES_WITH_SQL)


def test_queries_match_sql_on_empty_tables(spark, subtests, empty_dir):
    # Skip file_discovery, which intentionally fails when there are no song files.
    assert_queries_match_sql(
        spark,
        subtests,
        empty_dir,
        [name for name in QUERIES_WITH_SQL if name != "file_discovery"],
    )
