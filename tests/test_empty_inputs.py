"""Tests for queries without a SQL statement when every input table is empty."""

from concurrent.futures import ThreadPoolExecutor

from trackframe.errors import SourceError
from trackframe.queries import get_queries_by_name, sql

LOAD_QUERIES = {
    "song_table_ingest",
    "hdf5_song_ingest",
    "archive_song_ingest",
    "dashboard_build",
    "archive_dashboard_build",
}
FIXED_ROW_COUNTS = {
    "dashboard_refresh": 14,
    "audio_overview": 1,
    "approx_distinct_by_year": 1,
    "explore_view_build": 1,
}


def test_loads_raise_and_other_queries_return_fixed_row_counts(
    spark, subtests, empty_dir
):
    queries = {
        name: query
        for name, query in get_queries_by_name().items()
        if not sql.has_statement(name)
    }
    with ThreadPoolExecutor(4) as pool:
        futures = {
            n: pool.submit(lambda query: query(spark, empty_dir).collect(), queries[n])
            for n in queries
        }
    for name, future in futures.items():
        with subtests.test(name):
            if name in LOAD_QUERIES:
                assert isinstance(future.exception(), SourceError)
            else:
                assert len(future.result()) == FIXED_ROW_COUNTS.get(name, 0)
