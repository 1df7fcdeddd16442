"""Predefined queries over a collection directory. Each takes ``(spark, data_dir)`` and returns a DataFrame.

Queries that run a write job use a new temporary directory and return the job's output. To keep the
output, call the job in :mod:`trackframe.jobs` or :mod:`trackframe.streaming` with your own target path.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from trackframe.queries import (
    audio,
    csv_tables,
    explore,
    files,
    loads,
    models,
    records,
    reports,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def get_queries_by_name() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in (
            loads,
            files,
            records,
            reports,
            audio,
            explore,
            csv_tables,
            models,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
