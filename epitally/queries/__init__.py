"""Predefined queries over a directory of input tables.

Each query is a function of ``(spark, data_dir)`` that returns a DataFrame. Queries that write
tables use a new scratch directory and read their results back from it. If a query has a plain SQL
equivalent, it is defined after the function as ``<NAME>_SQL``, in the DuckDB dialect.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from epitally.queries import (
    analysis_steps,
    audits,
    counties,
    indices,
    loading,
    states,
    streams,
    transport_steps,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    indices,
    loading,
    streams,
    states,
    counties,
    audits,
    analysis_steps,
    transport_steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name."""
    return {
        name: function
        for module in MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_query_sql(query: Query) -> str | None:
    """Return the reference SQL for a query, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
