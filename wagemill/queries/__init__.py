"""Predefined queries, each a function of a Spark session and a folder of input tables.

They call the operators, jobs and streams with their standard arguments. The input folder is
read-only: a query that modifies data uses its own store in the shared scratch folder. Where a result
can be expressed in SQL, ``sql/<query>.sql`` holds the DuckDB equivalent, and tests compare the two.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wagemill.queries import analysis, audits, jobs, reports, responses, streams


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (reports, responses, audits, jobs, analysis, streams)
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and list(inspect.signature(function).parameters) == ["spark", "folder"]
    }
