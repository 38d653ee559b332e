"""Registry of built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkloom.plans import estimates, hosts, lines, links, models, ranks, structure

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (links, lines, ranks, structure, hosts, estimates, models)
    for name, query in vars(module).items()
    if inspect.isfunction(query) and query.__module__ == module.__name__
}


def describe_queries() -> str:
    """Return a listing of every query's name and docstring."""
    return "\n".join(
        f"{name}\n    {inspect.getdoc(query)}" for name, query in QUERIES.items()
    )


def run_query(spark: SparkSession, name: str, data_dir: str) -> DataFrame:
    """Run a built-in query over a directory of crawl tables."""
    return QUERIES[name](spark, data_dir)
