"""Registry of the named queries."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from starsift.plans import (
    corpus,
    findings,
    intake,
    live,
    quality,
    scoring,
    text_features,
    training,
    trends,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    intake,
    corpus,
    trends,
    text_features,
    training,
    quality,
    findings,
    scoring,
    live,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function) and function.__module__ == module.__name__
    if not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return a query's DuckDB reference SQL, or None if it has no exact SQL equivalent."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
