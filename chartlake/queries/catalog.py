"""Registry of queries by name, and the reference SQL that defines their expected results."""

import inspect
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from chartlake.queries import (
    audits,
    bundles,
    cohorts,
    conditions,
    loads,
    measurements,
    models,
    population,
    runs,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

MODULES = (
    bundles,
    loads,
    runs,
    audits,
    population,
    measurements,
    cohorts,
    conditions,
    streams,
    models,
)
QUERIES: dict[str, Query] = {
    name: function
    for module in MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}

_SQL_DIR = resources.files(__package__) / "sql"


def has_sql(name: str) -> bool:
    return (_SQL_DIR / f"{name}.sql").is_file()


def with_shared_views(select_sql: str) -> str:
    """Build a full DuckDB statement from a SELECT that may use the views in `_shared_views.sql`."""
    return f"{(_SQL_DIR / '_shared_views.sql').read_text()}\nSELECT * FROM (\n{select_sql}\n)"


def equivalent_sql(name: str) -> str:
    """Return a query's unoptimized DuckDB equivalent, which reads views named after the tables."""
    return with_shared_views((_SQL_DIR / f"{name}.sql").read_text())
