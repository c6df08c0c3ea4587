"""Registry of the predefined queries by name, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from linkdrift.queries import (
    adhoc,
    dumps,
    estimates,
    graph,
    history,
    jobs,
    loads,
    reports,
    serving,
    streams,
)

type Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: member
    for module in (
        jobs,
        dumps,
        loads,
        reports,
        history,
        graph,
        estimates,
        serving,
        adhoc,
        streams,
    )
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_description(name: str) -> str:
    """Return the first line of a query's docstring."""
    return inspect.getdoc(QUERIES[name]).splitlines()[0]


def get_reference_sql(name: str) -> str | None:
    """Return a query's equivalent DuckDB SQL, or None if it has no SQL equivalent."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
