"""Registry of the named queries exposed by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from trackrecord.queries import (
    assurance,
    attribution,
    dashboard,
    holdings,
    jobs,
    learning,
    market,
    performance,
    positions,
    risk,
    storage,
    streams,
    structure,
    submissions,
)

QUERY_MODULES = (
    jobs,
    dashboard,
    submissions,
    market,
    positions,
    storage,
    assurance,
    performance,
    risk,
    holdings,
    attribution,
    structure,
    streams,
    learning,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and not name.startswith("_")
}


def get_query_sql(name: str) -> str | None:
    """Return the SQL equivalent of a query with its default parameters, or None if it has none."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
