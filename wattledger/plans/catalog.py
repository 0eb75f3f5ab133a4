"""Registry of the predefined queries and their reference SQL, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattledger.plans import (
    databases,
    ingest,
    job_log,
    live,
    models,
    power,
    quality,
    reconciliation,
    replication,
    reports,
    summaries,
    upkeep,
    usage,
)

QUERY_MODULES = (
    ingest,
    summaries,
    reports,
    live,
    upkeep,
    databases,
    reconciliation,
    replication,
    job_log,
    quality,
    usage,
    power,
    models,
)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: query
    for module in QUERY_MODULES
    for name, query in vars(module).items()
    if inspect.isfunction(query)
    and query.__module__ == module.__name__
    and name[0] != "_"
}


def get_reference_sql(name: str) -> str | None:
    """Return the DuckDB reference SQL for a query with default arguments, or None if undefined."""
    return getattr(inspect.getmodule(QUERIES[name]), f"{name.upper()}_SQL", None)
