"""Named queries. Each takes a SparkSession and a dataset directory and returns a DataFrame.

A query only wires tables to operators, jobs or streams. Queries that write use a new workspace
under ``spark.checkpoint.dir`` unless they are given a location; the dataset is never modified. If the
result can be expressed in SQL, the reference SQL is defined next to the query as ``<NAME>_SQL``.
"""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from boardpulse.plans import (
    catalogs,
    inspections,
    installations,
    intake,
    live_machines,
    live_statistics,
    machines,
    models,
    positions,
    production,
    quality,
    sequences,
    shifts,
    trends,
)

AREAS = (
    shifts,
    catalogs,
    installations,
    intake,
    quality,
    live_statistics,
    live_machines,
    trends,
    machines,
    positions,
    sequences,
    production,
    inspections,
    models,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all query functions, keyed by name."""
    return {
        name: member
        for module in AREAS
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_reference_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the DuckDB SQL equivalent to a query with its default arguments, or None if there is none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)
