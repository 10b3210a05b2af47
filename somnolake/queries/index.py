"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from somnolake.queries import (
    clinical,
    estimates,
    fleet,
    intake,
    live,
    maintenance,
    medallion,
    privacy,
    quality,
    sessions,
    steps,
    updates,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    medallion,
    intake,
    quality,
    steps,
    sessions,
    clinical,
    fleet,
    updates,
    live,
    privacy,
    maintenance,
    estimates,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules, keyed by name and in pipeline order."""
    return {
        name: member
        for module in _QUERY_MODULES
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }
