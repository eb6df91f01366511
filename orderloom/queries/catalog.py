"""Registry of all built-in queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    charts,
    cleaning,
    estimates,
    fraud,
    insights,
    inventory,
    learning,
    loading,
    maps,
    quality,
    reports,
    sales,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    reports,
    cleaning,
    quality,
    loading,
    sales,
    inventory,
    insights,
    charts,
    maps,
    fraud,
    estimates,
    learning,
    streams,
)

QUERIES: dict[str, Query] = {
    name: member
    for module in _QUERY_MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
