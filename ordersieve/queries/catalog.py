"""Registry of all predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ordersieve.queries import (
    current_orders,
    customers,
    deliveries,
    estimates,
    history,
    models,
    quality,
    reports,
    storage,
    streams,
    synthetic,
    topics,
)

_MODULES = (
    quality,
    current_orders,
    reports,
    customers,
    deliveries,
    storage,
    history,
    streams,
    topics,
    estimates,
    models,
    synthetic,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
