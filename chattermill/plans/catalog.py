"""Catalog of the predefined queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from chattermill.plans import (
    accounts,
    archives,
    feed,
    main_job,
    predictions,
    stats_index,
    streams,
    topic,
    trends,
    watermarks,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    feed,
    main_job,
    streams,
    topic,
    watermarks,
    stats_index,
    archives,
    trends,
    accounts,
    predictions,
)


def get_all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
