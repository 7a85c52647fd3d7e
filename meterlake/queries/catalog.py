"""Look up the predefined queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from meterlake.queries import (
    dashboards,
    fleet,
    gold,
    inventory,
    lake,
    monitoring,
    quality,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

_TOPIC_MODULES = (
    lake,
    fleet,
    gold,
    warehouse,
    inventory,
    monitoring,
    quality,
    dashboards,
    streams,
)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the topic modules, keyed by name."""
    return {
        name: function
        for module in _TOPIC_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
