"""Discovery of the predefined queries by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from sensorlens.queries import (
    daily,
    diagnostics,
    features,
    fleet,
    messages,
    metrics,
    models,
    readings,
    signals,
    streams,
)

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries(*modules: ModuleType) -> list[Query]:
    """Return the public functions defined in the given modules."""
    return [
        function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    ]


def get_all_queries() -> dict[str, Query]:
    modules = (
        messages,
        readings,
        signals,
        features,
        models,
        daily,
        fleet,
        diagnostics,
        metrics,
        streams,
    )
    return {query.__name__: query for query in discover_queries(*modules)}
