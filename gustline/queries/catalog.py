"""Catalog of predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gustline.queries import (
    archive,
    features,
    forecasts,
    layers,
    models,
    quality,
    resource,
    runs,
    stations,
    steps,
)

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    stations,
    archive,
    layers,
    quality,
    resource,
    features,
    models,
    forecasts,
    runs,
    steps,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of the query modules by name, in module order."""
    return {
        name: value
        for module in _QUERY_MODULES
        for name, value in vars(module).items()
        if inspect.isfunction(value)
        and value.__module__ == module.__name__
        and name[0] != "_"
    }
