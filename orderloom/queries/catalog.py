"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from orderloom.queries import (
    analysis,
    auditing,
    ingestion,
    merging,
    normalizing,
    planning,
    scans,
    storing,
    streams,
    validating,
)

_MODULES = (
    planning,
    normalizing,
    scans,
    validating,
    storing,
    merging,
    ingestion,
    auditing,
    analysis,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
