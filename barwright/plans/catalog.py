"""Registry of all predefined queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from barwright.plans import audits, loading, models, reports, sessions, streams

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (sessions, loading, audits, reports, streams, models)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if not name.startswith("_") and "data_dir" in inspect.signature(function).parameters
}
