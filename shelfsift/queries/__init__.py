"""Predefined queries over a directory of input tables.

Each query takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write tables also take
``output``, the warehouse directory, which defaults to a new one under the scratch directory.

A ``.sql`` file named after a query holds an equivalent DuckDB query over the input tables.
The tests check that both return the same result.
"""

from __future__ import annotations

import inspect
import pkgutil
from collections.abc import Callable
from datetime import UTC, datetime
from importlib import import_module, resources

from pyspark.sql import DataFrame

# Default load timestamp recorded by the queries.
LOAD_TIME = datetime(2024, 3, 15, tzinfo=UTC)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and "data_dir" in inspect.signature(function).parameters
    }


def sql_statements() -> dict[str, str]:
    """Return the available DuckDB SQL statements, keyed by query name."""
    files = (
        file
        for file in resources.files(__name__).iterdir()
        if file.name.endswith(".sql")
    )
    return dict(
        sorted(
            (file.name.removesuffix(".sql"), file.read_text("utf-8")) for file in files
        )
    )
