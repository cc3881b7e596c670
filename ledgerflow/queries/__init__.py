"""Predefined queries: functions of (spark, data_dir) over a directory of input tables.

They wire operators and jobs to the tables and supply default parameters. A query that writes
output uses a new subdirectory of the shared scratch directory unless it is given an `out_dir`.

Where a query can be expressed in SQL, the adjacent `<NAME>_SQL` constant holds a reference
implementation in DuckDB's dialect, written for clarity rather than scale. The tests compare the
results of the two.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all queries in this package, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        if not module.__name__.rpartition(".")[2].startswith("_")
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
