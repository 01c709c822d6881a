"""Predefined queries over a directory of landed tables, each a function of ``(spark, data_dir)``.

``data_dir`` contains one ``NAME.parquet`` per table in ``schemas.LANDED_TABLES``. Queries that
write output use a new folder under ``spark.checkpoint.dir`` and return the data read back from it.

The ``*_SQL`` constant next to a query is its reference implementation in DuckDB SQL, written for
clarity rather than scale. It documents the query, and the tests compare the two results.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_SUPPORT_MODULES = ("inputs",)


def discover_queries() -> dict[str, Query]:
    """Return all public functions defined in this package's query modules, keyed by name."""
    query_modules = (
        importlib.import_module(f"{__name__}.{module_info.name}")
        for module_info in pkgutil.iter_modules(__path__)
        if module_info.name not in _SUPPORT_MODULES
    )
    return {
        name: function
        for module in query_modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
