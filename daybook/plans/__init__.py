"""Predefined queries: functions that take ``(spark, data_dir)`` and return a DataFrame.

Each query reads its tables from an input directory (see :mod:`daybook.sources.inputs`) and passes
them to the operators and jobs. Queries that write tables use a new directory under
``spark.checkpoint.dir`` and read the result back, so they never modify an existing installation.

Queries that can be expressed in plain SQL have a DuckDB equivalent in ``sql/NAME.sql``, and the
tests compare the two results.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module, resources

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]


def discover_queries() -> dict[str, Query]:
    """Return the public functions defined in this package's modules, keyed by name."""
    modules = [
        import_module(f"{__name__}.{info.name}")
        for info in pkgutil.iter_modules(__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def get_equivalent_sql() -> dict[str, str]:
    """Return the equivalent DuckDB SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for file in resources.files(__name__).joinpath("sql").iterdir()
    }
