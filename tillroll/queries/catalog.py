"""Discovery of built-in queries by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillroll import queries

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query subpackages, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__, f"{queries.__name__}."):
        if module_info.ispkg:
            members = inspect.getmembers(
                importlib.import_module(module_info.name), inspect.isfunction
            )
            for name, query in members:
                if query.__module__ == module_info.name and not name.startswith("_"):
                    queries_by_name[name] = query
    return queries_by_name
