"""Catalog of queries that can be run by name against a directory of tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = (
    "streaming",
    "plans",
    "scoring",
    "quality",
    "monitoring",
    "insights",
    "learning",
)


def discover_queries() -> dict[str, Query]:
    """Find all public `(spark, data_dir) -> DataFrame` functions in the job packages."""
    queries = {}
    for package_name in _PACKAGES:
        package = importlib.import_module(f"murmurlake.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            module = importlib.import_module(module_info.name)
            for name, function in inspect.getmembers(module, inspect.isfunction):
                if function.__module__ == module.__name__ and _is_query(function):
                    queries[name] = function
    return queries


def _is_query(function: Callable) -> bool:
    signature = inspect.signature(function)
    has_query_params = list(signature.parameters)[:2] == ["spark", "data_dir"]
    is_public = not function.__name__.startswith("_")
    return is_public and has_query_params and signature.return_annotation is DataFrame
