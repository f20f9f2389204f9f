"""Catalog of the named queries that can be run on a folder of raw tables."""

import importlib
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("plans", "quality", "registry", "analysis", "models", "streaming")
_QUERY_PREFIX = "run_"


def discover_queries() -> dict[str, Query]:
    """Return the ``run_<name>`` functions defined in the job packages, keyed by name."""
    queries = {}
    for package_name in _JOB_PACKAGES:
        package = importlib.import_module(f"examtally.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            for name, member in vars(importlib.import_module(module_info.name)).items():
                if (
                    name.startswith(_QUERY_PREFIX)
                    and member.__module__ == module_info.name
                ):
                    queries[name.removeprefix(_QUERY_PREFIX)] = member
    return queries
