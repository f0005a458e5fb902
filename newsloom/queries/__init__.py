"""Every job and report as a function of ``(spark, data_dir)``, run on an export of the service.

``data_dir`` holds the tables named in :mod:`newsloom.sources.dataset` and is read-only. Jobs that
write get a new store in the shared folder, and recorded responses replace calls to feed servers
and model providers.
"""

import importlib
import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

MODULES = (
    "feeds",
    "landing",
    "medallion",
    "enrichment",
    "cycles",
    "pages",
    "operations",
    "insights",
    "streams",
    "learning",
)


def by_name() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all queries (the public functions defined in ``MODULES``), keyed by name."""
    modules = (importlib.import_module(f"{__name__}.{name}") for name in MODULES)
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
