"""Registry of reports and jobs that run directly on a directory of input tables."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Report = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("tunelift.plans", "tunelift.jobs", "tunelift.models", "tunelift.streaming")
_report_registry: dict[str, Report] = {}


def report(function: Report) -> Report:
    """Register a function taking ``(spark, data_dir)`` so the CLI can run it by name."""
    _report_registry[function.__name__] = function
    return function


def all_reports() -> dict[str, Report]:
    """Import all report modules and return the registered functions, keyed by name."""
    for package in _PACKAGES:
        for module in pkgutil.walk_packages(
            importlib.import_module(package).__path__, f"{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_report_registry.items()))


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of the function's docstring."""
    return inspect.getdoc(function).splitlines()[0]
