"""Automatic job discovery, so new jobs need no registration."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

_PACKAGES = ("gradetrail.jobs", "gradetrail.streaming", "gradetrail.models")


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the job packages' public functions whose first parameters are spark, input_dir."""
    modules = (
        import_module(module_info.name)
        for package in _PACKAGES
        for module_info in pkgutil.walk_packages(
            import_module(package).__path__, f"{package}."
        )
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "input_dir"]
    }
