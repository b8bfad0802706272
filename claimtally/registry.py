"""Registry of the reports, models, jobs and streams that can be run by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = (
    "claimtally.plans",
    "claimtally.reports",
    "claimtally.models",
    "claimtally.streaming",
)
_INPUT_NAMES = ("source", "dataset", "folder")


def _is_query(function: Callable) -> bool:
    parameters = inspect.signature(function).parameters.values()
    required = [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]
    return any(required == ["spark", name] for name in _INPUT_NAMES)


def queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public functions that require only a Spark session and an input folder, keyed by name."""
    modules = [
        importlib.import_module(f"{package}.{module.name}")
        for package in _PACKAGES
        for module in pkgutil.iter_modules(importlib.import_module(package).__path__)
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and _is_query(function)
    }
