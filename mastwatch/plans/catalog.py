"""Discover entry points and index them by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from mastwatch import plans


@cache
def entry_points() -> dict[str, Callable[..., DataFrame]]:
    """Return this package's public functions whose first parameters are ``spark`` and ``source``."""
    registry = {}
    for module_info in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}."):
        module = importlib.import_module(module_info.name)
        for name, function in inspect.getmembers(module, inspect.isfunction):
            is_public = function.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            leading_params = list(inspect.signature(function).parameters)[:2]
            if is_public and leading_params == ["spark", "source"]:
                registry[name] = function
    return dict(sorted(registry.items()))
