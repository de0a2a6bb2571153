"""Job discovery and lookup by name."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from segmentry import plans, streaming


@cache
def all_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions in ``plans`` and ``streaming`` whose parameters start with ``spark, data_dir``."""
    jobs = {}
    for package in (plans, streaming):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                leading_parameters = list(inspect.signature(function).parameters)[:2]
                if leading_parameters == ["spark", "data_dir"] and not name.startswith(
                    "_"
                ):
                    jobs[name] = function
    return dict(sorted(jobs.items()))
