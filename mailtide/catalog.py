"""Registry of jobs that can be run by name against a data directory."""

import functools
import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

Job = Callable[[SparkSession, str], DataFrame]

_JOB_PACKAGES = ("mailtide.plans", "mailtide.streaming")
_JOB_PREFIX = "run_"


@functools.cache
def jobs() -> dict[str, Job]:
    """Return all `run_<name>` functions in the batch and streaming packages, keyed by job name."""
    registry = {}
    for package in map(importlib.import_module, _JOB_PACKAGES):
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}."):
            for name, func in inspect.getmembers(
                importlib.import_module(module.name), inspect.isfunction
            ):
                if name.startswith(_JOB_PREFIX):
                    registry[name.removeprefix(_JOB_PREFIX)] = func
    return registry
