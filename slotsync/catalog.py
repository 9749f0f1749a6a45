"""Registry of built-in jobs, keyed by name."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]
"""Takes a SparkSession, a data directory and optionally ``settings``, and returns a DataFrame."""

AREAS = (
    "sources",
    "plans",
    "sinks",
    "streaming",
    "audits",
    "history",
    "reports",
    "estimates",
    "models",
)


def get_area_jobs(area: str) -> dict[str, Job]:
    """Return the public functions defined in a subpackage's ``jobs`` module."""
    module = import_module(f"slotsync.{area}.jobs")
    return {
        name: member
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def get_all_jobs() -> dict[str, Job]:
    """Return all built-in jobs, keyed by name."""
    return {name: job for area in AREAS for name, job in get_area_jobs(area).items()}
