"""Query registry. Each query takes a SparkSession and a data directory and returns a DataFrame."""

import inspect
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

PACKAGES = (
    "landing",
    "silver",
    "gold",
    "plans",
    "reports",
    "quality",
    "control",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Query]:
    """Collect the public ``(spark, data_dir)`` functions from each package's ``queries`` module."""
    return {
        name: member
        for package in PACKAGES
        for name, member in vars(import_module(f"fizzlake.{package}.queries")).items()
        if inspect.isfunction(member)
        and member.__module__ == f"fizzlake.{package}.queries"
        and not name.startswith("_")
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    }
