"""Query catalog: the public functions that take ``(spark, data_dir)`` and return a DataFrame."""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGES = ("plans", "streaming", "quality", "analytics", "models")


def queries() -> dict[str, Query]:
    """Return all queries keyed by name. Queries only ever write to scratch space."""
    registry = {}
    for package in (import_module(f"barflow.{name}") for name in _PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            members = vars(import_module(module.name)).items()
            registry |= {
                name: member
                for name, member in members
                if _is_query(member, module.name)
            }
    return registry


def get_doc_summary(function: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(function).partition("\n")[0]


def _is_query(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith("_")
        and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
    )
