"""Discovery of the library's query functions."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

_PACKAGES = ("plans", "sources", "quality", "reports", "changes", "models")


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all public `(spark, data_dir, ...) -> DataFrame` functions, keyed by name."""
    queries = {}
    for package in _PACKAGES:
        parent = importlib.import_module(f"{__package__}.{package}")
        for module_info in pkgutil.iter_modules(parent.__path__, f"{parent.__name__}."):
            members = vars(importlib.import_module(module_info.name))
            queries.update(
                {name: f for name, f in members.items() if _is_query(name, f)}
            )
    return queries


def _is_query(name: str, value: object) -> bool:
    if name.startswith("_") or not inspect.isfunction(value):
        return False
    signature = inspect.signature(value)
    leading_params = list(signature.parameters)[:2]
    return (
        leading_params == ["spark", "data_dir"]
        and signature.return_annotation == "DataFrame"
    )
