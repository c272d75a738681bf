"""Catalog of the named queries that the CLI can run on the service's tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from rowrinse.exports import queries as exports
from rowrinse.holders import queries as holders
from rowrinse.loads import queries as loads
from rowrinse.models import queries as models
from rowrinse.operators import queries as operators
from rowrinse.plans import queries as plans
from rowrinse.quality import queries as quality
from rowrinse.repair import queries as repair
from rowrinse.sources import queries as sources

Query = Callable[..., DataFrame]

_MODULES = (operators, plans, sources, quality, repair, exports, loads, holders, models)


def discover_queries() -> dict[str, Query]:
    """Return the public functions in the ``queries`` modules that accept ``data_dir``, by name."""
    return {
        name: func
        for module in _MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__
        and not name.startswith("_")
        and has_parameter(func, "data_dir")
    }


def has_parameter(query: Query, param_name: str) -> bool:
    return param_name in inspect.signature(query).parameters


def get_docstring_summary(func: Callable) -> str:
    """Return the first line of a function's docstring."""
    return inspect.getdoc(func).partition("\n")[0].replace("``", "")
