"""Resolve spec entries to built-in functions or to UDFs in a user's package."""

from __future__ import annotations

import importlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, struct, trim
from pyspark.sql.types import StringType

from rowrinse.functions.dates import sanitize_date
from rowrinse.functions.text import upper_ascii
from rowrinse.functions.user_function import UserFunction
from rowrinse.operators.rewrite import ColumnFunction, Rewrite
from rowrinse.plans.spec import Entry, SpecError


class NotAFunctionError(SpecError, TypeError):
    """Raised when a UDF module has no function with the same name as the module."""


@dataclass(frozen=True)
class BuiltIn:
    """A string function that runs in the JVM and accepts any input value."""

    expression: Callable[[Column], Column]

    def apply(self, value: Column) -> Column:
        return self.expression(value)

    def attempt(self, value: Column) -> Column:
        null_error = lit(None).cast("string")
        return struct(self.expression(value).alias("result"), null_error.alias("error"))


BUILT_IN_FUNCTIONS = {
    "sanitize_dates": BuiltIn(sanitize_date),
    "trim_spaces": BuiltIn(trim),
    "upper_ascii": BuiltIn(upper_ascii),
}


def resolve_entries(entries: Iterable[Entry]) -> list[Rewrite]:
    """Resolve all entries eagerly, so an invalid function fails even if its columns are missing."""
    return [Rewrite(resolve_function(entry), entry.features) for entry in entries]


def resolve_function(entry: Entry) -> ColumnFunction:
    return (
        _get_built_in_function(entry)
        if entry.package is None
        else _load_user_function(entry)
    )


def _get_built_in_function(entry: Entry) -> BuiltIn:
    if entry.function_name not in BUILT_IN_FUNCTIONS:
        raise SpecError(
            f"Unknown udfName {entry.function_name!r}: the built-ins are {', '.join(BUILT_IN_FUNCTIONS)}"
        )
    if entry.return_type != StringType():
        raise SpecError(f"The returnType of {entry.function_name} must be string")
    return BUILT_IN_FUNCTIONS[entry.function_name]


def _load_user_function(entry: Entry) -> UserFunction:
    """Import the function ``udfName`` from the module ``<udfFile>.<udfName>``."""
    module = importlib.import_module(f"{entry.package}.{entry.function_name}")
    function = vars(module).get(entry.function_name)
    if not callable(function):
        raise NotAFunctionError(
            f"{module.__name__} has no function named {entry.function_name}"
        )
    return UserFunction(function, entry.return_type, entry.deterministic)
