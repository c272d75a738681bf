"""Apply a sequence of functions to named columns, replacing their values."""

from __future__ import annotations

import logging
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import Column, DataFrame

from rowrinse.functions.columns import column

log = logging.getLogger(__name__)


class ColumnFunction(Protocol):
    """A single-column function: either a built-in expression or a Python UDF."""

    def apply(self, value: Column) -> Column:
        """Return the transformed value."""

    def attempt(self, value: Column) -> Column:
        """Return a struct with either the transformed ``result`` or the raised ``error``."""


@dataclass(frozen=True)
class Rewrite:
    """A function and the columns to apply it to, each independently."""

    function: ColumnFunction
    features: Sequence[str]

    def features_in(self, rows: DataFrame) -> list[str]:
        """Return the features that exactly match a top-level column. Log the rest as skipped."""
        for name in dict.fromkeys(self.features):
            if name not in rows.columns:
                log.warning("Skipping feature %r: the table has no such column", name)
        return [name for name in self.features if name in rows.columns]


def rewrite_columns(rows: DataFrame, rewrites: Sequence[Rewrite]) -> DataFrame:
    """Apply rewrites in order to a batch or streaming DataFrame, each on the previous result.

    A column listed twice is rewritten twice. Rows and column order are preserved, and there is no
    shuffle.
    """
    for rewrite in rewrites:
        pending = Counter(rewrite.features_in(rows))
        while pending:
            results = {name: rewrite.function.apply(column(name)) for name in pending}
            rows = rows.withColumns(results)
            pending -= Counter(results.keys())
    return rows
