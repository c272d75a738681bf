"""Example package of user-defined Python functions, and specs that apply them."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import SparkSession

from rowrinse.operators.rewrite import Rewrite
from rowrinse.plans.packages import ship_package
from rowrinse.plans.registry import resolve_entries
from rowrinse.plans.spec import Spec

_EXAMPLES_DIR = Path(__file__).parent


def distribute_card_functions(spark: SparkSession) -> None:
    """Zip the ``card_functions`` package and make it importable on all workers."""
    ship_package(spark, str(_EXAMPLES_DIR / "card_functions"))


def get_spec_path(spec_name: str) -> str:
    return f"file://{_EXAMPLES_DIR / 'specs' / spec_name}.yaml"


def load_example_rewrites(spark: SparkSession, spec_name: str) -> list[Rewrite]:
    """Load an example spec and resolve its entries to column rewrites."""
    distribute_card_functions(spark)
    return resolve_entries(Spec.load(spark, get_spec_path(spec_name)).entries)
