"""Run multiple tenants' specs concurrently, isolating failures per tenant.

Tenants share an application, so their specs are untrusted: paths are confined to the tenant's root,
reader and writer options are ignored, and only built-in functions run, regardless of ``udfFile``.
"""

from __future__ import annotations

import logging
import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from functools import reduce
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, nullif
from pyspark.sql.types import StringType, StructType

from rowrinse import storage
from rowrinse.functions.columns import column
from rowrinse.operators.rewrite import rewrite_columns
from rowrinse.plans.registry import resolve_entries
from rowrinse.plans.runs import PipelineRun, folder_name
from rowrinse.plans.spec import Dataset, Spec, SpecError
from rowrinse.sinks.writers import write_parquet
from rowrinse.sources.readers import read_typed
from rowrinse.tables import literal_table

log = logging.getLogger(__name__)

REPORT_SCHEMA = """
    tenant_id bigint, status string, reason string, owners array<string>, destination string,
    format string
"""


class TenantOutcome(NamedTuple):
    """A row of the run report. The status is ``published``, ``refused`` or ``failed``."""

    tenant_id: int
    status: str
    reason: str | None = None
    owners: tuple[str, ...] = ()
    destination: str | None = None
    format: str | None = None


@dataclass(frozen=True)
class Tenant:
    tenant_id: int
    user_prefix: str
    spec_yaml: str

    def folder(self, root: str, subdir: str) -> str:
        """Return the tenant's path under ``subdir``. It includes the ID, as prefixes may collide."""
        return storage.join(
            root, subdir, f"{folder_name(self.user_prefix)}.{self.tenant_id}"
        )

    def owners(self) -> tuple[str, ...]:
        try:
            return Spec(self.spec_yaml).owners
        except SpecError:
            return ()

    def plan(self, spark: SparkSession, root: str) -> PipelineRun:
        """Build the tenant's run without reading any data. Raises ``SpecError`` for an invalid spec."""
        spec = Spec(self.spec_yaml)
        rewrites = resolve_entries(
            replace(entry, package=None) for entry in spec.entries
        )
        source, destination = (
            self._confine(dataset, root) for dataset in (spec.source, spec.destination)
        )

        def transform(df: DataFrame) -> DataFrame:
            return _empty_strings_to_null(rewrite_columns(df, rewrites))

        return PipelineRun(spark, source, transform, destination, recipe=spec.digest)

    def _confine(self, dataset: Dataset, root: str) -> Dataset:
        segments = filter(None, posixpath.normpath(f"/{dataset.location}").split("/"))
        location = storage.join(self.folder(root, "data"), *map(folder_name, segments))
        return Dataset(location, dataset.format)


def list_tenants(specs_df: DataFrame) -> list[Tenant]:
    """Collect the tenants from a spec table, which holds just one configuration row per tenant."""
    return [
        Tenant(*row)
        for row in specs_df.select("tenant_id", "user_prefix", "spec_yaml").collect()
    ]


def run_tenants(
    spark: SparkSession, tenants: list[Tenant], root: str, max_concurrent_runs: int = 8
) -> list[TenantOutcome]:
    """Run each tenant's spec on ``<root>/data`` and write the outcomes to ``<root>/report``.

    Each run is a separate distributed job. Runs are submitted concurrently so that small tenants
    can use spare cluster capacity while a large one is running.
    """
    with ThreadPoolExecutor(max_concurrent_runs) as pool:
        futures = [
            pool.submit(
                inheritable_thread_target(spark)(_run_tenant), spark, tenant, root
            )
            for tenant in tenants
        ]
    outcomes = [future.result() for future in futures]
    report_df = literal_table(spark, outcomes, REPORT_SCHEMA)
    write_parquet(report_df.coalesce(1), storage.join(root, "report"))
    return outcomes


def read_published(
    spark: SparkSession, outcomes: list[TenantOutcome], schema: StructType
) -> DataFrame:
    """Union all published tenant outputs, which must share ``schema``, prepending ``tenant_id``."""

    def add_tenant_id(tenant_id: int | None, df: DataFrame) -> DataFrame:
        return df.select(lit(tenant_id).cast("long").alias("tenant_id"), "*")

    tenant_dfs = [
        add_tenant_id(
            outcome.tenant_id,
            read_typed(spark, outcome.destination, outcome.format, schema),
        )
        for outcome in outcomes
        if outcome.status == "published"
    ]
    empty_df = add_tenant_id(None, literal_table(spark, [], schema.toDDL()))
    return reduce(DataFrame.unionByName, tenant_dfs, empty_df)


def _empty_strings_to_null(df: DataFrame) -> DataFrame:
    """Convert empty strings to null so output matches across formats, as CSV conflates the two."""
    string_cols = [
        field.name for field in df.schema if isinstance(field.dataType, StringType)
    ]
    return df.withColumns({name: nullif(column(name), lit("")) for name in string_cols})


def _run_tenant(spark: SparkSession, tenant: Tenant, root: str) -> TenantOutcome:
    try:
        run = tenant.plan(spark, root)
        run.run_staged(tenant.folder(root, "stages"))
    except Exception as error:
        status = "refused" if isinstance(error, SpecError) else "failed"
        log.warning("Tenant %s, run %s: %s", tenant.tenant_id, status, error)
        return TenantOutcome(tenant.tenant_id, status, str(error), tenant.owners())
    location = run.destination.location
    file_format = run.destination.format
    return TenantOutcome(
        tenant.tenant_id, "published", None, tenant.owners(), location, file_format
    )
