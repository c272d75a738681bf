"""Check that every query expressible in SQL exactly matches its DuckDB reference query."""

import pytest

from rowrinse.exports import queries as exports
from rowrinse.exports import sql as exports_sql
from rowrinse.holders import queries as holders
from rowrinse.holders import sql as holders_sql
from rowrinse.loads import queries as loads
from rowrinse.loads import sql as loads_sql
from rowrinse.operators import queries as operators
from rowrinse.operators import sql as operators_sql
from rowrinse.plans import queries as plans
from rowrinse.plans import sql as plans_sql
from rowrinse.quality import queries as quality
from rowrinse.quality import sql as quality_sql
from rowrinse.repair import queries as repair
from rowrinse.repair import sql as repair_sql
from rowrinse.session import scoped_settings
from rowrinse.sources import queries as sources
from rowrinse.sources import sql as sources_sql
from tests.support import NO_BROADCAST_CONF, assert_matches_sql

# Queries with special handling for hot keys.
SKEW_AWARE_SQL_BY_QUERY = {
    sources.landing_repeated_files: sources_sql.DELIVERY_MANIFEST,
    quality.quality_gate_publish: quality_sql.GATE_VERDICTS,
    quality.conflicting_txn_versions: quality_sql.CONFLICTING_VERSIONS,
    quality.double_charge_candidates: quality_sql.DOUBLE_CHARGES,
    repair.recover_blank_ssn: repair_sql.RECOVERED_SSNS,
    exports.encode_categories: exports_sql.CODED_TRANSACTIONS,
    loads.account_history: loads_sql.ACCOUNT_PERIODS,
    holders.holder_identity_clusters: holders_sql.IDENTITY_CLUSTERS,
    holders.resolve_reissued_accounts: holders_sql.CURRENT_NUMBERS,
}

SQL_BY_QUERY = {
    operators.drop_blank_keys: operators_sql.ROWS_WITH_KEYS,
    operators.dedup_rows: operators_sql.DISTINCT_ROWS,
    operators.encode_flag: operators_sql.ENCODED_GENDER,
    operators.sanitize_dates: operators_sql.SANITIZED_DATES,
    operators.cleanse_standard: operators_sql.CLEANSED_TRANSACTIONS,
    operators.cleanse_typed_records: operators_sql.CLEANSED_RECORDS,
    plans.transform_configured_stage: plans_sql.BIRTH_YEARS,
    plans.udf_by_name: plans_sql.CHECKED_ACCOUNT_NUMBERS,
    plans.udf_scalar_types: plans_sql.SCALAR_TYPED_RECORDS,
    plans.udf_nested_types: plans_sql.NESTED_TYPED_RECORDS,
    plans.dedup_rows_with_maps: plans_sql.DISTINCT_SETTINGS,
    quality.cleanse_with_quarantine: quality_sql.ROW_OUTCOMES,
    quality.udf_error_quarantine: quality_sql.RESULTS_OR_FAILURES,
    quality.run_reconciliation: quality_sql.RECONCILIATION,
    quality.transform_dry_run: quality_sql.ENTRY_EFFECTS,
    quality.date_sanitize_audit: quality_sql.DATE_VERDICTS,
    quality.gender_encoding_audit: quality_sql.GENDER_SPELLINGS,
    quality.account_key_audit: quality_sql.ACCOUNT_KEY_STATUS,
    quality.late_arrival_report: quality_sql.ARRIVAL_LAGS,
    quality.column_profile: quality_sql.COLUMN_PROFILES,
    quality.value_shape_profile: quality_sql.VALUE_FORMATS,
    quality.suggest_return_types: quality_sql.SUGGESTED_TYPES,
    repair.repair_dates: repair_sql.REPAIRED_DATES,
    exports.publish_typed_by_month: exports_sql.TYPED_TRANSACTIONS,
    exports.pseudonymized_export: exports_sql.PSEUDONYMOUS_TRANSACTIONS,
    exports.spend_by_gender_age: exports_sql.SPENDING_SUMMARY,
    loads.publish_run_snapshots: loads_sql.SNAPSHOT_CONTENTS,
    loads.incremental_append: loads_sql.ROWS_WITH_LOAD_NUMBER,
    loads.upsert_corrections: loads_sql.LATEST_TRANSACTIONS,
    loads.backfill_late_months: loads_sql.BACKFILLED_MONTHS,
    loads.snapshot_diff: loads_sql.ACCOUNT_CHANGES,
    holders.golden_holder_records: holders_sql.GOLDEN_RECORDS,
    **SKEW_AWARE_SQL_BY_QUERY,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), SQL_BY_QUERY[query], data_dir)


@pytest.mark.usefixtures("hot_keys_everywhere")
@pytest.mark.parametrize("query", SKEW_AWARE_SQL_BY_QUERY)
def test_skew_handling_does_not_change_results(spark, odd_dir, query):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert_matches_sql(query(spark, odd_dir), SQL_BY_QUERY[query], odd_dir)
