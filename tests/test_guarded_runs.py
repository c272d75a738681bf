"""Tests for quarantine, quality gate, reconciliation and export outputs. All rows are synthetic."""

from datetime import date, datetime

import pytest

from rowrinse.examples import load_example_rewrites
from rowrinse.exports import queries as exports
from rowrinse.exports.analyst_tables import pseudonymize
from rowrinse.operators.queries import cleanse_standard
from rowrinse.quality import queries, reconciliation
from rowrinse.quality.dry_run import dry_run
from rowrinse.quality.gate import publish_with_quality_gate
from rowrinse.quality.quarantine import rewrite_or_quarantine
from rowrinse.sinks.writers import write_parquet
from rowrinse.sources.readers import read_stage
from tests.support import (
    assert_rows_equal,
    read_files_recursively,
    get_query_plan,
    table,
)


@pytest.fixture
def stored(spark, tmp_path):
    return lambda name: read_stage(spark, str(tmp_path / name))


def test_rerun_overwrites_published_and_quarantined_rows(
    spark, small_dir, odd_dir, tmp_path, stored
):
    queries.cleanse_with_quarantine(spark, small_dir, str(tmp_path))
    outcomes_df = queries.cleanse_with_quarantine(spark, odd_dir, str(tmp_path))
    assert_rows_equal(stored("published"), cleanse_standard(spark, odd_dir))
    assert_rows_equal(
        stored("quarantine"),
        outcomes_df.filter("outcome != 'kept'").drop("gender_code"),
    )


def test_failed_rows_are_quarantined_unchanged_with_their_first_error(spark, tmp_path):
    df = table(
        "amt string, trans_time string",
        ("1.5", "00:01:00"),
        ("2", "late"),
        (None, None),
    )
    published_df, quarantined_df = rewrite_or_quarantine(
        df,
        load_example_rewrites(spark, "strict_numbers"),
        str(tmp_path / "p"),
        str(tmp_path / "q"),
    )
    assert_rows_equal(published_df, [(1.5, 60)])
    time_error = (
        "trans_time",
        "late",
        "ValueError: not a time of day written as HH:MM:SS",
    )
    amount_error = (
        "amt",
        None,
        "ValueError: not a plain amount with at most two decimals",
    )
    assert_rows_equal(
        quarantined_df, [("2", "late", *time_error), (None, None, *amount_error)]
    )


def test_quality_gate_passes_at_exactly_twenty_percent_blank_keys(tmp_path, stored):
    landed_at = datetime(2025, 1, 1, 23, 59)
    passing_rows = [("1", ssn, "F", 1, landed_at) for ssn in ("9", "9", "9", "8", " ")]
    failing_rows = [("1", ssn, "F", 2, landed_at) for ssn in ("9", "9", "8", None)]
    schema = "acct_num string, ssn string, gender string, tenant_id bigint, landed_at timestamp_ntz"
    gate_results_df = publish_with_quality_gate(
        table(schema, *passing_rows, *failing_rows),
        str(tmp_path / "published"),
        str(tmp_path / "held"),
    )
    day = date(2025, 1, 1)
    assert_rows_equal(
        gate_results_df, [(1, day, 5, 1, True, 2), (2, day, 4, 1, False, 0)]
    )
    assert_rows_equal(
        stored("published"), [("1", "9", 1, 1, day), ("1", "8", 1, 1, day)]
    )
    assert_rows_equal(stored("held"), failing_rows)


def test_writes_reconciliation_report_alongside_published_output(
    spark, odd_dir, tmp_path, stored
):
    report_df = queries.run_reconciliation(spark, odd_dir, str(tmp_path))
    assert_rows_equal(stored("published"), cleanse_standard(spark, odd_dir))
    assert_rows_equal(stored("published.reconciliation"), report_df)
    assert (tmp_path / "published" / "_SUCCESS").exists()


def test_reconciliation_fails_when_write_loses_rows(
    spark, odd_dir, tmp_path, monkeypatch
):
    def lossy_write(df, path, **options):
        return write_parquet(df.limit(10), path, **options)

    monkeypatch.setattr(reconciliation, "write_parquet", lossy_write)
    with pytest.raises(reconciliation.ReconciliationError):
        queries.run_reconciliation(spark, odd_dir, str(tmp_path))
    assert not (tmp_path / "published" / "_SUCCESS").exists()


def test_gender_audit_scans_table_once(spark, odd_dir):
    assert (
        get_query_plan(queries.gender_encoding_audit(spark, odd_dir)).count("FileScan")
        == 1
    )


def test_dry_run_tracks_udf_effects_across_type_change(spark):
    df = table("dob string", ("1980-01-01",), ("1980-02-02",), ("soon",), (None,))
    effects_df = dry_run(df, load_example_rewrites(spark, "birth_year"))
    expected = [(2, "dob", False, 2, 3, 3), (3, "dob", False, 4, 3, 2)]
    assert_rows_equal(effects_df.filter("NOT skipped"), expected)
    assert dry_run(df, []).isEmpty()


def test_tokens_depend_on_secret_without_leaking_it(spark, odd_dir, tmp_path):
    # Dummy secret used only in this test.
    secret = "made-up-test-secret"
    export_df = exports.pseudonymized_export(spark, odd_dir, str(tmp_path), secret)
    cleansed_df = cleanse_standard(spark, odd_dir)
    assert export_df.join(pseudonymize(cleansed_df, "another"), "acct_token").isEmpty()
    assert secret not in get_query_plan(pseudonymize(cleansed_df, secret))
    assert not any(
        secret.encode() in content
        for content in read_files_recursively(tmp_path).values()
    )
    with pytest.raises(ValueError):
        pseudonymize(cleansed_df, "")


def test_typed_transactions_are_partitioned_by_month(spark, odd_dir, tmp_path):
    published_df = exports.publish_typed_by_month(spark, odd_dir, str(tmp_path))
    partition_dirs = {file.parent.name for file in tmp_path.rglob("*.parquet")}
    assert partition_dirs == {
        f"trans_month={row.trans_month}" for row in published_df.collect()
    }
