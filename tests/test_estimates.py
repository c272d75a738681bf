"""Tests that sketches and samples stay within their documented error bounds."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when, xxhash64

from rowrinse import sql_fragments
from rowrinse.exports.queries import sample_accounts_for_trial
from rowrinse.exports.samples import sample_by_key
from rowrinse.quality import queries, sketches
from rowrinse.tables import read_table
from tests import plain
from tests.support import (
    assert_rows_equal,
    collect_rows,
    fetch_sql_rows,
    read_table_rows,
)


@pytest.fixture(params=["medium", "odd", "empty"])
def data_dir(request) -> str:
    return request.getfixturevalue(f"{request.param}_dir")


def test_distinct_key_estimates_are_within_five_percent(spark, data_dir):
    by_tenant = defaultdict(list)
    for row in read_table_rows(data_dir, "raw_transactions"):
        by_tenant[row["tenant_id"]].append((f"{row['landed_at']:%Y-%m}", row))
    estimates = collect_rows(queries.approx_distinct_keys(spark, data_dir))

    row_counts = Counter(
        (tenant, month) for tenant, rows in by_tenant.items() for month, _ in rows
    )
    assert {
        (row["tenant_id"], row["landed_month"]): row["n_rows"] for row in estimates
    } == row_counts
    for estimate in estimates:
        tenant_rows, end_month = (
            by_tenant[estimate["tenant_id"]],
            estimate["landed_month"],
        )
        for name, source_col in sketches.COUNTED_KEYS.items():
            for suffix, start_month in (("", end_month), ("_to_date", "")):
                values = {
                    row[source_col]
                    for month, row in tenant_rows
                    if start_month <= month <= end_month
                }
                exact_count = sum(map(plain.is_filled, values))
                assert estimate[name + suffix] == pytest.approx(
                    exact_count, rel=0.05, abs=2
                )


def test_merged_batch_sketches_match_full_table_estimates(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_transactions")
    in_first_batch = xxhash64("memo") % 2 == 0
    first_df, second_df = (
        sketches.build_key_sketches(raw_df.filter(x))
        for x in (in_first_batch, ~in_first_batch)
    )
    expected_df = sketches.estimate_distinct_keys(sketches.build_key_sketches(raw_df))
    assert_rows_equal(
        sketches.estimate_distinct_keys(first_df.union(second_df)), expected_df
    )


def test_quantiles_are_input_values_within_rank_error_bound(spark, data_dir):
    exact_groups = fetch_sql_rows(
        f"""
        SELECT if({sql_fragments.filled("category")}, category, '') AS name,
            list(amount ORDER BY amount) AS amounts
        FROM (
            SELECT category, {sql_fragments.parse_strict_amount("amt")} AS amount
            FROM {sql_fragments.filter_and_deduplicate_sql()}
        )
        WHERE amount IS NOT NULL GROUP BY 1
        """,
        data_dir,
    )
    estimates = collect_rows(queries.approx_amount_quantiles(spark, data_dir))
    by_category = {estimate["category"]: estimate for estimate in estimates}
    assert len(estimates) == len(exact_groups)
    for group in exact_groups:
        estimate, amounts, n = (
            by_category[group["name"]],
            group["amounts"],
            len(group["amounts"]),
        )
        assert (estimate["n_rows"], estimate["min_amt"], estimate["max_amt"]) == (
            n,
            amounts[0],
            amounts[-1],
        )
        for name, quantile in sketches.QUANTILES.items():
            low_rank = bisect_left(amounts, estimate[name])
            high_rank = bisect_right(amounts, estimate[name])
            assert (
                low_rank < high_rank
                and low_rank / n <= quantile + 0.002
                and high_rank / n >= quantile - 0.002
            )


def assert_frequency_estimates(estimates: list[dict], counts: Counter) -> None:
    total = counts.total()
    reported = {estimate["frequent_value"] for estimate in estimates}
    assert len(reported) == len(estimates)
    assert {value for value, n in counts.items() if n >= 0.003 * total} <= reported
    for estimate in estimates:
        exact_count = counts[estimate["frequent_value"]]
        assert estimate["n_values"] == total and exact_count >= 0.002 * total
        assert abs(estimate["est_rows"] - exact_count) <= 0.001 * total


def test_transaction_frequency_estimates_are_within_error_bounds(spark, data_dir):
    estimates = collect_rows(queries.approx_frequent_values(spark, data_dir))
    rows = read_table_rows(data_dir, "raw_transactions")
    for name in ("acct_num", "ssn", "dob", "merchant"):
        counts = Counter(row[name] for row in rows if row[name] is not None)
        assert_frequency_estimates(
            [row for row in estimates if row["column_name"] == name], counts
        )


def test_finds_frequent_values_when_cardinality_far_exceeds_sketch_capacity(spark):
    row_id = col("id")
    value = (
        when(row_id < 1210, "early burst")
        .when(row_id % 325 == 0, "just frequent")
        .when(row_id % 511 == 0, "just rare")
        .otherwise(row_id.cast("string"))
    )
    df = spark.range(400_000, numPartitions=8).select(value.alias("v"))
    counts = Counter(df.toArrow()["v"].to_pylist())
    assert_frequency_estimates(
        collect_rows(sketches.find_frequent_values(df, ["v"])), counts
    )


def test_sample_keeps_all_rows_for_expected_fraction_of_accounts(spark, data_dir):
    sample_df = sample_accounts_for_trial(spark, data_dir)
    rows = read_table_rows(data_dir, "raw_transactions")
    accounts = set(filter(plain.is_filled, (row["acct_num"] for row in rows)))
    sampled_accounts = {row["acct_num"] for row in collect_rows(sample_df)}
    assert sampled_accounts <= accounts
    assert abs(len(sampled_accounts) - 0.1 * len(accounts)) <= 1.5 * math.sqrt(
        len(accounts)
    )
    assert_rows_equal(
        sample_df, [row for row in rows if row["acct_num"] in sampled_accounts]
    )


def test_sample_membership_depends_only_on_key_and_seed(spark):
    keys_df = spark.range(2000)
    sample_df = sample_by_key(keys_df, "id", 0.3, seed=1)
    subset_sample_df = sample_by_key(
        keys_df.filter("id < 500").repartition(3), "id", 0.3, seed=1
    )
    assert_rows_equal(subset_sample_df, sample_df.filter("id < 500"))
    assert not sample_df.exceptAll(sample_by_key(keys_df, "id", 0.3, seed=2)).isEmpty()
    assert [
        sample_by_key(keys_df, "id", fraction, seed=1).count() for fraction in (0, 1)
    ] == [0, 2000]
