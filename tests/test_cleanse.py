"""Tests for the three cleansing rules and their plan. Account numbers and SSNs are synthetic."""

import math

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from rowrinse.operators.cleanse import (
    cleanse,
    deduplicate_rows,
    drop_blank_keys,
    encode_flag,
)
from rowrinse.operators.queries import cleanse_standard
from tests import plain
from tests.support import assert_rows_equal, get_query_plan, table

KEY_SCHEMA = "acct_num string, ssn string, gender string"


def test_only_null_empty_and_spaces_are_blank():
    valid_rows = [("007", "1"), (" 007 ", "N/A"), ("\t", "1"), ("\xa0", "\n")]
    blank_key_rows = [(None, "1"), ("007", None), ("", "1"), ("007", "   ")]
    assert_rows_equal(
        drop_blank_keys(
            table("acct_num string, ssn string", *valid_rows, *blank_key_rows)
        ),
        valid_rows,
    )


def test_drop_blank_keys_accepts_any_key_column_and_type():
    df = table("`id.no` int, note string", (0, None), (None, "x"))
    assert_rows_equal(drop_blank_keys(df, ["id.no"]), [(0, None)])


def test_encode_flag_requires_exact_match():
    variants = ["F", "M", "f", " F", "Female", "Ｆ", "", None]
    df = table("gender string, raw string", *zip(variants, variants))
    assert_rows_equal(encode_flag(df), [(int(raw == "F"), raw) for raw in variants])


def test_encode_flag_replaces_any_column_in_place():
    df = table("state string, n int", ("open", 1), ("shut", 2))
    assert_rows_equal(encode_flag(df, "state", "open"), [(1, 1), (0, 2)])


def test_deduplicates_before_encoding_gender():
    df = table(KEY_SCHEMA, *[("1", "2", gender) for gender in "MMUF"])
    assert_rows_equal(cleanse(df), [("1", "2", 0), ("1", "2", 0), ("1", "2", 1)])


@pytest.mark.parametrize("name", ["acct_num", "ssn", "gender"])
def test_missing_required_column_raises_error_with_column_name(name):
    with pytest.raises(ValueError, match=name):
        cleanse(table(KEY_SCHEMA).drop(name))


def test_deduplicates_nulls_nans_and_signed_zeros():
    df = table("x double", *[(x,) for x in (None, None, math.nan, math.nan, 0.0, -0.0)])
    assert_rows_equal(deduplicate_rows(df), [(None,), (math.nan,), (0.0,)])


def test_deduplication_preserves_negative_zero():
    (row,) = deduplicate_rows(table("x double", (-0.0,), (-0.0,))).collect()
    assert math.copysign(1, row.x) == -1


def test_deduplication_ignores_order_in_nested_maps_but_not_arrays():
    entries = [("a", 1), ("b", 2)]
    reversed_entries = [("b", 2), ("a", 1)]
    maps_df = table(
        "m array<map<string, int>>",
        ([entries],),
        ([reversed_entries],),
        ([[]],),
        ([None],),
    )
    assert_rows_equal(
        deduplicate_rows(maps_df).select(col("m")[0]["a"]), [(1,), (None,), (None,)]
    )
    assert (
        deduplicate_rows(table("items array<int>", ([1, 2],), ([2, 1],))).count() == 2
    )


@given(
    st.lists(
        st.tuples(*[st.sampled_from([None, "", " ", "F", "f", "1"])] * 3), min_size=50
    )
)
def test_cleanse_ignores_row_order_and_duplicates(rows):
    valid_rows = {
        row for row in rows if plain.is_filled(row[0]) and plain.is_filled(row[1])
    }
    expected = [
        (account, ssn, int(gender == "F")) for account, ssn, gender in valid_rows
    ]
    assert_rows_equal(cleanse(table(KEY_SCHEMA, *rows[::-1], *rows)), expected)


def test_plan_pushes_down_filters_and_partially_aggregates_before_single_shuffle(
    spark, small_dir
):
    plan = get_query_plan(cleanse_standard(spark, small_dir))
    _, before_shuffle = plan.split("Exchange")
    assert "HashAggregate" in before_shuffle
    assert "PushedFilters: [IsNotNull(acct_num), IsNotNull(ssn)]" in before_shuffle
    assert "Python" not in plan
