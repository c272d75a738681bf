"""Incremental loads with reruns, interruptions and late-arriving data. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal
from functools import partial

import pytest

from rowrinse.exports.code_tables import CodeTable, with_codes
from rowrinse.loads import deliveries, history
from rowrinse.session import scoped_settings
from rowrinse.sinks.writers import write_parquet
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    read_files_recursively,
    write_uncommitted_output,
    incompressible_text,
    measure_shuffle_bytes,
    table,
)

JANUARY, FEBRUARY = "2025-01-15", "2025-02-15"


def make_delivery_df(*rows: tuple[str, str | None]):
    schema = "acct_num string, ssn string, gender string, trans_date string"
    return table(schema, *[("1", "9", *row) for row in rows])


def make_skewed_memos_df(spark, n_rows: int):
    """Build rows of about 1 KB each, with 99% dated in January and 1% in February."""
    date_expr = f"IF(id % 100 = 0, '{FEBRUARY}', '{JANUARY}') AS trans_date"
    df = spark.range(n_rows).withColumn("memo", incompressible_text("id"))
    return df.selectExpr(
        "'1' AS acct_num", "'9' AS ssn", "'F' AS gender", date_expr, "memo"
    )


def make_versions_df(*rows: tuple[int, int]):
    schema = """
        acct_num string, record_id bigint, updated_at timestamp_ntz, credit_limit decimal(12, 2),
        is_active boolean
    """
    return table(
        schema,
        *[
            ("1", day, january_timestamp(day), Decimal(limit), None)
            for day, limit in rows
        ],
    )


def january_timestamp(day: int) -> datetime:
    return datetime(2025, 1, day)


class TestAppend:
    def test_deduplicates_on_raw_values_and_preserves_earlier_loads(
        self, spark, tmp_path
    ):
        deliveries.append_load(
            make_delivery_df(("M", JANUARY), ("M", None)), str(tmp_path), 1
        )
        first_load_files = read_files_recursively(tmp_path)
        second_load_df = make_delivery_df(
            ("M", JANUARY), ("U", JANUARY), ("U", JANUARY), ("M", None), ("M", "")
        )
        deliveries.append_load(second_load_df, str(tmp_path), 2)
        loaded_df = deliveries.read_loads(spark, str(tmp_path)).drop("acct_num", "ssn")
        assert_rows_equal(
            loaded_df, [(0, JANUARY, 1), (0, None, 1), (0, JANUARY, 2), (0, "", 2)]
        )
        assert read_files_recursively(tmp_path / "load_no=1") == first_load_files

    def test_uncommitted_load_is_ignored_and_overwritten_on_retry(
        self, spark, tmp_path
    ):
        deliveries.append_load(make_delivery_df(("F", JANUARY)), str(tmp_path), 1)
        second_load_df = make_delivery_df(("F", FEBRUARY))
        write_uncommitted_output(
            second_load_df, tmp_path / "load_no=2" / "trans_month=2025-02"
        )
        assert deliveries.read_loads(spark, str(tmp_path)).count() == 1
        for _ in range(2):
            deliveries.append_load(second_load_df, str(tmp_path), 2)
        assert deliveries.read_loads(spark, str(tmp_path)).count() == 2

    def test_merges_schema_when_later_load_adds_column(self, spark, tmp_path):
        deliveries.append_load(make_delivery_df(("F", JANUARY)), str(tmp_path), 1)
        with_memo_df = make_delivery_df(("F", FEBRUARY)).selectExpr(
            "*", "'new' AS memo"
        )
        deliveries.append_load(with_memo_df, str(tmp_path), 2)
        loaded_df = deliveries.read_loads(spark, str(tmp_path))
        assert_rows_equal(loaded_df.select("memo", "load_no"), [(None, 1), ("new", 2)])


@pytest.mark.parametrize(
    "publish", [deliveries.publish_by_month, partial(deliveries.append_load, load_no=1)]
)
def test_shuffles_large_partition_once_and_writes_small_partition_as_one_file(
    spark, tmp_path, publish
):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        shuffle_bytes = measure_shuffle_bytes(
            lambda: publish(make_skewed_memos_df(spark, 2000), str(tmp_path))
        )
    assert 0 < shuffle_bytes < 1.5 * 2000 * 1024
    assert len(list(tmp_path.glob("**/trans_month=2025-02/*.parquet"))) == 1
    assert deliveries.count_rows_by_month(spark, str(tmp_path)) == {
        "2025-01": 1980,
        "2025-02": 20,
    }


class TestBackfill:
    @pytest.fixture
    def paths(self, tmp_path) -> tuple[str, str]:
        target_path = str(tmp_path / "table")
        deliveries.publish_by_month(
            make_delivery_df(("F", JANUARY), ("F", FEBRUARY)), target_path
        )
        return target_path, str(tmp_path / "stage")

    def test_rewrites_only_partitions_with_new_rows_and_is_idempotent(
        self, spark, tmp_path, paths
    ):
        january_files = read_files_recursively(
            tmp_path / "table" / "trans_month=2025-01"
        )
        late_df = make_delivery_df(("F", JANUARY), ("M", FEBRUARY), ("M", "soon"))
        assert deliveries.backfill(late_df, *paths) == ["2025-02", "unknown"]
        assert (
            read_files_recursively(tmp_path / "table" / "trans_month=2025-01")
            == january_files
        )

        files_after_backfill = read_files_recursively(tmp_path / "table")
        assert deliveries.backfill(late_df, *paths) == []
        assert read_files_recursively(tmp_path / "table") == files_after_backfill
        counts_by_month = deliveries.count_rows_by_month(spark, paths[0])
        assert counts_by_month == {"2025-01": 1, "2025-02": 2, "unknown": 1}

    def test_published_rows_are_not_shuffled(self, spark, tmp_path):
        target_path = str(tmp_path / "table")
        stage_path = str(tmp_path / "stage")
        deliveries.publish_by_month(make_skewed_memos_df(spark, 2000), target_path)
        late_df = make_skewed_memos_df(spark, 10).replace("F", "M", "gender")
        shuffle_bytes = measure_shuffle_bytes(
            lambda: deliveries.backfill(late_df, target_path, stage_path)
        )
        assert 0 < shuffle_bytes < 0.2 * 2000 * 1024
        assert deliveries.count_rows_by_month(spark, target_path) == {
            "2025-01": 1989,
            "2025-02": 21,
        }

    def test_recovers_from_interrupted_overwrite_without_data_loss(
        self, spark, paths, monkeypatch
    ):
        def truncate_partition_and_exit(df, target_path, partition_cols):
            write_parquet(
                df.drop(*partition_cols).limit(0), f"{target_path}/trans_month=2025-02"
            )
            raise SystemExit

        with monkeypatch.context() as patch, pytest.raises(SystemExit):
            patch.setattr(deliveries, "replace_partitions", truncate_partition_and_exit)
            deliveries.backfill(make_delivery_df(("M", FEBRUARY)), *paths)
        deliveries.backfill(make_delivery_df(("M", JANUARY)), *paths)
        assert deliveries.count_rows_by_month(spark, paths[0]) == {
            "2025-01": 2,
            "2025-02": 2,
        }


def test_merging_late_version_splits_validity_period_and_is_idempotent(spark, tmp_path):
    def read_periods():
        history_df = history.read_history(spark, str(tmp_path))
        return history_df.select("valid_from", "valid_to", "credit_limit")

    history.merge_into_history(make_versions_df((2, 100), (5, 100)), str(tmp_path))
    assert_rows_equal(read_periods(), [(january_timestamp(2), None, 100)])
    expected = [
        (january_timestamp(1), january_timestamp(3), 100),
        (january_timestamp(3), january_timestamp(5), 200),
        (january_timestamp(5), None, 100),
    ]
    for _ in range(2):
        history.merge_into_history(make_versions_df((1, 100), (3, 200)), str(tmp_path))
        assert_rows_equal(read_periods(), expected)


def test_stored_codes_are_stable_across_loads(spark, tmp_path):
    def make_shops_df(*names):
        return table("shop string", *zip(names))

    for batch_df in (
        make_shops_df("b", "b", "c", "a", " "),
        make_shops_df("c", "c", "e", "e", "d"),
        make_shops_df("d"),
    ):
        CodeTable(spark, str(tmp_path), "shop").learn(batch_df)
    expected = {"b": 1, "a": 2, "c": 3, "e": 4, "d": 5, " ": 0, None: 0, "unseen": None}
    encoded_df = with_codes(
        make_shops_df(*expected), [CodeTable(spark, str(tmp_path), "shop")]
    )
    assert_rows_equal(encoded_df, expected.items())
