"""Tests for writers, timestamped snapshots and keyed table upserts."""

import csv
import math
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, least, lit, raise_error

from rowrinse import storage
from rowrinse.operators import versions
from rowrinse.sinks import snapshots, writers
from rowrinse.sinks.keyed_table import KeyedTable
from rowrinse.sinks.writers import (
    replace_partitions,
    write_csv,
    write_partitioned,
    write_table,
)
from rowrinse.sources.readers import read_stage, read_typed
from tests.support import (
    assert_rows_equal,
    read_files_recursively,
    write_uncommitted_output,
    incompressible_text,
    get_query_plan,
    count_scanned_rows,
    measure_shuffle_bytes,
    table,
    write_files,
)

SAMPLE_TIMESTAMP = datetime(2024, 11, 3, 9, 30, 0, 123456)

VALUES_BY_TYPE = {
    "string": [' a,"b"\\\r\n\x00', "NULL"],
    "bigint": [-(2**63), 0],
    "boolean": [True, False],
    "double": [math.nan, 1e-300],
    "float": [-math.inf, 0.5],
    "decimal(38,18)": [Decimal("1e-18"), Decimal("-12.5")],
    "date": [date(1, 1, 1), date(1582, 10, 10)],
    "timestamp": [
        SAMPLE_TIMESTAMP.replace(hour=hour, tzinfo=timezone.utc) for hour in (8, 9)
    ],
    "timestamp_ntz": [SAMPLE_TIMESTAMP, datetime(2024, 3, 10, 2, 30)],
    "binary": [b"\x00\xff", b"x" * 100],
    "array<string>": [[], [None, "", '"']],
    "array<double>": [[math.nan], [math.inf, None]],
    "map<int,binary>": [[], [(1, b""), (2, None)]],
    "struct<at:timestamp_ntz,note:string>": [(None, None), (SAMPLE_TIMESTAMP, "")],
}


def make_numbers_df(*values: int):
    return table("n int", *[(value,) for value in values])


@pytest.mark.parametrize("file_format", ["CSV", "Parquet"])
def test_overwrite_round_trips_all_types_and_removes_stale_files(
    spark, tmp_path, file_format
):
    ddl = ", ".join(
        f"`c.{index}` {type_name}" for index, type_name in enumerate(VALUES_BY_TYPE)
    )
    df = table(ddl, *zip(*VALUES_BY_TYPE.values()), (None,) * len(VALUES_BY_TYPE))
    target = write_files(tmp_path, {"older/part.csv": "stale\n1\n"})
    for _ in range(2):
        write_table(df, target, file_format)
    assert_rows_equal(read_typed(spark, target, file_format, df.schema), df)
    assert not (tmp_path / "older").exists()


def test_csv_output_round_trips_through_standard_parser(tmp_path):
    values = [
        " padded ",
        "a,b",
        'say "x"',
        "back\\",
        '\\"',
        "a\r\nb",
        "\r",
        "#hash",
        "é😀",
        "",
    ]
    write_csv(table("v string", *[(value,) for value in values]), str(tmp_path))
    actual = []
    for part_file in tmp_path.glob("part-*"):
        with part_file.open(newline="", encoding="utf-8") as file:
            actual += [row["v"] for row in csv.DictReader(file, strict=True)]
    assert sorted(actual) == sorted(values)


def test_replace_partitions_leaves_other_partitions_unchanged(spark, tmp_path):
    write_partitioned(
        table("n int, k string", (1, "a"), (2, "b")), str(tmp_path), ["k"]
    )
    files_before = read_files_recursively(tmp_path / "k=a")
    replace_partitions(table("n int, k string", (3, "b")), str(tmp_path), ["k"])
    assert read_files_recursively(tmp_path / "k=a") == files_before
    assert_rows_equal(read_stage(spark, str(tmp_path)), [(1, "a"), (3, "b")])


class TestSnapshots:
    def test_timestamp_is_month_first_and_utc(self):
        tokyo_time = datetime(
            2025, 4, 30, 22, 5, 9, tzinfo=timezone(timedelta(hours=9))
        )
        assert snapshots.run_stamp(datetime(2025, 4, 30, 13, 5, 9)) == "043025_130509"
        assert snapshots.run_stamp(tokyo_time) == "043025_130509"
        assert snapshots.parse_stamp("043025_130509") == tokyo_time
        assert snapshots.parse_stamp("010199_000000").year == 2099

    @pytest.mark.parametrize(
        "name", ["latest", "133025_130509", "43025_130509", "043025_130509.x"]
    )
    def test_invalid_timestamp_parses_to_none(self, name):
        assert snapshots.parse_stamp(name) is None

    def test_run_overwrites_only_its_own_snapshot(self, tmp_path):
        snapshots.publish_snapshot(
            make_numbers_df(1), str(tmp_path), datetime(2024, 12, 31)
        )
        files_before = read_files_recursively(tmp_path)
        for df in (make_numbers_df(2), make_numbers_df(3)):
            snapshot_df = snapshots.publish_snapshot(
                df, str(tmp_path), datetime(2025, 1, 1)
            )
        assert_rows_equal(snapshot_df, [(3,)])
        assert read_files_recursively(tmp_path / "123124_000000") == files_before

    def test_reads_latest_committed_snapshot_by_timestamp(self, spark, tmp_path):
        root = write_files(tmp_path, {"zz_copy/_SUCCESS": ""})
        write_uncommitted_output(make_numbers_df(3), tmp_path / "060125_000000")
        with pytest.raises(FileNotFoundError):
            snapshots.read_latest_snapshot(spark, root)
        snapshots.publish_snapshot(make_numbers_df(2), root, datetime(2025, 1, 1))
        snapshots.publish_snapshot(make_numbers_df(1), root, datetime(2024, 12, 31))
        assert_rows_equal(
            snapshots.read_latest_snapshot(spark, root), [(2, "010125_000000")]
        )


class TestKeyedTable:
    SCHEMA = "k int, version int, v string"

    @pytest.mark.parametrize(
        ("max_change_share", "rewrites"), [(0, True), (100, False)]
    )
    def test_latest_version_replaces_entire_row(
        self, spark, tmp_path, max_change_share, rewrites
    ):
        keyed_table = KeyedTable(
            spark, str(tmp_path), ["k"], ["version"], max_change_share
        )
        first_df = table(
            self.SCHEMA, (1, 1, "old"), (2, 5, "kept"), (2, 4, "lost"), (4, 1, "alone")
        )
        second_df = table(self.SCHEMA, (1, 2, None), (2, 1, "late"), (3, 1, "new"))
        for batch_df in (first_df, second_df, first_df.filter("k < 4")):
            keyed_table.merge(batch_df)
        assert_rows_equal(
            keyed_table.read(),
            [(1, 2, None), (2, 5, "kept"), (3, 1, "new"), (4, 1, "alone")],
        )
        assert (tmp_path / "0000000003" / "rewritten").exists() == rewrites

    @pytest.mark.parametrize(("max_change_share", "n_written"), [(0, 2), (100, 1)])
    def test_small_merge_affects_one_bucket(
        self, spark, tmp_path, max_change_share, n_written
    ):
        keyed_table = KeyedTable(
            spark, str(tmp_path), ["k"], ["version"], max_change_share
        )
        rows = [(k, 1, "old") for k in range(100)]
        keyed_table.merge(table(self.SCHEMA, *rows))
        keyed_table.merge(table(self.SCHEMA, (0, 2, "new")))
        assert_rows_equal(keyed_table.read(), [(0, 2, "new"), *rows[1:]])
        assert len(list(tmp_path.glob("0000000002/**/*.parquet"))) == n_written
        shuffle_subplan = get_query_plan(keyed_table.read()).partition("Exchange")[2]
        assert f"({2 if max_change_share else 0} paths)" in shuffle_subplan

    def test_merge_does_not_reshuffle_existing_or_duplicate_rows(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
        df = spark.range(3000).withColumns(
            {"version": lit(1), "v": incompressible_text("id")}
        )
        baseline_bytes = measure_shuffle_bytes(
            lambda: keyed_table.merge(df.filter("id < 2000"))
        )
        assert (
            measure_shuffle_bytes(lambda: keyed_table.merge(df.filter("id >= 2000")))
            < 0.7 * baseline_bytes
        )
        assert (
            measure_shuffle_bytes(lambda: keyed_table.merge(df.filter("id < 2000")))
            < 0.2 * baseline_bytes
        )
        assert_rows_equal(keyed_table.read(), df)

    def test_large_batch_of_new_keys_scans_rows_at_most_twice(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versions, "SLOT_WORDS", 64)
        keyed_table = KeyedTable(spark, str(tmp_path), ["id"], ["version"])
        df = spark.range(3000).withColumns(
            {"version": lit(1), "v": incompressible_text("id")}
        )
        keyed_table.merge(df.filter("id < 2000"))
        batch_df = table(df.schema.toDDL(), *df.filter("id >= 2000").collect())
        assert (
            3000
            < count_scanned_rows(lambda: keyed_table.merge(batch_df))
            <= 2 * 3000 + 3 * 64
        )
        assert_rows_equal(keyed_table.read(), df)

    @pytest.mark.parametrize(
        "winners", [[], [(0, 2, "c")], [(0, 3, None)], [(100, None, None)]]
    )
    def test_rewrites_bucket_only_on_insert_or_update(self, spark, tmp_path, winners):
        def get_bucket_dirs():
            return {file.rpartition("/")[0] for file in keyed_table.read().inputFiles()}

        keyed_table = KeyedTable(
            spark, str(tmp_path), ["k"], ["version"], max_change_share=0
        )
        rows = [(k, 2, "b") for k in range(100)]
        superseded_rows = [
            (k, *rest) for k in range(50) for rest in ((1, "z"), (2, None), (None, "z"))
        ]
        keyed_table.merge(table(self.SCHEMA, *rows))
        dirs_before = get_bucket_dirs()
        keyed_table.merge(table(self.SCHEMA, *rows, *rows, *superseded_rows, *winners))
        keyed_table.merge(table(self.SCHEMA))
        assert_rows_equal(
            keyed_table.read(), {row[0]: row for row in rows + winners}.values()
        )
        assert (
            len(get_bucket_dirs() - dirs_before)
            == len(dirs_before - get_bucket_dirs())
            == len(winners)
        )

    def test_duplicate_batch_compacts_pending_changes(self, spark, tmp_path):
        rows = [(k, 2, "b") for k in range(100)]
        pending_rows = [(0, 3, "won"), *[(k, 1, "lost") for k in range(1, 100)]]
        for batch, max_change_share in ((rows, 0), (pending_rows, 100), (rows, 0)):
            keyed_table = KeyedTable(
                spark, str(tmp_path), ["k"], ["version"], max_change_share
            )
            keyed_table.merge(table(self.SCHEMA, *batch))
        assert_rows_equal(keyed_table.read_versions(), [pending_rows[0], *rows[1:]])

    def test_large_batch_skewed_by_hot_key_rewrites_one_bucket(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["id"])
        df = spark.range(4000).withColumn("v", incompressible_text("id"))
        keyed_table.merge(df.filter("id < 2000").withColumn("k", col("id")))
        keyed_table.merge(
            df.filter("id >= 2000").withColumn("k", least("id", lit(2050)))
        )
        assert len(list(tmp_path.glob("0000000002/rewritten/key_bucket=*"))) == 1
        assert_rows_equal(
            keyed_table.read().select("k", "id"),
            [*[(k, k) for k in range(2050)], (2050, 3999)],
        )

    def test_rewrite_is_correct_with_hash_slot_collisions(
        self, spark, tmp_path, monkeypatch
    ):
        monkeypatch.setattr(versions, "SLOT_WORDS", 1)
        first_batch = [(k, 2, "b") for k in range(600)]
        pending_batch = [(k, 3, "pending") for k in range(0, 700, 50)]
        last_batch = [
            *first_batch[:300],
            *[(k, k % 4, v) for k in range(500, 800) for v in "aac"],
        ]
        for rows, max_change_share in (
            (first_batch, 0),
            (pending_batch, 100),
            (last_batch, 0),
        ):
            keyed_table = KeyedTable(
                spark, str(tmp_path), ["k"], ["version"], max_change_share
            )
            keyed_table.merge(table(self.SCHEMA, *rows))
        assert_rows_equal(
            keyed_table.read(),
            {
                row[0]: row for row in sorted(first_batch + pending_batch + last_batch)
            }.values(),
        )

    def test_detects_change_when_value_and_null_swap_positions(self, spark, tmp_path):
        schema = "k int, a string, b string, s struct<x: int, y: int>, list array<int>"
        old_rows = [
            (1, None, "v", None, []),
            (2, "", "", (None, 1), []),
            (3, "", "", None, [None, 1]),
        ]
        new_rows = [
            (1, "v", None, None, []),
            (2, "", "", (1, None), []),
            (3, "", "", None, [1, None]),
        ]
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["a"], max_change_share=0)
        for rows in (old_rows, new_rows):
            keyed_table.merge(table(schema, *rows))
        assert_rows_equal(keyed_table.read(), new_rows)

    def test_rejects_wider_key_type(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["version"])
        keyed_table.merge(table(self.SCHEMA, (1, 1, "a")))
        with pytest.raises(ValueError, match="types"):
            keyed_table.merge(table("k bigint, version int, v string", (1, 2, "b")))
        assert_rows_equal(keyed_table.read(), [(1, 1, "a")])

    def test_accepts_narrower_key_type_and_rejects_extra_column(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["version"])
        keyed_table.merge(
            table("k bigint, version int, v string", *[(k, 1, "a") for k in range(9)])
        )
        updates_df = table(self.SCHEMA, *[(k, 2, "b") for k in range(9)])
        keyed_table.merge(updates_df)
        with pytest.raises(PySparkException):
            keyed_table.merge(updates_df.withColumn("memo", lit("new")))
        assert_rows_equal(keyed_table.read(), updates_df)

    def test_interrupted_merge_leaves_table_unchanged(self, spark, tmp_path):
        keyed_table = KeyedTable(spark, str(tmp_path), ["k"], ["version"])
        keyed_table.merge(table(self.SCHEMA, (1, 1, "a")))
        updates_df = table(self.SCHEMA, (1, 2, "b"))
        with pytest.raises(PySparkException):
            keyed_table.merge(
                updates_df.withColumn("v", raise_error("stopped").cast("string"))
            )
        write_uncommitted_output(updates_df, tmp_path / "0000000002" / "changes")
        assert_rows_equal(keyed_table.read(), [(1, 1, "a")])
        keyed_table.merge(updates_df)
        assert_rows_equal(keyed_table.read(), updates_df)


def test_table_swap_rolls_back_on_rename_failure(tmp_path, monkeypatch):
    def fail_on_draft_rename(spark, path, new_path):
        if storage.base_name(path) == "draft":
            raise OSError("refused on purpose")
        original_rename(spark, path, new_path)

    original_rename = storage.rename
    target = str(tmp_path / "out")
    writers.write_and_swap_table(table("n int", (1,)), target, "parquet")
    files_before = read_files_recursively(tmp_path)
    monkeypatch.setattr(storage, "rename", fail_on_draft_rename)
    with pytest.raises(OSError, match="on purpose"):
        writers.write_and_swap_table(table("n int", (2,)), target, "parquet")
    assert read_files_recursively(tmp_path) == files_before


def test_glob_characters_in_output_path_are_treated_literally(tmp_path):
    writers.write_parquet(table("n int", (1,)), str(tmp_path / "out1"))
    assert_rows_equal(
        writers.write_parquet(table("n int", (2,)), str(tmp_path / "out[1]")), [(2,)]
    )
