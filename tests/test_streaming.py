"""Tests for streaming jobs across batches, restarts and replays. All data is synthetic."""

import re
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from rowrinse.loads import deliveries
from rowrinse.sources.landing import read_landing_tree
from rowrinse.sources.readers import read_source
from rowrinse.streaming import bursts, current_tables, etl
from rowrinse.streaming.runtime import StreamRuntime, read_file_stream
from rowrinse.tables import SCHEMAS
from tests.support import (
    assert_rows_equal,
    make_transform_spec,
    get_query_plan,
    count_scanned_rows,
    table,
    write_files,
    write_spec,
)

KEY_SCHEMA = "acct_num string, ssn string, gender string"
LANDING_SCHEMA = (
    "acct_num string, ssn string, tenant_id bigint, landed_at timestamp_ntz"
)
START_TIME = datetime(2024, 3, 5)


class StreamingJob:
    """A streaming job with input, output and checkpoint directories. Each run restarts the query."""

    def __init__(self, base_dir: Path):
        self.inbox = str(base_dir / "raw")
        self.output = str(base_dir / "out")
        self.runtime = StreamRuntime(str(base_dir / "checkpoint"), state_partitions=2)
        Path(self.inbox).mkdir()

    def run(self, start: Callable, input_df: DataFrame | None = None):
        if input_df is not None:
            input_df.coalesce(1).write.mode("append").parquet(self.inbox)
        query = start(self.runtime)
        query.awaitTermination()
        return query

    def replay_last_batch(self, start: Callable) -> None:
        """Restart as if the query had failed after writing its last batch but before committing it."""
        commits_dir = Path(self.runtime.checkpoint, "commits")
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        for file in (last_commit, commits_dir / f".{last_commit.name}.crc"):
            file.unlink()
        assert self.run(start).lastProgress is not None


@pytest.fixture
def job(tmp_path) -> StreamingJob:
    return StreamingJob(tmp_path)


def make_landing_df(*rows: tuple[str, float]) -> DataFrame:
    return table(
        LANDING_SCHEMA,
        *[(account, "9", 1, START_TIME + timedelta(days)) for account, days in rows],
    )


def test_each_distinct_row_is_written_once(spark, job):
    start = partial(
        etl.start_cleanse, read_file_stream(spark, job.inbox, KEY_SCHEMA), job.output
    )
    job.run(
        start,
        table(KEY_SCHEMA, *[("1", "9", "F")] * 2, ("1", "9", None), (" ", "9", "F")),
    )
    job.run(start, table(KEY_SCHEMA, ("1", "9", "F"), ("1", "9", "")))
    job.replay_last_batch(start)
    job.run(start)
    assert_rows_equal(
        etl.read_cleansed(spark, job.output),
        [("1", "9", 1), ("1", "9", 0), ("1", "9", 0)],
    )


def test_deduplicates_before_shuffle_without_python_udfs(spark, job, monkeypatch):
    start = partial(
        etl.start_cleanse, read_file_stream(spark, job.inbox, KEY_SCHEMA), job.output
    )
    plans = []
    original_write = deliveries.write_partitioned

    def capture_plan_and_write(df, *args):
        plans.append(get_query_plan(df))
        original_write(df, *args)

    monkeypatch.setattr(deliveries, "write_partitioned", capture_plan_and_write)
    for _ in range(2):
        job.run(start, table(KEY_SCHEMA, *[("1", "9", "F")] * 50_000))
    assert etl.read_cleansed(spark, job.output).count() == 1 and len(plans) == 2
    for plan in plans:
        assert re.search(r"Exchange hashpartitioning.*\n.*Aggregate", plan)
        assert not re.search("Python|Arrow", plan)


def test_stream_leaves_session_config_unchanged(spark, job):
    original_conf = spark.conf.getAll
    job.run(
        partial(
            etl.start_cleanse,
            read_file_stream(spark, job.inbox, KEY_SCHEMA),
            job.output,
        )
    )
    assert spark.conf.getAll == original_conf


@pytest.mark.parametrize("target", ["csv", "parquet"])
def test_spec_transforms_each_input_row_once(spark, tmp_path, job, target):
    spec = write_spec(
        tmp_path, [make_transform_spec("upper_ascii", "a")], targetDataType=target
    )
    start = partial(etl.start_configured, spark, spec, "a string, b string")
    for name in ("1.csv", "x/2.csv"):
        write_files(Path(job.inbox), {name: 'a,b\nx," y\nz"\n'})
        job.run(start)
    job.replay_last_batch(start)
    assert_rows_equal(read_source(spark, job.output, target), [("X", " y\nz")] * 2)


def test_csv_stream_resolves_columns_by_name_and_preserves_values_like_batch(
    spark, tmp_path, job
):
    spec = write_spec(tmp_path, [make_transform_spec("sanitize_dates", "dob")])
    csv_contents = [
        'dob,memo\r\n"2024-01-05\r\n","x\r\ny"\r\n',
        "memo,dob\nz,2024-01-05\r\n",
    ]
    for index, content in enumerate(csv_contents):
        write_files(Path(job.inbox), {f"{index}.csv": content})
        job.run(partial(etl.start_configured, spark, spec, "dob string, memo string"))
    assert_rows_equal(
        spark.read.parquet(job.output), [("0000-00-00", "x\r\ny"), ("2024-01-05", "z")]
    )


def test_stage_and_ledger_are_consistent_after_replay(spark, job):
    output_paths = (f"{job.output}/stage", f"{job.output}/ledger")
    start = partial(
        etl.start_ingest,
        read_landing_tree(spark, job.inbox, as_stream=True),
        *output_paths,
    )
    content = "ssn,acct_num,gender\n9,1,F\nshort\n"
    for files in ({"a": content, "b": 'stray"'}, {"again/a": content}):
        write_files(Path(job.inbox), files)
        job.run(start)
    job.replay_last_batch(start)
    stage_df, ledger_df = etl.read_ingested(spark, *output_paths)
    assert_rows_equal(
        stage_df.select("rel_path", "acct_num"), [("a", "1"), ("again/a", "1")]
    )
    loaded_entries = [(path, "loaded", 1, 1) for path in ("a", "again/a")]
    assert_rows_equal(ledger_df, [*loaded_entries, ("b", "refused", 0, 0)])


def test_window_counts_include_late_rows_without_double_counting(spark, job):
    stream_df = read_file_stream(spark, job.inbox, SCHEMAS["raw_transactions"])
    start = partial(
        current_tables.start_quality_monitor, stream_df, job.output, window_days=2
    )
    job.run(start, make_landing_df(("1", 1), ("1", 300)))
    job.run(start, make_landing_df((" ", 0.5)))
    job.replay_last_batch(start)
    counts = {-1: (1, 1), 0: (2, 1), 1: (1, 0), 299: (1, 0), 300: (1, 0)}
    expected = [
        (1, START_TIME + timedelta(day), n, n_blank, n)
        for day, (n, n_blank) in counts.items()
    ]
    assert_rows_equal(current_tables.read_quality_counts(spark, job.output), expected)


def test_only_newer_version_reopens_closed_account(spark, job):
    schema = "acct_num string, updated_at int, record_id bigint, is_active boolean"
    stream_df = read_file_stream(spark, job.inbox, schema)
    start = partial(current_tables.start_account_upsert, stream_df, job.output)
    job.run(
        start, table(schema, ("a", 5, 1, False), ("b", 5, 2, False), ("c", 5, 3, True))
    )
    job.run(
        start, table(schema, ("a", 4, 9, True), ("b", 5, 4, None), ("c", 6, 0, False))
    )
    job.replay_last_batch(start)
    assert_rows_equal(
        current_tables.read_open_accounts(spark, job.output), [("b", 5, 4, None)]
    )


class TestBursts:
    @pytest.fixture
    def start(self, spark, job):
        stream_df = read_file_stream(spark, job.inbox, SCHEMAS["raw_transactions"])
        return partial(bursts.start_burst_collapse, stream_df, job.output)

    def test_burst_extends_across_restarts_and_is_evicted_from_state_once_written(
        self, spark, job, start
    ):
        just_past_gap = 21 + 1e-10
        job.run(start, make_landing_df(("1", 0), ("1", 0), ("1", 7)))
        job.run(start, make_landing_df(("1", 14), ("1", just_past_gap), ("2", 25)))
        columns = ["acct_num", "first_landed", "last_landed", "n_copies"]
        closed_df = spark.read.parquet(job.output).select(columns)
        assert_rows_equal(closed_df, [("1", START_TIME, START_TIME + timedelta(14), 4)])
        open_df = bursts.read_open_bursts(spark, job.runtime.checkpoint)
        assert_rows_equal(open_df.select("acct_num", "n_copies"), [("1", 1), ("2", 1)])

    def test_batch_that_closes_bursts_is_merged_once(self, spark, job, start):
        input_df = make_landing_df(*[(str(n), n / 10) for n in range(300)])
        assert 300 <= count_scanned_rows(lambda: job.run(start, input_df)) <= 3 * 300
        bursts_df = bursts.read_bursts(spark, job.output, job.runtime.checkpoint)
        assert bursts_df.count() == 300 and "Exchange" not in get_query_plan(bursts_df)

    def test_invalid_rows_close_no_bursts_and_state_accumulates_across_batches(
        self, spark, job, start
    ):
        job.run(start, table(LANDING_SCHEMA, ("1", "9", 1, None)))
        job.run(start, make_landing_df(("1", 0), ("1", 0), (" ", 100), (None, 100)))
        job.run(start, make_landing_df())
        job.run(start, make_landing_df(("1", 0.5), ("2", 0.5)))
        job.replay_last_batch(start)
        assert spark.read.parquet(job.output).isEmpty()
        open_df = bursts.read_open_bursts(spark, job.runtime.checkpoint)
        assert_rows_equal(open_df.select("acct_num", "n_copies"), [("1", 3), ("2", 1)])
        job.run(start, make_landing_df(("2", 7.5), ("3", 20)))
        closed_df = spark.read.parquet(job.output)
        assert closed_df.drop("batch").dtypes == open_df.dtypes
        assert_rows_equal(
            closed_df.select("acct_num", "n_copies"), [("1", 3), ("2", 2)]
        )

    def test_late_rows_extend_and_merge_already_written_bursts(self, spark, job, start):
        job.run(start, make_landing_df(("1", 0), ("2", 9)))
        job.run(start, make_landing_df(("1", 6), ("2", 20), ("3", 100)))
        job.run(start, make_landing_df(("2", 15), ("4", -30_000)))
        job.replay_last_batch(start)
        expected = [
            ("1", 0, 6, 2),
            ("2", 9, 20, 3),
            ("3", 100, 100, 1),
            ("4", -30_000, -30_000, 1),
        ]
        bursts_df = bursts.read_bursts(spark, job.output, job.runtime.checkpoint)
        assert_rows_equal(
            bursts_df.select("acct_num", "first_landed", "last_landed", "n_copies"),
            [
                (key, START_TIME + timedelta(first), START_TIME + timedelta(last), n)
                for key, first, last, n in expected
            ],
        )
