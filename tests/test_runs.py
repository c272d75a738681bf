"""Tests for jobs and end-to-end runs, including failure, retry and resume. All data is synthetic."""

from datetime import datetime
from functools import partial
from itertools import product
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from rowrinse.examples import distribute_card_functions
from rowrinse.plans import jobs, stages
from rowrinse.plans.runs import folder_name, run_configured, run_standard
from rowrinse.sinks.writers import write_parquet, write_table
from rowrinse.sources.readers import read_source, read_stage
from tests.support import (
    assert_rows_equal,
    make_transform_spec,
    read_files_recursively,
    table,
    write_files,
    write_spec,
)

RUN_TIME = datetime(2025, 4, 30, 13, 5, 9)
RAW_FILES = {
    "a.csv": 'acct_num,ssn,gender,memo\n01,9,F,"x\ny"\n02,9,M,\n  ,9,F,\n',
    "x/y/b.csv": "acct_num,ssn,gender,memo\n02,9,M,\n02,9,U,\n",
}
CLEANSED_ROWS = [("01", "9", 1, "x\ny"), ("02", "9", 0, None), ("02", "9", 0, None)]
SANITIZE_DATES_TRANSFORM = make_transform_spec("sanitize_dates", "dob")
SANITIZED_ROWS = [("1", "2023-02-31"), ("2", "0000-00-00"), ("2", "0000-00-00")]


def make_birth_dates_df():
    return table(
        "id string, dob string", ("1", "2023-02-31"), ("2", "soon"), ("2", "soon")
    )


@pytest.fixture(autouse=True)
def no_pauses(monkeypatch):
    monkeypatch.setattr(stages, "RETRY_PAUSES", [0] * len(stages.RETRY_PAUSES))


@pytest.fixture
def standard_run(spark, tmp_path):
    source = write_files(tmp_path / "raw", RAW_FILES)

    def run(run_time=RUN_TIME, **options):
        output_root = str(tmp_path / "out")
        stage_root = str(tmp_path / "stages")
        return run_standard(
            spark, source, output_root, run_time, stage_root=stage_root, **options
        )

    return run


def inject_job_failures(monkeypatch, job_name: str, n_failures: int) -> list:
    """Patch a job to fail on its first ``n_failures`` calls. Return the list of recorded calls."""
    job, calls = getattr(jobs, job_name), []

    def flaky_job(*args, **kwargs):
        calls.append(args)
        if len(calls) <= n_failures:
            raise OSError("the store is unreachable")
        return job(*args, **kwargs)

    monkeypatch.setattr(jobs, job_name, flaky_job)
    return calls


class TestJobs:
    def test_standard_jobs_chain_through_stages(self, spark, tmp_path):
        extracted_path, transformed_path, output_path = (
            str(tmp_path / name) for name in ("e", "t", "out")
        )
        assert (
            jobs.extract(
                spark, write_files(tmp_path / "raw", RAW_FILES), extracted_path
            ).count()
            == 5
        )
        jobs.transform(spark, extracted_path, transformed_path)
        stage_files = read_files_recursively(transformed_path)
        for _ in range(2):
            jobs.load(spark, transformed_path, output_path)
        assert_rows_equal(read_stage(spark, output_path), CLEANSED_ROWS)
        assert read_files_recursively(transformed_path) == stage_files

    def test_configured_jobs_chain_through_stages(self, spark, tmp_path):
        extracted_path = str(tmp_path / "e")
        transformed_path = str(tmp_path / "t")
        write_parquet(make_birth_dates_df(), str(tmp_path / "raw" / "deep"))
        spec = write_spec(
            tmp_path,
            [SANITIZE_DATES_TRANSFORM],
            sourceDataType="PARQUET",
            targetDataType="Csv",
        )
        jobs.extract_from_config(spark, spec, extracted_path)
        jobs.transform_from_config(spark, extracted_path, spec, transformed_path)
        jobs.load_from_config(spark, transformed_path, spec)
        assert_rows_equal(
            read_source(spark, str(tmp_path / "out"), "csv"), SANITIZED_ROWS
        )

    def test_unsupported_format_leaves_output_unchanged(self, spark, tmp_path):
        spec = write_spec(tmp_path, sourceDataType="json", targetDataType="xlsx")
        write_files(tmp_path, {"stage/older": "x", "out/older": "x"})
        files_before = read_files_recursively(tmp_path)
        with pytest.raises(ValueError, match="json"):
            jobs.extract_from_config(spark, spec, str(tmp_path / "stage"))
        with pytest.raises(ValueError, match="xlsx"):
            jobs.load_from_config(spark, str(tmp_path / "stage"), spec)
        assert read_files_recursively(tmp_path) == files_before

    @pytest.mark.parametrize("source", ["raw", "r*/*"])
    @pytest.mark.parametrize("output", ["raw", "raw/../raw/x", "."])
    def test_rejects_output_path_overlapping_input(
        self, spark, tmp_path, source, output
    ):
        files_before = read_files_recursively(write_files(tmp_path / "raw", RAW_FILES))
        with pytest.raises(ValueError, match="overlaps"):
            jobs.extract(spark, f"{tmp_path}/{source}", f"file://{tmp_path}/{output}")
        assert read_files_recursively(tmp_path) == files_before


class TestStandardRun:
    @pytest.mark.parametrize("staged", [True, False])
    def test_publishes_timestamped_snapshot(
        self, spark, tmp_path, standard_run, staged
    ):
        snapshot = standard_run(staged=staged)
        assert Path(snapshot) == tmp_path / "out" / "043025_130509"
        assert_rows_equal(read_stage(spark, snapshot), CLEANSED_ROWS)
        completed_stages = {
            marker.parent.name for marker in tmp_path.glob("stages/**/_SUCCESS")
        }
        assert completed_stages == ({"extracted", "transformed"} if staged else set())

    def test_rerun_rereads_source_and_overwrites_only_its_snapshot(
        self, spark, tmp_path, standard_run
    ):
        earlier_snapshot = standard_run(datetime(2024, 1, 1))
        files_before = read_files_recursively(earlier_snapshot)
        standard_run()
        write_files(tmp_path / "raw", {"c.csv": "acct_num,ssn,gender,memo\n03,9,F,\n"})
        assert_rows_equal(
            read_stage(spark, standard_run()), [*CLEANSED_ROWS, ("03", "9", 1, None)]
        )
        assert read_files_recursively(earlier_snapshot) == files_before

    def test_missing_column_fails_without_retry(
        self, tmp_path, standard_run, monkeypatch
    ):
        write_files(
            tmp_path / "raw", dict.fromkeys(RAW_FILES, "acct_num,gender\n1,F\n")
        )
        attempts = inject_job_failures(monkeypatch, "extract_dataset", 0)
        with pytest.raises(ValueError, match="ssn"):
            standard_run()
        assert len(attempts) == 1 and not (tmp_path / "out").exists()
        assert not list(tmp_path.rglob("*.parquet"))

    @pytest.mark.parametrize("staged", [True, False])
    @pytest.mark.parametrize("header", ["acct_num,social,gender", "acct_num,ssn,sex"])
    def test_fails_if_any_file_lacks_required_column(
        self, tmp_path, standard_run, header, staged
    ):
        write_files(tmp_path / "raw", {"odd.csv": f"{header}\n03,9,F\n"})
        with pytest.raises(ValueError, match="missing from .*odd.csv"):
            standard_run(staged=staged)
        assert not (tmp_path / "out").exists()

    def test_resumes_without_explicit_stage_root(self, spark, tmp_path, monkeypatch):
        paths = write_files(tmp_path / "raw", RAW_FILES), str(tmp_path / "out")
        extract_calls = inject_job_failures(monkeypatch, "extract_dataset", 0)
        run_standard(spark, *paths, RUN_TIME, until="extract")
        assert_rows_equal(
            read_stage(spark, run_standard(spark, *paths, RUN_TIME)), CLEANSED_ROWS
        )
        assert len(extract_calls) == 1

    def test_retries_stage_three_times(self, spark, standard_run, monkeypatch):
        inject_job_failures(monkeypatch, "transform_stage", 3)
        assert_rows_equal(read_stage(spark, standard_run()), CLEANSED_ROWS)

    @pytest.mark.parametrize(
        "failing", ["extract_dataset", "transform_stage", "load_dataset"]
    )
    def test_restart_skips_completed_stages(
        self, spark, tmp_path, standard_run, monkeypatch, failing
    ):
        calls_by_job = {
            name: inject_job_failures(monkeypatch, name, 4 if name == failing else 0)
            for name in ("extract_dataset", "transform_stage", "load_dataset")
        }
        with pytest.raises(OSError):
            standard_run()
        assert not (tmp_path / "out").exists()
        assert_rows_equal(read_stage(spark, standard_run()), CLEANSED_ROWS)
        assert all(
            len(calls) == (5 if name == failing else 1)
            for name, calls in calls_by_job.items()
        )

    def test_restart_overwrites_partially_written_stage(
        self, spark, tmp_path, standard_run
    ):
        standard_run(until="extract")
        (extracted_path,) = tmp_path.glob("stages/**/extracted")
        # Simulate a truncated file left by an interrupted job.
        write_files(extracted_path.parent, {"transformed/part-0.parquet": "PAR1"})
        assert_rows_equal(read_stage(spark, standard_run()), CLEANSED_ROWS)

    def test_stopping_early_requires_staged_run(self, standard_run):
        with pytest.raises(ValueError, match="unstaged"):
            standard_run(staged=False, until="extract")


class TestConfiguredRun:
    @pytest.mark.parametrize("staged", [True, False])
    @pytest.mark.parametrize(
        ("source", "target"), list(product(["csv", "PARQUET"], repeat=2))
    )
    def test_supports_all_source_and_target_format_pairs(
        self, spark, tmp_path, source, target, staged
    ):
        write_table(make_birth_dates_df(), str(tmp_path / "raw" / "x"), source)
        spec = write_spec(
            tmp_path,
            [SANITIZE_DATES_TRANSFORM],
            sourceDataType=source,
            targetDataType=target,
        )
        destination = run_configured(spark, spec, "ann", staged=staged)
        assert_rows_equal(
            read_source(spark, destination.location, target), SANITIZED_ROWS
        )

    def test_stages_under_user_prefix_and_supports_cleanse_first(self, spark, tmp_path):
        write_files(tmp_path / "raw", RAW_FILES)
        spec = write_spec(tmp_path, [make_transform_spec("upper_ascii", "memo")])
        run_configured(
            spark, spec, "ann", stage_root=str(tmp_path / "stages"), cleanse_first=True
        )
        output_df = read_stage(spark, str(tmp_path / "out"))
        assert_rows_equal(output_df, [("01", "9", 1, "X\nY"), *CLEANSED_ROWS[1:]])
        assert len(list(tmp_path.glob("stages/ann/*/*/_SUCCESS"))) == 2

    def test_unstaged_run_overwrites_destination_only_on_success(self, spark, tmp_path):
        distribute_card_functions(spark)
        transform_spec = make_transform_spec(
            "required_amount", "amt", udfFile="card_functions", returnType="double"
        )
        spec = write_spec(tmp_path, [transform_spec])
        for amount in (1, 2):
            write_files(tmp_path / "raw", {"a.csv": f"amt\n{amount}\n"})
            run_configured(spark, spec, "ann", staged=False)
        assert_rows_equal(read_stage(spark, str(tmp_path / "out")), [(2,)])
        files_before = read_files_recursively(
            write_files(tmp_path, {"raw/b.csv": "amt\nmuch\n"})
        )
        with pytest.raises(PythonException):
            run_configured(spark, spec, "ann", staged=False)
        assert files_before.items() <= read_files_recursively(tmp_path).items()
        assert_rows_equal(read_stage(spark, str(tmp_path / "out")), [(2,)])

    def test_does_not_resume_stages_from_different_spec(self, spark, tmp_path):
        write_files(tmp_path / "raw", {"a.csv": "dob\nsoon\n"})
        run = partial(
            run_configured,
            spark,
            user_prefix="ann",
            stage_root=str(tmp_path / "stages"),
        )
        run(write_spec(tmp_path, [SANITIZE_DATES_TRANSFORM]), until="transform")
        run(
            write_spec(tmp_path, [make_transform_spec("upper_ascii", "dob")]),
            resume=True,
        )
        assert_rows_equal(read_stage(spark, str(tmp_path / "out")), [("SOON",)])

    def test_validates_full_spec_before_accessing_source(self, spark, tmp_path):
        with pytest.raises(ValueError, match="targetDataType"):
            run_configured(spark, write_spec(tmp_path, targetDataType="orc"), "ann")

    @pytest.mark.parametrize("prefix", ["", ".", "..", "../x", "a/b", "a*", "s3://x"])
    def test_prefix_maps_to_single_path_segment(self, tmp_path, prefix):
        assert (tmp_path / folder_name(prefix)).resolve().parent == tmp_path


class TestRunInPlace:
    @pytest.fixture
    def run_into(self, spark, tmp_path):
        write_parquet(make_birth_dates_df(), str(tmp_path / "data" / "raw" / "deep"))

        def run(
            destination: str, transform_spec: dict = SANITIZE_DATES_TRANSFORM, **options
        ):
            spec = write_spec(
                tmp_path,
                [transform_spec],
                sourceLocation=str(tmp_path / "data" / "raw"),
                sourceDataType="parquet",
                destinationLocation=str(tmp_path / destination),
            )
            options.setdefault("stage_root", str(tmp_path / "stages"))
            output_dataset = run_configured(spark, spec, "ann", **options)
            return read_source(spark, output_dataset.location, "parquet")

        return run

    @pytest.mark.parametrize("destination", ["data/raw", "data/raw/deep/clean"])
    def test_rerun_is_idempotent(self, run_into, destination):
        for _ in range(2):
            assert_rows_equal(run_into(destination), SANITIZED_ROWS)

    def test_allows_destination_containing_source(self, run_into):
        assert_rows_equal(run_into("data"), SANITIZED_ROWS)

    def test_failed_or_unsafe_run_leaves_source_unchanged(
        self, spark, tmp_path, run_into
    ):
        distribute_card_functions(spark)
        files_before = read_files_recursively(tmp_path / "data")
        with pytest.raises(PythonException):
            run_into(
                "data/raw",
                make_transform_spec("required_amount", "dob", udfFile="card_functions"),
            )
        with pytest.raises(ValueError, match="part of the source"):
            run_into("data/raw/deep")
        with pytest.raises(ValueError, match="stage_root"):
            run_into("data/raw", stage_root=None)
        with pytest.raises(ValueError, match="overlaps"):
            run_into("data/raw", stage_root=str(tmp_path / "data" / "raw" / "stages"))
        assert read_files_recursively(tmp_path / "data") == files_before

    def test_interrupted_load_resumes_from_staged_data(
        self, tmp_path, run_into, monkeypatch
    ):
        inject_job_failures(monkeypatch, "load_dataset", 4)
        with pytest.raises(OSError):
            run_into("data/raw")
        write_parquet(make_birth_dates_df().limit(1), str(tmp_path / "data" / "raw"))
        assert_rows_equal(run_into("data/raw"), SANITIZED_ROWS)

    def test_rerun_uses_new_rows_and_spec_if_load_never_started(
        self, tmp_path, run_into
    ):
        run_into("data/raw", until="transform")
        write_parquet(
            table("id string, dob string", ("3", "new")),
            str(tmp_path / "data/raw/more"),
        )
        expected = [("1", "2023-02-31"), ("2", "SOON"), ("2", "SOON"), ("3", "NEW")]
        assert_rows_equal(
            run_into("data/raw", make_transform_spec("upper_ascii", "dob")), expected
        )

    def test_completes_interrupted_load_before_applying_new_spec(
        self, run_into, monkeypatch
    ):
        inject_job_failures(monkeypatch, "load_dataset", 4)
        with pytest.raises(OSError):
            run_into("data/raw", make_transform_spec("upper_ascii", "dob"))
        expected = [("0000-00-00", dob) for dob in ("2023-02-31", "SOON", "SOON")]
        assert_rows_equal(
            run_into("data/raw", make_transform_spec("sanitize_dates", "id")), expected
        )
