"""Strict extraction and salvage of landing files. All malformed files here are synthetic."""

import json
from functools import partial

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowrinse.session import scoped_settings
from rowrinse.sources import landing, queries
from rowrinse.sources.readers import read_stage
from rowrinse.sources.salvage import salvage_files
from rowrinse.tables import REQUIRED_COLUMNS, TEXT_COLUMNS, read_table
from tests.plain import CsvFile
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    measure_max_task_share,
    get_query_plan,
    read_table_rows,
    table,
    write_files,
)

KEY_HEADER = "acct_num,ssn,gender"
CSV_FRAGMENTS = [
    "1,2,F\n",
    '"a""b",",\n",\r\n',
    f"{KEY_HEADER}\n",
    '""',
    '"',
    ",",
    "\n",
    "\r",
    "x",
]


def make_files_df(*bodies: str):
    return table(
        "rel_path string, body string",
        *[(str(i), body) for i, body in enumerate(bodies)],
    )


def parse_landing_files(data_dir: str) -> dict[str, CsvFile]:
    files = read_table_rows(data_dir, "landing_files")
    return {file["rel_path"]: CsvFile.parse(file["body"]) for file in files}


def sound_records(files: dict[str, CsvFile]) -> list[tuple]:
    return [
        (path, *record)
        for path, file in files.items()
        for record in file.sound_records()
    ]


def faults(files: dict[str, CsvFile]) -> list[tuple]:
    return [(path, *error) for path, file in files.items() for error in file.faults()]


def test_stages_valid_records_and_reports_counts(spark, data_dir, tmp_path):
    files = parse_landing_files(data_dir)
    assert_rows_equal(
        queries.scan_csv_by_header(spark, data_dir, str(tmp_path)), sound_records(files)
    )
    file_stats = [file.ledger_line() for file in files.values()]
    assert json.loads((tmp_path / "report.json").read_text()) == {
        "files_loaded": sum(status == "loaded" for status, _, _ in file_stats),
        "files_refused": sum(status == "refused" for status, _, _ in file_stats),
        "records_staged": sum(staged for _, staged, _ in file_stats),
        "records_skipped": sum(skipped for _, _, skipped in file_stats),
    }


def test_quarantines_malformed_input_and_stages_valid_records(
    spark, data_dir, tmp_path
):
    files = parse_landing_files(data_dir)
    assert_rows_equal(
        queries.csv_malformed_quarantine(spark, data_dir, str(tmp_path)), faults(files)
    )
    assert_rows_equal(
        read_stage(spark, str(tmp_path / "extracted")), sound_records(files)
    )


def test_detects_schema_drift_from_header_only(spark, data_dir):
    def detect_drift(header: list[str]) -> tuple:
        columns = list(dict.fromkeys(header))
        known_columns = [name for name in columns if name in TEXT_COLUMNS]
        return (
            [name for name in TEXT_COLUMNS if name not in columns],
            [name for name in columns if name not in TEXT_COLUMNS],
            columns != header,
            known_columns != sorted(known_columns, key=TEXT_COLUMNS.index),
            set(REQUIRED_COLUMNS) <= set(columns),
        )

    expected = [
        (path, *detect_drift(file.header))
        for path, file in parse_landing_files(data_dir).items()
    ]
    assert_rows_equal(queries.landing_schema_drift(spark, data_dir), expected)


@given(st.randoms(use_true_random=True))
def test_matches_reference_parser_on_random_input(rng):
    headers = [f"{KEY_HEADER}\n"] * 3 + [""]
    bodies = [
        rng.choice(headers) + "".join(rng.choices(CSV_FRAGMENTS, k=rng.randrange(7)))
        for _ in range(1000)
    ]
    files = {str(i): CsvFile.parse(body) for i, body in enumerate(bodies)}
    inspected_df = landing.inspect_files(make_files_df(*bodies))
    assert_rows_equal(landing.sound_records(inspected_df), sound_records(files))
    assert_rows_equal(landing.faults(inspected_df).drop("raw_text"), faults(files))


def test_parse_errors_preserve_raw_text():
    inspected_df = landing.inspect_files(
        make_files_df(f'{KEY_HEADER}\r\n"a\nb",c\r\n', 'stray"\n')
    )
    assert_rows_equal(
        landing.faults(inspected_df).select("raw_text"), [('"a\nb",c',), ('stray"\n',)]
    )


def test_small_files_are_scanned_once_without_shuffle_or_python_udfs(spark, small_dir):
    plans = []
    for inspected_df in landing.inspect_by_length(
        read_table(spark, small_dir, "landing_files")
    ):
        plans.append(get_query_plan(inspected_df))
        inspected_df.collect()
    (plan,) = plans
    assert (
        plan.count("FileScan") == 1 and "Python" not in plan and "Exchange" not in plan
    )


def test_large_and_small_files_are_written_to_same_outputs(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(landing, "LONG_FILE_BYTES", 100)
    files_df = make_files_df(
        f"{KEY_HEADER}\n1,2,F\nshort\n",
        f"{KEY_HEADER}\n" + "1,2,F\n" * 9_000 + "short\n",
    )
    stage_path = str(tmp_path / "stage")
    quarantine_path = str(tmp_path / "quarantine")
    assert landing.extract_files(files_df, stage_path, quarantine_path) == (
        2,
        0,
        9_001,
        2,
    )
    assert [
        read_stage(spark, path).count() for path in (stage_path, quarantine_path)
    ] == [9_001, 2]
    assert len(list(tmp_path.glob("*/_SUCCESS"))) == 2


@pytest.mark.parametrize(
    ("read", "ending"),
    [(partial(landing.inspect_files, spread=True), ""), (salvage_files, '"cut')],
)
def test_single_large_file_is_parsed_in_parallel(spark, read, ending):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        records_df = read(
            make_files_df(f"{KEY_HEADER}\n" + "1,2,F\n" * 60_000 + ending)
        )
        assert measure_max_task_share(records_df) < 0.3


def test_reads_directory_tree_with_relative_paths(spark, tmp_path):
    files = {"a.csv": "\ufeffé\r\n", "x y/k=v/100% +%41.csv": "b"}
    files_df = landing.read_landing_tree(spark, write_files(tmp_path / "in box", files))
    assert_rows_equal(files_df.select("rel_path", "body"), files.items())


class TestSalvage:
    @pytest.mark.parametrize(
        ("body", "expected"),
        [
            (
                f'{KEY_HEADER},memo\n1,2,F,12" pipe\n3,4,M,"a,\nb"\n',
                [(["stray_quote"], "1", '12" pipe'), ([], "3", "a,\nb")],
            ),
            (
                f'{KEY_HEADER},memo\n1,2,F,"open\n3,4,M,6"\n5,6,F,x"y\n',
                [
                    (["stray_quote"], *row)
                    for row in [("1", '"open'), ("3", '6"'), ("5", 'x"y')]
                ],
            ),
            (
                f'{KEY_HEADER},memo\n1,2,F,ok\n3,4,M,"cut',
                [([], "1", "ok"), (["cut_off"], "3", None)],
            ),
            (
                'memo;gender;ssn;acct_num\r\n"a;b";F;2;1\r\n1,5;M;4;3\r\n',
                [(["other_delimiter"], "1", "a;b"), (["other_delimiter"], "3", "1,5")],
            ),
            ("acct_num|ssn|gender\n1|2|F", [(["other_delimiter"], "1", None)]),
            (f"{KEY_HEADER}\n1,2,F\ntoo short\n", []),
        ],
    )
    def test_recovers_records_and_lists_applied_repairs(self, body, expected):
        assert_rows_equal(
            salvage_files(make_files_df(body)).select("repairs", "acct_num", "memo"),
            expected,
        )

    def test_records_with_ambiguous_fields_are_not_salvaged(self):
        ambiguous_lines = ['1,2,F,x"y', '1,"900-0']
        result_df = salvage_files(
            make_files_df("\n".join([KEY_HEADER, *ambiguous_lines]))
        )
        assert_rows_equal(
            result_df.select("salvaged", "ssn", "raw_text"),
            [(False, None, x) for x in ambiguous_lines],
        )

    def test_only_rejected_files_are_salvaged(self, spark, data_dir):
        files = parse_landing_files(data_dir)
        records = queries.csv_salvage_broken_files(spark, data_dir).collect()
        assert all(files[record.rel_path].file_fault() for record in records)
        assert len({(record.rel_path, record.record_no) for record in records}) == len(
            records
        )

    def test_recovers_most_records_from_typical_malformed_files(
        self, spark, medium_dir
    ):
        records = queries.csv_salvage_broken_files(spark, medium_dir).collect()
        assert sum(record.salvaged for record in records) > 0.97 * len(records)
