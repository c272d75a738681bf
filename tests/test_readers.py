"""Tests for reading CSV and Parquet directory trees. Files with malformed quoting are synthetic."""

import csv
import gzip
import io
import random
from functools import partial
from itertools import islice, permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException

from rowrinse.sinks.writers import write_parquet, write_partitioned
from rowrinse.sources import csv_dialect
from rowrinse.sources.csv_dialect import Dialect
from rowrinse.sources.csv_trees import read_csv
from rowrinse.sources.readers import read_parquet, read_source, read_stage
from tests.support import (
    assert_rows_equal,
    measure_max_task_share,
    get_query_plan,
    table,
    write_files,
)

EDGE_CASE_FRAGMENTS = [
    "007",
    " ",
    ",",
    '"',
    "\\",
    "\r",
    "\n",
    "\r\n",
    "😀",
    "#",
    "\t",
    "\x00",
    "NULL",
    "\uffff",
]


def generate_edge_case_rows(n_rows: int) -> list[tuple]:
    rng = random.Random(n_rows)
    return [
        tuple(
            "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.choice([0, 1, 1, 3, 9])))
            or None
            for _ in "abc"
        )
        for _ in range(n_rows)
    ]


def format_csv(rows: list[tuple], line_end: str) -> str:
    lines = []
    for row in [("a", "b", "c"), *rows]:
        csv.writer(buffer := io.StringIO()).writerow(row)
        lines.append(buffer.getvalue().removesuffix("\r\n") + line_end)
    return "".join(lines)


@pytest.fixture(
    params=[{}, {"large_file_bytes": 0, "range_bytes": 2000}, {"directAccess": False}],
    ids=["whole", "in ranges", "fetched by Spark"],
)
def read(spark, request):
    """Return a CSV reader for each file access mode: whole file, byte ranges, or via Spark."""
    return partial(read_csv, spark, **request.param)


class TestCsvTrees:
    def test_reads_recursively_without_partition_discovery(self, read, tmp_path):
        files = {"a.csv": "n\n01\n", "x/k=v/b [1] %20.csv": "n\n02"}
        files |= {"x/only a header": "n\n", "empty": "", "blank": "\n"}
        df = read(write_files(tmp_path, files))
        assert df.dtypes == [("n", "string")]
        assert_rows_equal(df, [("01",), ("02",)])
        assert_rows_equal(read(str(tmp_path / "a.csv")), [("01",)])

    def test_matches_columns_by_name_when_headers_differ(self, read, tmp_path):
        files = {"1": "a,b.c\na1,b1\na2,b2\n", "{2}*": "b.c,a\nb3,a3\n"}
        files["3"] = '\ufeff\n"d",a\nd4,a4\n'
        df = read(write_files(tmp_path, files))
        assert df.columns == ["a", "b.c", "d"]
        expected = [
            ("a1", "b1", None),
            ("a2", "b2", None),
            ("a3", "b3", None),
            ("a4", None, "d4"),
        ]
        assert_rows_equal(df, expected)

    def test_preserves_values_across_line_endings_and_compression(self, read, tmp_path):
        rows = generate_edge_case_rows(300)
        root = write_files(
            tmp_path, {"lf": format_csv(rows, "\n"), "crlf": format_csv(rows, "\r\n")}
        )
        (tmp_path / "packed.csv.gz").write_bytes(
            gzip.compress(format_csv(rows, "\r\n").encode())
        )
        assert_rows_equal(read(root), rows * 3)

    def test_keeps_columns_with_empty_duplicate_or_multiline_names(
        self, read, tmp_path
    ):
        root = write_files(
            tmp_path, {"1": ",a,a\n1,2,3\n", "2": 'b,"two\nlines"\n4,5\n'}
        )
        df = read(root)
        assert df.columns == ["b", "two\nlines", "_c0", "a1", "a2"]
        assert_rows_equal(
            df, [("4", "5", None, None, None), (None, None, "1", "2", "3")]
        )

    def test_supports_carriage_return_line_endings(self, read, tmp_path):
        root = write_files(tmp_path, {"1": "a,b\r1,2\r", "2": "a,b\r3,4\r5,6"})
        assert_rows_equal(read(root), [("1", "2"), ("3", "4"), ("5", "6")])

    @pytest.mark.parametrize("body", ["\r\n", " \na,b\n1,2\n"])
    def test_rejects_directory_without_header(self, read, tmp_path, body):
        with pytest.raises(ValueError, match="a header"):
            read(write_files(tmp_path, {"a.csv": body}))

    def test_supports_mixed_line_endings_within_file(self, read, tmp_path):
        files = {
            "1": "a,b\r\n1,2\n3,4\n",
            "2": "a,b\n1,2\r\n3,4\r\n",
            "3": "a,b\r1,2\n\r3,4",
        }
        assert_rows_equal(
            read(write_files(tmp_path, files)), [("1", "2"), ("3", "4")] * 3
        )

    @pytest.mark.parametrize(
        "fault", ["1,2,3\n", '1,"open\n2,x\n', '1,"open\n2,"x"\n3,y\n']
    )
    def test_raises_on_malformed_records(self, read, tmp_path, fault):
        files = {
            "sound.csv": "a,b\n1,2\n",
            "faulty.csv": "a,b\n" + "0,0\n" * 1000 + fault,
        }
        with pytest.raises(PythonException, match="faulty.csv has"):
            read(write_files(tmp_path, files)).collect()


def test_matches_columns_by_name_across_many_distinct_headers(spark, tmp_path):
    headers = [",".join(columns) for columns in islice(permutations("abcdef"), 250)]
    df = read_csv(
        spark, write_files(tmp_path, {x: f"{x}\n{x.upper()}\n" for x in headers})
    )
    assert_rows_equal(df.select(*"abcdef"), [tuple("ABCDEF")] * 250)


def test_detects_missing_header_from_first_line(spark, tmp_path):
    root = write_files(
        tmp_path, {"1.csv": "n,day\n1,x\n", "2.csv": "2,2024-01-05\n3,y\n"}
    )
    with pytest.raises(ValueError, match="2.csv seems to have no header"):
        read_csv(spark, root)
    assert read_csv(spark, root, header=True).columns == ["2", "2024-01-05", "n", "day"]


def test_header_parsing_reads_only_start_of_file(monkeypatch):
    class PositionTrackingStream(io.BytesIO):
        def close(self):
            positions.append(self.tell())

    positions = []
    file = PositionTrackingStream(b"a,b\n" + b"1,2\n" * 1_000_000)
    monkeypatch.setattr(csv_dialect, "open_file", lambda path: pa.PythonFile(file, "r"))
    assert Dialect().header({"path": "file:/large.csv"}) == ["a", "b"]
    assert max(positions) < 40_000


def test_merge_schema_disabled_matches_by_name_and_rejects_extra_columns(
    spark, tmp_path
):
    root = write_files(
        tmp_path, {"1.csv": 'a,b\r\n1,"x\r\ny"\r\n', "2.csv": "b,a\n2,1\n"}
    )
    assert_rows_equal(
        read_csv(spark, root, mergeSchema=False), [("1", "x\r\ny"), ("1", "2")]
    )
    with pytest.raises(ValueError, match="3.csv has columns that the schema lacks: c"):
        read_csv(spark, write_files(tmp_path, {"3.csv": "c\n3\n"}), mergeSchema=False)


@pytest.mark.parametrize(
    ("content", "options"),
    [
        ('a;b\né;"x""y"\n'.encode(), {"sep": ";"}),
        ('a,b\né,"x\\"y"\n'.encode(), {"escape": "\\"}),
        ('a,b\r\né,"x""y"\r\n'.encode(), {"multiLine": False}),
        ('a,b\né,"x""y"\n'.encode("latin-1"), {"encoding": "ISO-8859-1"}),
        ('é,"x""y"\n'.encode(), {"header": False, "schema": "a string, b string"}),
    ],
)
def test_passes_options_to_reader(spark, tmp_path, content, options):
    (tmp_path / "a.csv").write_bytes(content)
    df = read_source(spark, str(tmp_path), "CSV", **options)
    assert_rows_equal(df.select("a", "b"), [("é", 'x"y')])


@pytest.mark.parametrize(("line_end", "sep"), [("\n", ","), ("\r\n", ";"), ("\r", "|")])
def test_splits_large_file_across_tasks_and_preserves_rows(
    spark, tmp_path, line_end, sep
):
    rows = [
        *generate_edge_case_rows(400),
        ("spans", 'a line, ""quoted""\n\n' * 200, "blocks"),
        (None,) * 3,
    ]
    irregular_lines = f'{line_end}short{line_end}1,12" pipe,x{line_end}'
    files = {
        "huge [1].csv": "\ufeff"
        + format_csv(rows, line_end).replace(line_end, irregular_lines, 1)
    }
    files |= {
        "large.csv": format_csv(rows[:99], line_end),
        "small.csv": format_csv(rows[:5], line_end),
    }
    root = write_files(
        tmp_path, {name: text.replace(",", sep) for name, text in files.items()}
    )
    actual_df = read_csv(spark, root, large_file_bytes=1000, range_bytes=700, sep=sep)
    rows += [("short", None, None), ("1", '12" pipe', "x"), *rows[:99], *rows[:5]]
    assert_rows_equal(
        actual_df,
        [[value and value.replace(",", sep) for value in row] for row in rows],
    )
    assert measure_max_task_share(actual_df) < 0.3


@settings(max_examples=500)
@given(
    st.lists(
        st.sampled_from(
            ["é", ",", "\n", "\r", "\r\n", '"', ',"x\r\n""y"\n', "\ufeff", "\0"]
        )
    ),
    st.sampled_from(["a,b,c,d\n", '\ufeff"a,\n",b,c,d\r\n', "\n\r\n\na,b,c,d\r"]),
    st.integers(1, 12),
)
def test_byte_range_reads_match_whole_file_read(fragments, header, range_bytes):
    file = {"path": "a.csv", "content": (header + "".join(fragments)).encode()}
    dialect = Dialect()
    ranges, in_quotes = [], False
    for start in range(0, len(file["content"]), range_bytes):
        ranges.append(
            {**file, "start": start, "end": start + range_bytes, "in_quotes": in_quotes}
        )
        in_quotes = dialect.quote_states(ranges[-1])[in_quotes]

    def try_read(splits):
        columns = dialect.header(file)
        try:
            batches = [
                batch for split in splits for batch in dialect.read(split, columns, ())
            ]
        except ValueError:
            return "refused"
        return [row for batch in batches for row in batch.to_pylist()]

    assert try_read(ranges) == try_read([file])


def test_reads_parquet_recursively_and_merges_schemas_by_name(spark, tmp_path):
    write_parquet(
        table("a int, b array<string>", (1, ["x", None])), str(tmp_path / "k=v")
    )
    write_parquet(table("c binary, a int", (b"", 2)), str(tmp_path / "y" / "z"))
    df = read_parquet(spark, str(tmp_path))
    assert sorted(df.columns) == ["a", "b", "c"]
    assert_rows_equal(
        df.select("a", "b", "c"), [(1, ["x", None], None), (2, None, b"")]
    )


def test_read_stage_preserves_partition_column_types_and_order(spark, tmp_path):
    df = table(
        "id bigint, code string, n int", (1, "007", 1), (2, "a/b=%", 2), (None, None, 3)
    )
    write_partitioned(df, str(tmp_path), ["id", "code"])
    stage_df = read_stage(spark, str(tmp_path))
    assert stage_df.dtypes == df.dtypes
    assert_rows_equal(stage_df, df)
    assert "PartitionFilters: [isnotnull(id" in get_query_plan(
        stage_df.filter("id = 1")
    )


def test_read_stage_infers_partition_columns_of_external_data(spark, tmp_path):
    write_parquet(table("n int", (1,)), str(tmp_path / "g=0"))
    assert_rows_equal(read_stage(spark, str(tmp_path)).select("n", "g"), [(1, 0)])


def test_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="json"):
        read_source(spark, str(tmp_path), "json")
