"""Tests for parsing specs, resolving their UDFs and applying their transforms."""

import subprocess
import sys
import uuid
from pathlib import Path
from zipfile import ZipFile

import pytest
import yaml
from pyspark.errors import PythonException

import rowrinse
from rowrinse.examples import load_example_rewrites, distribute_card_functions
from rowrinse.plans.jobs import build_spec_transform
from rowrinse.plans.packages import ship_package
from rowrinse.plans.spec import Dataset, Spec, SpecError, parse_return_type
from tests.support import assert_rows_equal, make_transform_spec, get_query_plan, table

DEFAULT_DATA_SOURCE = {
    "sourceLocation": "in",
    "sourceDataType": "CSV",
    "destinationLocation": "out",
    "targetDataType": "Parquet",
}


def make_spec(*entries: dict, **overrides) -> Spec:
    return Spec(
        yaml.safe_dump(
            {
                "dataSource": {**DEFAULT_DATA_SOURCE, **overrides},
                "transformSpecs": list(entries),
            }
        )
    )


@pytest.fixture(scope="module")
def package(spark, tmp_path_factory) -> str:
    """Distribute a zip with no ``__init__.py`` or directory entries and return its package name."""
    name = f"own_{uuid.uuid4().hex}"
    archive = tmp_path_factory.mktemp("package") / "own.zip"
    modules = {
        "marks": "MARK = '!'",
        "shout": "from .marks import MARK\ndef shout(value): return f'{value}{MARK}'",
        "same": "def same(value): return value",
        "explode": "def explode(value): raise RuntimeError('no good')",
        "constant": "constant = 7",
    }
    with ZipFile(archive, "w") as zip_file:
        for module, code in modules.items():
            zip_file.writestr(f"{name}/{module}.py", code)
    ship_package(spark, str(archive))
    return name


def test_formats_are_case_insensitive_and_unknown_keys_are_ignored():
    spec = make_spec(roleName="reader", owner="a@x.example", sourceOptions={"sep": ";"})
    assert spec.source == Dataset("in", "csv", {"sep": ";"})
    assert spec.destination == Dataset("out", "parquet")
    assert spec.owners == ("a@x.example",)


def test_parses_numeric_location_as_string():
    assert make_spec(sourceLocation=2025).source.location == "2025"


@pytest.mark.parametrize("key", DEFAULT_DATA_SOURCE)
@pytest.mark.parametrize("value", [None, "", ["csv"]])
def test_error_names_missing_or_invalid_key(key, value):
    spec = make_spec(**{key: value})
    with pytest.raises(SpecError, match=key):
        assert spec.source and spec.destination


@pytest.mark.parametrize("key", ["udfName", "returnType", "features"])
def test_rejects_transform_missing_required_key(key):
    transform_spec = make_transform_spec("trim_spaces", "a")
    del transform_spec[key]
    with pytest.raises(SpecError, match=key):
        build_spec_transform(make_spec(transform_spec))


@pytest.mark.parametrize(
    "text", ["", "a: [", "- a list", "transformSpecs: [text]", "[" * 5000]
)
def test_rejects_malformed_spec(text):
    with pytest.raises(SpecError):
        build_spec_transform(Spec(text))


def test_does_not_expand_yaml_alias_bomb():
    # Synthetic "billion laughs" input: each line references the previous one nine times.
    lines = ["l0: &l0 [x]"] + [
        f"l{n}: &l{n} [{f'*l{n - 1}, ' * 9}]" for n in range(1, 30)
    ]
    lines.append(
        "transformSpecs: [{udfName: f, returnType: string, features: [a, *l29]}]"
    )
    assert Spec("\n".join(lines)).entries[0].features == ("a", "<list>")


@pytest.mark.parametrize(
    ("name", "sql_name"),
    [
        ("float", "float"),
        ("decimal", "decimal(10,0)"),
        ("decimal(12,2)", "decimal(12,2)"),
        ("null", "void"),
        (None, "void"),
        ("map<string, array<int>>", "map<string,array<int>>"),
    ],
)
def test_parses_return_types(name, sql_name):
    assert parse_return_type(name).simpleString() == sql_name


@pytest.mark.parametrize(
    "name", ["String", "long", "array", "map", "struct", "array<x>", 7]
)
def test_rejects_unknown_and_unparameterized_types(name):
    with pytest.raises(SpecError, match="returnType"):
        parse_return_type(name)


def test_resolves_udfs_before_reading_data(package):
    error_cases = [
        (SpecError, make_transform_spec("guess_dates")),
        (SpecError, make_transform_spec("trim_spaces", returnType="int")),
        (ModuleNotFoundError, make_transform_spec("absent", udfFile=package)),
        (TypeError, make_transform_spec("constant", udfFile=package)),
        (SpecError, make_transform_spec("constant", udfFile=package)),
        (TypeError, make_transform_spec("marks", udfFile=package)),
    ]
    for error_type, transform_spec in error_cases:
        with pytest.raises(error_type):
            build_spec_transform(make_spec(transform_spec))


def test_applies_transforms_in_order_and_once_per_feature_occurrence(package):
    spec = make_spec(
        make_transform_spec("trim_spaces", "a.b"),
        make_transform_spec("shout", "a.b", "c", "a.b", udfFile=package),
        make_transform_spec("upper_ascii", "c"),
    )
    transformed_df = build_spec_transform(spec)(
        table("`a.b` string, n int, c string", (" x ", 1, None))
    )
    assert transformed_df.columns == ["a.b", "n", "c"]
    assert "Exchange" not in get_query_plan(transformed_df)
    assert_rows_equal(transformed_df, [("x!!", 1, "NONE!")])


def test_logs_and_skips_features_without_exact_column_match(caplog):
    df = table("dob string, s struct<x: string>", ("bad", ("bad",)))
    assert_rows_equal(
        build_spec_transform(
            make_spec(make_transform_spec("sanitize_dates", "DOB", "s.x"))
        )(df),
        df,
    )
    assert "'DOB'" in caplog.text and "'s.x'" in caplog.text


def test_empty_transform_list_is_noop():
    df = table("a string", ("",), (None,))
    assert_rows_equal(build_spec_transform(make_spec())(df), df)


def test_reused_udf_uses_return_type_of_each_transform(package):
    binary_transform = make_transform_spec(
        "same", "a", udfFile=package, returnType="binary"
    )
    spec = make_spec(
        binary_transform, make_transform_spec("same", "b", udfFile=package)
    )
    df = table("a string, b string", ("é", "é"))
    assert_rows_equal(build_spec_transform(spec)(df), [("é".encode(), "é")])


def test_udf_error_fails_job(package):
    transform = build_spec_transform(
        make_spec(make_transform_spec("explode", "a", udfFile=package))
    )
    with pytest.raises(PythonException, match="no good"):
        transform(table("a string", ("x",))).collect()


def test_package_distribution_is_idempotent(spark):
    distribute_card_functions(spark)
    distributed_files = spark.sparkContext.listFiles
    assert len(load_example_rewrites(spark, "onboarding")) == 3
    assert spark.sparkContext.listFiles == distributed_files


TWO_APPLICATIONS_SCRIPT = """
import sys
sys.path.insert(0, sys.argv[1])
from pyspark.sql import SparkSession
from rowrinse.plans import queries

for query in (queries.udf_by_name, queries.udf_nested_types):
    with SparkSession.builder.master("local").config("spark.ui.enabled", False).getOrCreate() as s:
        assert query(s, sys.argv[2]).count() > 0
"""


def test_udfs_run_in_each_new_context_without_library_on_workers(odd_dir, tmp_path):
    library_path = str(Path(rowrinse.__file__).parents[1])
    command = [sys.executable, "-c", TWO_APPLICATIONS_SCRIPT, library_path, odd_dir]
    subprocess.run(command, cwd=tmp_path, check=True, timeout=300)
