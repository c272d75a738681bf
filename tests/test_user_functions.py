"""Tests that user functions run on Arrow batches but behave like standard (non-Arrow) PySpark UDFs."""

import math
from datetime import date, datetime, timezone
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    StringType,
)

from rowrinse.functions.user_function import UserFunction
from tests.support import assert_rows_equal, get_query_plan, table

UDF_RESULTS_BY_TYPE = {
    "string": ["é", "", 7, True, 1.5],
    "int": [7, "7", 1.5, True, 2**31, -(2**31)],
    "boolean": [True, 1, "true"],
    "float": [0.1, 7, math.nan, 1e300],
    "double": [0.1, 7, "1.5", -math.inf],
    "decimal(10,0)": [*map(Decimal, ["12.5", "-0.5", "9999999999.4"]), 12.5, 7],
    "date": [date(2024, 2, 29), datetime(2024, 2, 29, 23)],
    "timestamp": [datetime(2024, 11, 3, 9, 30, 0, 1, timezone.utc)],
    "binary": [b"\x00", bytearray(b"x"), "é", 7],
    "array<int>": [[1, None, "x"], (2,), [], "text"],
    "map<string,int>": [{"a": 1}, {"b": "x"}, {}, "text"],
    "struct<a:int,b:string>": [{"b": "x"}, (1, "y"), ["z", 2]],
}

UDF_ARGUMENTS_BY_TYPE = {
    "string": "é\x00",
    "bigint": 2**62 + 1,
    "double": math.nan,
    "decimal(12,2)": Decimal("1.50"),
    "date": date(1, 1, 1),
    "timestamp_ntz": datetime(2024, 7, 10, 2, 30, 0, 1),
    "binary": b"\xff",
    "array<int>": [1, None],
    "map<string,array<int>>": [("a", [1])],
    "struct<a:int,b:struct<c:string>>": (1, ("x",)),
}


@pytest.mark.parametrize("type_name", UDF_RESULTS_BY_TYPE)
def test_result_conversion_matches_standard_udf(spark, type_name):
    results = [*UDF_RESULTS_BY_TYPE[type_name], None]
    data_type = DataType.fromDDL(type_name)

    def get_result(index):
        return results[index]

    index_df = spark.range(len(results), numPartitions=1)
    standard_df = index_df.withColumn(
        "result", F.udf(get_result, data_type, useArrow=False)("id")
    )
    arrow_df = index_df.withColumn(
        "result", UserFunction(get_result, data_type).apply(col("id"))
    )
    assert "ArrowEvalPython" in get_query_plan(arrow_df)
    assert_rows_equal(arrow_df, standard_df)


@pytest.mark.parametrize("type_name", ["date", "timestamp", "struct<a:string>"])
def test_incompatible_string_result_raises_like_standard_udf(type_name):
    df = table("a string", ("2024-01-15",))
    data_type = DataType.fromDDL(type_name)
    for udf in (
        F.udf(str, data_type, useArrow=False),
        UserFunction(str, data_type).apply,
    ):
        with pytest.raises(PythonException):
            df.select(udf(col("a"))).collect()


def test_numpy_scalars_are_treated_as_python_values():
    types = {np.int64: IntegerType(), np.float32: DoubleType(), np.bool_: BooleanType()}
    result_cols = [UserFunction(*pair).apply(col("n")) for pair in types.items()]
    assert_rows_equal(table("n int", (2,)).select(result_cols), [(2, 2.0, True)])


def test_argument_conversion_matches_standard_udf():
    ddl = ", ".join(
        f"c{index} {name}" for index, name in enumerate(UDF_ARGUMENTS_BY_TYPE)
    )
    df = table(
        ddl, tuple(UDF_ARGUMENTS_BY_TYPE.values()), (None,) * len(UDF_ARGUMENTS_BY_TYPE)
    ).coalesce(1)
    standard_udf = F.udf(repr, useArrow=False)
    arrow_udf = UserFunction(repr, StringType()).apply
    assert_rows_equal(
        df.withColumns({name: arrow_udf(col(name)) for name in df.columns}),
        df.withColumns({name: standard_udf(name) for name in df.columns}),
    )


def test_decimal_overflow_returns_null():
    rounded_col = UserFunction(Decimal, DecimalType(10, 0)).apply(col("a"))
    assert_rows_equal(
        table("a string", ("9999999999.5",), ("NaN",)).select(rounded_col),
        [(None,), (None,)],
    )


@pytest.mark.parametrize(("deterministic", "n_calls"), [(False, 6), (True, 3)])
def test_only_deterministic_functions_are_memoized(spark, deterministic, n_calls):
    call_count = spark.sparkContext.accumulator(0)

    def counting_repr(value):
        call_count.add(1)
        return repr(value)

    values = ["a", None, "a", "", None, "a"]
    function = UserFunction(counting_repr, StringType(), deterministic)
    df = table("v string", *[(value,) for value in values]).coalesce(1)
    assert_rows_equal(
        df.withColumn("r", function.apply(col("v"))), zip(values, map(repr, values))
    )
    assert call_count.value == n_calls


def test_attempt_returns_result_or_error():
    outcome_col = UserFunction(lambda n: 6 // n, IntegerType()).attempt(col("n"))
    df = (
        table("n int", (2,), (0,))
        .select(outcome_col.alias("outcome"))
        .select("outcome.*")
    )
    error_types_df = df.withColumn("error", substring_index("error", ":", 1))
    assert_rows_equal(error_types_df, [(3, None), (None, "ZeroDivisionError")])
