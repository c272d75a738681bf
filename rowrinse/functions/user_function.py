"""A user's one-argument Python function as a column expression, run on Arrow batches."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import Any

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import DataType, NullType, StringType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from rowrinse.functions import python_values
from rowrinse.functions.python_values import to_python_values, make_result_converter

# The converters travel with each task, so workers don't need this library installed.
cloudpickle.register_pickle_by_value(python_values)


@dataclass(frozen=True)
class UserFunction:
    """A function that receives every value of a column, null included, as a Python object.

    If it is ``deterministic``, it is called only once for each distinct value in a batch. With the
    type null its results are discarded, and the column is null text, which every format can store.
    """

    function: Callable[[Any], Any]
    return_type: DataType
    deterministic: bool = False

    def apply(self, value: Column) -> Column:
        """The function's results. An error that it raises fails the job."""
        function = self.function
        convert = make_result_converter(self.return_type)
        return self._map(value, lambda item: convert(function(item)), self._stored_type)

    def attempt(self, value: Column) -> Column:
        """A struct of the function's ``result`` or else the ``error`` that it raised."""
        function = self.function
        convert = make_result_converter(self.return_type)

        def guarded(item: Any) -> dict:
            try:
                return {"result": convert(function(item))}
            except Exception as error:
                return {"error": f"{type(error).__name__}: {error}"}

        outcome = (
            StructType().add("result", self._stored_type).add("error", StringType())
        )
        return self._map(value, guarded, outcome)

    @property
    def _stored_type(self) -> DataType:
        return StringType() if self.return_type == NullType() else self.return_type

    def _map(
        self, value: Column, call: Callable[[Any], Any], data_type: DataType
    ) -> Column:
        arrow_type = to_arrow_type(data_type)
        deterministic = self.deterministic

        def call_on_each(values: pa.Array) -> pa.Array:
            return pa.array(
                [call(item) for item in to_python_values(values)], arrow_type
            )

        def call_on_batch(values: pa.Array) -> pa.Array:
            if deterministic and pa.types.is_string(values.type):
                encoded = values.dictionary_encode(null_encoding="encode")
                return call_on_each(encoded.dictionary).take(encoded.indices)
            return call_on_each(values)

        call_on_batch.__name__ = getattr(self.function, "__name__", "user_function")
        return arrow_udf(call_on_batch, data_type)(value)
