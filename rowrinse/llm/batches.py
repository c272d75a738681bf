"""Running NumPy over a text column in pieces whose size doesn't depend on Spark's batches."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# The arrays made from a piece of this size stay within a core's cache.
SLICE_BYTES = 2**18
SLICE_ROWS = 256


def iter_batch_slices(texts: pa.Array) -> Iterator[slice]:
    """Consecutive ranges of rows with about ``PIECE_BYTES`` of text. No text is ever cut."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(texts):
        budget = SLICE_BYTES + (ends[start - 1] if start else 0)
        stop = min(
            int(np.searchsorted(ends, budget)) + 1, start + SLICE_ROWS, len(texts)
        )
        yield slice(start, stop)
        start = stop


def apply_text_udf(
    function: Callable[..., pa.Array], result: str, *others: Column | str
) -> Column:
    """The column of DDL type ``result`` that a function makes of ``text`` and other columns."""
    data_type = DataType.fromDDL(result)
    arrow_type = to_arrow_type(data_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        parts = (
            function(*[values[rows] for values in columns])
            for rows in iter_batch_slices(columns[0])
        )
        results = pa.chunked_array(
            [part.cast(arrow_type) for part in parts], arrow_type
        )
        return results.combine_chunks()

    on_batch.__name__ = getattr(function, "func", function).__name__
    # Otherwise Catalyst would copy the call into each filter on its result.
    evaluated_once = arrow_udf(on_batch, data_type).asNondeterministic()
    return evaluated_once(make_valid_utf8("text"), *others)


def to_struct_array(fields: Mapping[str, pa.Array | np.ndarray]) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def to_list_array(
    values: pa.Array | np.ndarray, rows: np.ndarray, n_rows: int
) -> pa.ListArray:
    """One list per row, of values that are given in the order of their ``rows``."""
    offsets = np.searchsorted(rows, np.arange(n_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def flatten_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of all lists, and the row of each. A null list has none."""
    lengths = lists.value_lengths().fill_null(0).to_numpy()
    return lists.flatten().to_numpy(), np.repeat(np.arange(len(lists)), lengths)
