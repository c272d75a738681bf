"""Column expressions for arrays of span structs (``kind``, ``start``, ``end``), sorted by start."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    lit,
    make_valid_utf8,
    sha2,
    size,
    sort_array,
    substr,
    transform,
    upper,
    when,
    zip_with,
)

# UTF-32 is fixed-width, so a substring can be sliced by offset without scanning the text before it.
_BYTES_PER_CODE_POINT = 4
# The decoder strips one leading byte-order mark. Prepending one preserves any in the text itself.
_BYTE_ORDER_MARK = "\ufeff".encode("utf-32-be")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span in the text with its kind in brackets. Overlapping spans share one mask.

    The n-th span overlaps no earlier span if and only if n - 1 spans end before it starts.
    """
    prev_ends = concat(array(lit(0)), sort_array(spans["end"]))

    def apply_masks(utf32_text: Column) -> Column:
        def build_segment(span: Column, prev_end: Column) -> Column:
            offset = (_BYTES_PER_CODE_POINT * prev_end).cast("int")
            length = (
                coalesce(
                    _BYTES_PER_CODE_POINT * span["start"], F.length(utf32_text)
                ).cast("int")
                - offset
            )
            gap = concat(lit(_BYTE_ORDER_MARK), substr(utf32_text, offset + 1, length))
            mask = concat(lit("["), upper(span["kind"]), lit("]"))
            return when(length >= 0, concat_ws("", decode(gap, "UTF-32"), mask))

        return array_join(zip_with(spans, prev_ends, build_segment), "")

    masked_text = transform(
        array(encode(make_valid_utf8(text), "UTF-32")), apply_masks
    )[0]
    return when(size(spans) > 0, masked_text).otherwise(text)


def summarize_spans(spans: Column, base_kinds: Sequence[str]) -> list[Column]:
    """Return a count per base kind, a ``base_sha256`` of those spans, and all ``spans`` as text."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_span(span: Column) -> Column:
        return concat_ws(":", span["kind"], span["start"], span["end"])

    def serialize_spans(selected_spans: Column) -> Column:
        return array_join(transform(selected_spans, format_span), ",")

    counts = [
        size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
        for kind in base_kinds
    ]
    digest = sha2(serialize_spans(filter_by_kind(*base_kinds)), 256)
    return [*counts, digest.alias("base_sha256"), serialize_spans(spans).alias("spans")]
