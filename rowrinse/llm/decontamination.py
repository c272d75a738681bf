"""Detect benchmark contamination: documents containing exact or re-parameterised benchmark items.

Token windows of the documents are hash-joined with those of the items, both verbatim and as
templates. A template match alone is not enough: the item's numbers, names and units must also map
consistently to the document's, so that equal values stay equal and distinct values stay distinct.
That holds for a re-parameterised question, but not for text that only has similar phrasing.

A size-bounded Bloom filter drops nearly all windows map-side, so texts aren't shuffled.

Many items may share an instruction or a template. To limit join fan-out, items that are variants of
each other are deduplicated to one template, and each window is initially joined only to the first
item containing it. The remaining items are checked only against documents with no confirmed match.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_or,
    bool_and,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    expr,
    flatten,
    inline,
    least,
    shiftright,
    size,
    sort_array,
    struct,
    when,
)

from rowrinse.llm.batches import apply_text_udf
from rowrinse.llm.rows import row_key, join_results
from rowrinse.llm.templates import WINDOWS_TYPE, Templates
from rowrinse.operators.skew import find_hot_keys, join_skewed
from rowrinse.workspace import materialize, materialize_and_count, release_materialized

# Broadcast up to this many benchmark windows (about 100 bytes each); otherwise use a shuffle join.
BROADCAST_WINDOWS = 200_000
# The filter uses four 64-bit cells per window, capped at 32 MB. The cap only adds false positives.
MAX_FILTER_CELLS = 2**22

_WINDOW_JOIN_KEYS = ["hash", "check"]


@dataclass(frozen=True)
class _BloomFilter:
    """A Bloom filter of the benchmark's windows, each of which sets two bits in one cell."""

    templates: Templates
    widths: list[int]
    cells: np.ndarray

    @classmethod
    def of(
        cls, windows: DataFrame, n_windows: int, templates: Templates
    ) -> _BloomFilter:
        n_cells = min(2 ** (4 * n_windows).bit_length(), MAX_FILTER_CELLS)
        bitmask = expr(
            "shiftleft(1L, int(hash & 63)) | shiftleft(1L, int((hash >> 6) & 63))"
        )
        cell_index = shiftright("hash", 12).bitwiseAND(n_cells - 1)
        indices, values = (
            windows.groupBy(cell_index).agg(bit_or(bitmask)).toArrow().columns
        )
        cells = np.zeros(n_cells, np.int64)
        cells[indices.to_numpy()] = values.to_numpy()
        return cls(templates, windows.agg(collect_set("width")).first()[0], cells)

    def likely_windows(self, texts: pa.Array) -> pa.ListArray:
        return self.templates.windows(texts, self.widths, self._may_hold)

    def _may_hold(
        self, hashes: np.ndarray, lengths: np.ndarray, width: int
    ) -> np.ndarray:
        bitmask = (1 << (hashes & 63)) | (1 << ((hashes >> 6) & 63))
        return (self.cells[(hashes >> 12) & (len(self.cells) - 1)] & bitmask) == bitmask


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    templates: Templates = Templates(),
    min_consistency: float = 0.8,
) -> DataFrame:
    """Add ``contaminated``, ``copied_items`` and ``varied_items`` columns to the documents.

    ``benchmark`` needs ``item_id`` and ``text`` columns. An item is copied if one of its windows
    occurs verbatim. It is varied if only its template matches, and the mapping of old to new values
    in the matched passage is one-to-one by a ratio of at least ``min_consistency``. When items
    share a window or a template, the lists may include only the one with the smallest id.

    Null and empty texts are never flagged, and an item shorter than one window matches nothing.
    Duplicate items count once. Duplicate rows and rows with a null id are checked like any other.
    """
    item_index, n_windows = _index_items(benchmark, templates)
    candidate_windows = apply_text_udf(
        _BloomFilter.of(item_index, n_windows, templates).likely_windows, WINDOWS_TYPE
    )
    keyed_docs = docs.select(row_key().alias("key"), candidate_windows.alias("windows"))
    windows = materialize(keyed_docs.select("key", inline("windows")).drop("width"))

    def join_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
        if n_windows <= BROADCAST_WINDOWS:
            return doc_windows.join(broadcast(item_windows), _WINDOW_JOIN_KEYS)
        return join_skewed(
            doc_windows,
            item_windows,
            _WINDOW_JOIN_KEYS,
            hot_keys=find_hot_keys(windows, _WINDOW_JOIN_KEYS),
        )

    matches = join_windows(windows, item_index.filter("is_first"))
    confirmed = _find_leaked_items(matches.filter("is_decisive"), min_consistency)
    fallback_matches = join_windows(
        windows.join(confirmed, "key", "anti"), item_index.filter(~col("is_first"))
    )
    results = materialize(
        _find_leaked_items(matches.unionByName(fallback_matches), min_consistency)
    )
    release_materialized(item_index, windows)

    item_cols = {
        name: coalesce(name, array()) for name in ("copied_items", "varied_items")
    }
    joined = join_results(docs, row_key(), results)
    return joined.withColumns(
        {**item_cols, "contaminated": col("copied_items").isNotNull()}
    )


def _index_items(benchmark: DataFrame, templates: Templates) -> tuple[DataFrame, int]:
    """Build the index of benchmark item windows and return it with its row count.

    ``is_first`` marks the smallest item id for each window. ``is_decisive`` marks matches that can
    be evaluated from ``is_first`` rows alone: the window is verbatim, or every window of its item's
    template is ``is_first``.
    """
    shape = apply_text_udf(templates.shapes, "binary")
    by_shape = benchmark.select("item_id", "text", shape.alias("shape")).groupBy(
        "shape"
    )
    deduplicated = by_shape.agg(F.min(struct("item_id", "text")).alias("item")).select(
        "item.*"
    )
    window_cols = inline(apply_text_udf(templates.item_windows, WINDOWS_TYPE))
    verbatim = benchmark.select("item_id", window_cols).filter(size("slots") == 0)
    windows, n_windows = materialize_and_count(
        verbatim.union(
            deduplicated.select("item_id", window_cols).filter(size("slots") > 0)
        )
        .groupBy("item_id", *_WINDOW_JOIN_KEYS, "width", col("slots").alias("old"))
        .agg(F.min("position").alias("item_position"))
    )
    first_items = windows.groupBy(_WINDOW_JOIN_KEYS).agg(
        F.min("item_id").alias("first")
    )
    is_copy = size("old") == 0
    by_item = Window.partitionBy("item_id")
    index_and_count = materialize_and_count(
        join_skewed(
            windows,
            first_items,
            _WINDOW_JOIN_KEYS,
            hot_keys=find_hot_keys(windows, _WINDOW_JOIN_KEYS, n_windows),
        )
        .withColumn("is_first", col("item_id").eqNullSafe(col("first")))
        .filter(col("is_first") | ~is_copy)
        .withColumn("is_decisive", is_copy | bool_and("is_first").over(by_item))
        .drop("first")
    )
    release_materialized(windows)
    return index_and_count


def _find_leaked_items(matches: DataFrame, min_consistency: float) -> DataFrame:
    """Aggregate window matches into the copied and varied item ids of each document.

    Matches with the same offset between document position and item position form one passage.
    """
    slot_pairs = collect_set(arrays_zip("old", col("slots").alias("new")))
    passages = matches.groupBy(
        "key", "item_id", col("position") - col("item_position")
    ).agg(
        bool_or(size("old") == 0).alias("is_copy"),
        array_distinct(flatten(slot_pairs)).alias("pairs"),
    )
    n_distinct = least(
        *[size(array_distinct(f"pairs.{side}")) for side in ("old", "new")]
    )
    leaks = (
        passages.filter(
            col("is_copy") | (n_distinct >= min_consistency * size("pairs"))
        )
        .groupBy("key", "item_id")
        .agg(bool_or("is_copy").alias("is_copy"))
    )
    conditions = {"copied_items": col("is_copy"), "varied_items": ~col("is_copy")}
    return leaks.groupBy("key").agg(
        *[
            sort_array(collect_list(when(condition, col("item_id")))).alias(name)
            for name, condition in conditions.items()
        ]
    )
