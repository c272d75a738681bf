"""Removing long passages that an earlier document already holds, by difference-cover anchors.

A difference cover is a set of residues in which every difference modulo its period occurs. So two
places, in any two texts, reach cover positions together within one period. Only the short anchors
that start at cover positions are hashed and shuffled, a fifth of all positions, and still every
repeated window contains an anchor that both of its documents hashed.

Shared anchors are then extended to the windows around them. The extensions are compared by grouping
their hashes, never pair by pair, so a passage in a million documents costs a million rows. Two
different windows are taken for equal with a chance of 2**-96, or 2**-64 if they differ only in the
order of their words. Anchors that collide merely cause a needless extension.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    count,
    explode,
    inline,
    struct,
    when,
)

from rowrinse.llm.batches import (
    to_list_array,
    to_struct_array,
    flatten_list_array,
    apply_text_udf,
)
from rowrinse.llm.rows import get_unused_column_name, with_struct_fields
from rowrinse.llm.words import (
    ByteSpans,
    combine_hashes,
    find_words,
    flatten,
    compute_window_checksums,
    window_hashes,
)
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.workspace import materialize, release_materialized

_HASHES_TYPE = "array<bigint>"
_EXTENSIONS_TYPE = "array<struct<hash: bigint, check: int>>"
_TRIMMED_TEXT_TYPE = "struct<text: string, n_words: bigint, n_removed: bigint>"


@dataclass(frozen=True)
class Anchoring:
    """Windows of ``window`` words, found through a difference ``cover`` modulo ``period``."""

    window: int = 50
    period: int = 31
    cover: tuple[int, ...] = (0, 1, 3, 8, 12, 18)

    def __post_init__(self) -> None:
        if (
            len({(a - b) % self.period for a in self.cover for b in self.cover})
            != self.period
        ):
            raise ValueError(
                f"{self.cover} is no difference cover modulo {self.period}"
            )
        if self.period > self.window:
            raise ValueError("The period must not be longer than the window")

    def anchor_hashes(self, texts: pa.Array) -> pa.ListArray:
        words = find_words(texts)
        _, rows, hashes = self._anchors(words, words.hashes())
        return to_list_array(hashes, rows, len(texts))

    def extensions(self, texts: pa.Array, shared: pa.ListArray) -> pa.ListArray:
        _, rows, hashes, checks = self._extend(find_words(texts), shared)
        return to_list_array(
            to_struct_array({"hash": hashes, "check": checks}), rows, len(texts)
        )

    def trim(
        self, texts: pa.Array, shared: pa.ListArray, owned: pa.ListArray
    ) -> pa.StructArray:
        """Cut out the extensions of each text, except those that it ``owned`` before any other."""
        words = find_words(texts)
        starts, rows, hashes, _ = self._extend(words, shared)
        is_repeat = ~_is_in_row_list(hashes, rows, owned)
        starts, rows = starts[is_repeat], rows[is_repeat]
        # Windows that overlap form one passage. Those of different texts never overlap.
        opens = np.diff(starts, prepend=-self.window) >= self.window
        first = starts[opens]
        last = starts[np.roll(opens, -1)] + self.window - 1
        rows = rows[opens]
        kept = _remove_byte_ranges(texts, words.starts[first], words.ends[last], rows)
        n_removed = np.bincount(rows, last - first + 1, len(texts))
        return to_struct_array(
            {"text": kept, "n_words": words.counts(), "n_removed": n_removed}
        )

    def _anchors(
        self, words: ByteSpans, word_hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """The first word, the text and the hash of each anchor."""
        width = self.window - self.period + 1
        starts, rows = words.windows(width)
        in_cover = np.isin(np.arange(self.period), np.mod(self.cover, self.period))
        chosen = np.flatnonzero(in_cover[(starts - words.firsts[rows]) % self.period])
        return (
            starts[chosen],
            rows[chosen],
            window_hashes(word_hashes, width)[starts[chosen]],
        )

    def _extend(self, words: ByteSpans, shared: pa.ListArray) -> tuple[np.ndarray, ...]:
        """The first word, text, hash and check of each window that contains a shared anchor."""
        word_hashes = words.hashes()
        anchors, rows, hashes = self._anchors(words, word_hashes)
        anchors = anchors[_is_in_row_list(hashes, rows, shared)]
        n_before = np.cumsum(np.bincount(anchors + 1, minlength=len(word_hashes) + 1))
        starts, rows = words.windows(self.window)
        chosen = np.flatnonzero(n_before[starts + self.period] > n_before[starts])
        starts, rows = starts[chosen], rows[chosen]
        hashes = window_hashes(word_hashes, self.window)[starts]
        return (
            starts,
            rows,
            hashes,
            compute_window_checksums(word_hashes, starts, self.window),
        )


def remove_repeated_passages(
    docs: DataFrame, anchoring: Anchoring = Anchoring()
) -> DataFrame:
    """Cut from ``text`` each word in a window that a document with a smaller id also holds.

    Returns every row, with its former ``n_words`` and its ``n_removed``. Windows are judged on the
    input, case counts, and the white space around a cut stays. A null text stays null and has no
    words. A row without an id neither loses words nor takes them from others. Rows with the same
    id, and repeats within one text, don't count against each other.
    """
    has_id = col("doc_id").isNotNull()
    texts = docs.select("doc_id", "text").filter(has_id)
    shared = _find_shared_anchors(texts, anchoring)
    extensions = apply_text_udf(anchoring.extensions, _EXTENSIONS_TYPE, "shared")
    owned = (
        texts.join(shared, "doc_id")
        .select("doc_id", inline(extensions))
        .groupBy("hash", "check")
        .agg(F.min("doc_id").alias("doc_id"))
        .groupBy("doc_id")
        .agg(collect_list("hash").alias("owned"))
    )
    found = get_unused_column_name(docs)
    both = struct("shared", "owned").alias(found)
    findings = shared.join(owned, "doc_id", "left").select("doc_id", both)
    # With the same rows on its left as the first join, this one can reuse the shuffle of the texts.
    known = docs.filter(has_id).join(findings, "doc_id", "left")
    rows = known.unionByName(docs.filter(~has_id), allowMissingColumns=True)
    trimmed = apply_text_udf(
        anchoring.trim, _TRIMMED_TEXT_TYPE, f"{found}.shared", f"{found}.owned"
    )
    return with_struct_fields(rows, trimmed).drop(found)


def _find_shared_anchors(texts: DataFrame, anchoring: Anchoring) -> DataFrame:
    """For each ``doc_id`` that has any, the anchors ``shared`` with another document."""
    hashes = apply_text_udf(anchoring.anchor_hashes, _HASHES_TYPE)
    hashed = materialize(texts.select("doc_id", hashes.alias("hashes")))
    anchors = hashed.select("doc_id", explode("hashes").alias("hash"))
    is_shared = F.min("doc_id") != F.max("doc_id")
    counts = anchors.groupBy("hash").agg(when(is_shared, count("*")).alias("n"))
    repeated = materialize(counts.filter(col("n").isNotNull()))
    hits = join_skewed(
        anchors,
        repeated,
        ["hash"],
        "semi",
        find_hot_keys_from_counts(repeated, ["hash"], "n"),
    )
    shared = materialize(
        hits.groupBy("doc_id").agg(collect_set("hash").alias("shared"))
    )
    release_materialized(hashed, repeated)
    return shared


def _is_in_row_list(
    hashes: np.ndarray, rows: np.ndarray, lists: pa.ListArray
) -> np.ndarray:
    """Whether each hash is in the list of its own row."""
    own = pa.array(combine_hashes(hashes, rows))
    listed = pa.array(combine_hashes(*flatten_list_array(lists)))
    return pc.is_in(own, listed).to_numpy(zero_copy_only=False)


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray, rows: np.ndarray
) -> pa.Array:
    """The texts without the given ranges of their flattened bytes."""
    data, bounds = flatten(texts)
    is_kept = np.ones(len(data), bool)
    is_kept[bounds[1:] - 1] = False
    for start, end in zip(starts, ends, strict=True):
        is_kept[start:end] = False
    lengths = np.diff(bounds) - 1 - np.bincount(rows, ends - starts, len(texts))
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int32)
    buffers = pa.py_buffer(offsets), pa.py_buffer(data[is_kept])
    return pc.if_else(
        texts.is_valid(), pa.StringArray.from_buffers(len(texts), *buffers), None
    )
