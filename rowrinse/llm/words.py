"""Vectorized word tokenization and hashing that avoids creating a Python object per word.

Hashes are 64-bit and deterministic across machines.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Constants from the SplitMix64 generator.
_HASH_INCREMENT = np.uint64(0x9E3779B97F4A7C15).view(np.int64)
_HASH_MULTIPLIERS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

_BYTE_PREFIX_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64).view(
    np.int64
)


def count_words(text: Column) -> Column:
    """Return a Spark expression for the word count, which is 0 for null text."""
    return regexp_count(coalesce(text, lit("")), lit(WORD_PATTERN)).cast("long")


class ByteSpans(NamedTuple):
    """Ordered byte ranges in ``data``. The spans of row i are at ``firsts[i]:firsts[i+1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    firsts: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.firsts)

    def rows(self) -> np.ndarray:
        """Return the row index of each span."""
        return np.repeat(np.arange(len(self.firsts) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Hash each span, reading it in 8-byte chunks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        int64_view = np.ndarray(len(self.data), "<i8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hash_sums = mix_bits(
            int64_view[self.starts] & _BYTE_PREFIX_MASKS[np.minimum(lengths, 8)]
        )
        span_indices, chunk_indices = enumerate_group_members(
            np.maximum(lengths - 1, 0) >> 3
        )
        chunk_offsets = 8 * (chunk_indices + 1)
        masks = _BYTE_PREFIX_MASKS[np.minimum(lengths[span_indices] - chunk_offsets, 8)]
        chunk_hashes = mix_bits(
            int64_view[self.starts[span_indices] + chunk_offsets] & masks
        )
        np.add.at(hash_sums, span_indices, combine_hashes(chunk_hashes, chunk_offsets))
        return combine_hashes(hash_sums, lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the first span index and row index of each sliding window of ``width`` spans.

        Windows do not cross row boundaries.
        """
        row_indices, positions = enumerate_group_members(
            np.maximum(self.counts() - width + 1, 0)
        )
        return self.firsts[row_indices] + positions, row_indices


def flatten(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a UTF-8 buffer of newline-terminated texts and their offsets. Nulls count as empty."""
    terminated = pc.binary_join_element_wise(
        texts.cast(pa.string()).fill_null(""), "", "\n"
    )
    _, offsets_buffer, data = terminated.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int32, len(terminated) + 1).astype(
        np.int64
    )
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


def is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def find_byte_runs(
    data: np.ndarray, offsets: np.ndarray, mask: np.ndarray
) -> ByteSpans:
    """Find maximal runs of flattened text where ``mask`` is True. It must be False at newlines."""
    edges = np.flatnonzero(np.diff(mask, prepend=False))
    starts = edges[::2].copy()
    ends = edges[1::2].copy()
    return ByteSpans(data, starts, ends, np.searchsorted(starts, offsets))


def find_words(texts: pa.Array) -> ByteSpans:
    data, offsets = flatten(texts)
    return find_byte_runs(data, offsets, is_word_byte(data))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` hashes by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        current_width += step
    return hashes


def compute_window_checksums(
    hashes: np.ndarray, starts: np.ndarray, width: int
) -> np.ndarray:
    """Return a 32-bit checksum for each window at ``starts``, independent of the window's hash.

    A 64-bit hash alone produces many collisions across the trillions of windows in a large corpus.
    """
    prefix_sums = np.append(0, np.cumsum(hashes))
    return (prefix_sums[starts + width] - prefix_sums[starts]).astype(np.int32)


def enumerate_group_members(group_sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, for consecutive groups."""
    group_indices = np.repeat(np.arange(len(group_sizes)), group_sizes)
    return (
        group_indices,
        np.arange(len(group_indices))
        - (np.cumsum(group_sizes) - group_sizes)[group_indices],
    )


def combine_hashes(first: np.ndarray, second: np.ndarray | int) -> np.ndarray:
    """Combine a hash and another integer into an order-sensitive hash."""
    return mix_bits(first * _HASH_INCREMENT + second)


def mix_bits(values: np.ndarray) -> np.ndarray:
    bits = values.view(np.uint64)
    bits = (bits ^ (bits >> np.uint64(30))) * _HASH_MULTIPLIERS[0]
    bits ^= bits >> np.uint64(27)
    bits *= _HASH_MULTIPLIERS[1]
    bits ^= bits >> np.uint64(31)
    return bits.view(np.int64)
