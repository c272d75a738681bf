"""Word shingle sets and Jaccard similarity thresholds for near-duplicate detection."""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import ceil

from rowrinse.llm.batches import to_struct_array
from rowrinse.llm.words import find_words, window_hashes

SIGNATURE_TYPE = "struct<n_shingles: bigint, fingerprint: binary, head: array<bigint>>"

# Extend each prefix by this fraction of the minimum overlap, so that a single shared line or a
# chance match doesn't make a document a near-duplicate candidate.
_PREFIX_MARGIN = 1 / 10


@dataclass(frozen=True)
class Similarity:
    """Jaccard similarity threshold over shingles of ``words`` words.

    Two texts match if their similarity is at least ``percent`` percent. ASCII letters are
    lowercased. A text with fewer than ``words`` words has one shingle, or none if it has no words.
    """

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word at least, and a similarity of 1 to 100 percent"
            )

    def required_overlap(self, size: int, other_sizes: np.ndarray) -> np.ndarray:
        """Return the number of shingles that sets of the given sizes must share to match."""
        return -(-self.percent * (size + other_sizes) // (100 + self.percent))

    def suffices(self, overlap: Column, size_sum: Column) -> Column:
        """Check whether ``overlap`` meets the threshold, given the sum of the two set sizes."""
        return (
            overlap.cast("long") * (100 + self.percent)
            >= size_sum.cast("long") * self.percent
        )

    def least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap between a set of the given size and any matching set."""
        return ceil(size.cast("long") * self.percent / 100)

    def shingle_sets(self, texts: pa.Array) -> pa.ListArray:
        return pa.array(self._sorted_sets(texts), pa.list_(pa.int64()))

    def signatures(self, texts: pa.Array) -> pa.StructArray:
        """Return each shingle set's size, 128-bit ``fingerprint`` (null if empty) and prefix.

        The prefix, ``head``, holds the set's smallest hashes. If two sets match, at most (set size
        - minimum overlap) hashes of one set's prefix are missing from the other's. This is the
        extended prefix filter of Wang, Li and Feng (2012).
        """
        shingle_sets = self._sorted_sets(texts)
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        min_overlaps = -(-sizes * self.percent // 100)
        prefix_lengths = (
            sizes - min_overlaps + 1 + (min_overlaps * _PREFIX_MARGIN).astype(np.int64)
        )
        prefixes = [
            shingles[:length]
            for shingles, length in zip(shingle_sets, prefix_lengths, strict=True)
        ]
        digests = [
            hashlib.blake2b(shingles, digest_size=16).digest()
            for shingles in shingle_sets
        ]
        return to_struct_array(
            {
                "n_shingles": sizes,
                "fingerprint": pa.array(digests, mask=sizes == 0),
                "head": pa.array(prefixes, pa.list_(pa.int64())),
            }
        )

    def _sorted_sets(self, texts: pa.Array) -> list[np.ndarray]:
        words = find_words(pc.ascii_lower(texts))
        word_hashes = words.hashes()
        shingles = window_hashes(word_hashes, self.words)
        shingle_sets = []
        for offset, n_words in zip(words.firsts.tolist(), words.counts().tolist()):
            if n_words < self.words:
                shingle_sets.append(
                    window_hashes(word_hashes[offset : offset + n_words], n_words)
                    + n_words
                )
            else:
                sorted_hashes = np.sort(
                    shingles[offset : offset + n_words - self.words + 1]
                )
                shingle_sets.append(
                    sorted_hashes[
                        np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                    ]
                )
        return shingle_sets
