"""Lazily computed text metrics used by the quality rules."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from rowrinse.llm.words import (
    ByteSpans,
    combine_hashes,
    find_byte_runs,
    flatten,
    is_word_byte,
    window_hashes,
)

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 3


class Measures:
    """Cached per-text metrics for a batch of ``texts``, accessed by name: ``measures["n_words"]``."""

    def __init__(self, texts: pa.Array) -> None:
        self.texts = texts
        self._data, self._bounds = flatten(texts)
        self._found_words: ByteSpans | None = None
        self._taken: dict[str, np.ndarray] = {}

    def __getitem__(self, name: str) -> np.ndarray:
        if name not in self._taken:
            self._taken[name] = getattr(self, name)()
        return self._taken[name]

    def only(self, keep_mask: np.ndarray) -> Measures:
        """Return the metrics for the texts selected by ``keep_mask``, reusing cached values."""
        subset = Measures(self.texts.filter(keep_mask))
        subset._taken = {
            name: values[keep_mask] for name, values in self._taken.items()
        }
        return subset

    def n_words(self) -> np.ndarray:
        return self._words().counts()

    def word_chars(self) -> np.ndarray:
        """Count code points in words: all bytes except whitespace and UTF-8 continuation bytes."""
        is_excluded = ~is_word_byte(self._data) | ((self._data & 0xC0) == 0x80)
        return np.diff(self._bounds) - self._count_bytes(is_excluded)

    def n_symbols(self) -> np.ndarray:
        return self._count_bytes(
            np.logical_or.reduce([self._data == byte for byte in SYMBOLS])
        )

    def n_capitals(self) -> np.ndarray:
        return self._count_bytes((self._data >= ord("A")) & (self._data <= ord("Z")))

    def n_digits(self) -> np.ndarray:
        return self._count_bytes((self._data >= ord("0")) & (self._data <= ord("9")))

    def n_lines(self) -> np.ndarray:
        """Count non-blank lines."""
        return self._lines().counts()

    def n_dup_lines(self) -> np.ndarray:
        """Count non-blank lines that duplicate an earlier line in the same text."""
        lines = self._lines()
        rows = lines.rows()
        _, duplicate_indices = _find_duplicate_key_pairs(
            combine_hashes(lines.hashes(), rows)
        )
        return np.bincount(rows[duplicate_indices], minlength=len(self.texts))

    def n_repeat_words(self) -> np.ndarray:
        """Count words in trigrams that repeat within a text, including the first occurrence."""
        words = self._words()
        starts, rows = words.windows(REPEAT_WINDOW)
        hashes = window_hashes(words.hashes(), REPEAT_WINDOW)[starts]
        duplicate_starts = starts[
            np.concatenate(_find_duplicate_key_pairs(combine_hashes(hashes, rows)))
        ]
        is_covered = np.zeros(len(words.starts), bool)
        is_covered[duplicate_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return np.diff(np.searchsorted(np.flatnonzero(is_covered), words.firsts))

    def _count_bytes(self, byte_mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(byte_mask), self._bounds))

    def _words(self) -> ByteSpans:
        if self._found_words is None:
            self._found_words = find_byte_runs(
                self._data, self._bounds, is_word_byte(self._data)
            )
        return self._found_words

    def _lines(self) -> ByteSpans:
        data, starts, ends, _ = find_byte_runs(
            self._data, self._bounds, self._data != ord("\n")
        )
        word_starts = self._words().starts
        has_word = np.searchsorted(word_starts, starts) < np.searchsorted(
            word_starts, ends
        )
        starts, ends = starts[has_word], ends[has_word]
        return ByteSpans(data, starts, ends, np.searchsorted(starts, self._bounds))


def _find_duplicate_key_pairs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the original indices of each pair of equal keys that are adjacent after sorting."""
    order = np.argsort(keys)
    pair_starts = np.flatnonzero(np.diff(keys[order]) == 0)
    return order[pair_starts], order[pair_starts + 1]
