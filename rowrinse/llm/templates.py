"""Normalization of text into templates, with typed placeholders for numbers, names and units.

Tokens are runs of letters and digits, compared case-insensitively, so punctuation and layout are
ignored. A name is any capitalised token that is not a function word. A multi-word name or number
becomes one placeholder, so "Ann has 3" and "Mary Lee has twenty-five" have the same template.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rowrinse.llm.batches import to_list_array, to_struct_array
from rowrinse.llm.words import (
    ByteSpans,
    combine_hashes,
    find_byte_runs,
    flatten,
    enumerate_group_members,
    compute_window_checksums,
    window_hashes,
)

WINDOWS_TYPE = "array<struct<hash: bigint, check: int, position: int, width: int, slots: array<bigint>>>"

LITERAL, NUMBER, NAME, UNIT = range(4)

# English number words, units of measure, and words that are capitalised only to start a sentence.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen
    sixteen seventeen eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety
    hundred thousand million billion dozen
"""
UNIT_WORDS = """
    mm cm m km meter meters metre metres kilometer kilometers kilometre kilometres
    inch inches foot feet ft yard yards mile miles mph
    mg g kg gram grams kilogram kilograms ounce ounces oz pound pounds lb lbs ton tons
    ml liter liters litre litres gallon gallons cup cups
    second seconds minute minutes hour hours day days week weeks month months year years
    cent cents dollar dollars euro euros yen rupees percent degree degrees
"""
FUNCTION_WORDS = """
    a after all an and are as at before but by calculate can compute did do does each every find for
    from given he her his how i if in is it its let of on she since so suppose that the their then
    there these they this to was we what when where which while who why will with you
"""


@dataclass(frozen=True)
class Templates:
    """Builds windows of ``window`` tokens for comparing texts both verbatim and as templates.

    Windows with fewer than ``min_literals`` literal tokens are too generic to count as a match.
    """

    window: int = 13
    min_literals: int = 6
    number_words: str = NUMBER_WORDS
    unit_words: str = UNIT_WORDS
    function_words: str = FUNCTION_WORDS

    def shapes(self, texts: pa.Array) -> pa.Array:
        """Return a digest of each text's full template, including which slots share a value."""
        phrases, hashes, kinds = _merge_adjacent_placeholders(*self._classify(texts))
        rows = phrases.rows()
        _, first_indices, inverse = np.unique(
            combine_hashes(hashes, rows), return_index=True, return_inverse=True
        )
        first_positions = first_indices[inverse] - phrases.firsts[rows]
        encoded_tokens = np.column_stack(
            [kinds, np.where(kinds == LITERAL, hashes, first_positions)]
        )
        templates = np.split(encoded_tokens, phrases.firsts[1:-1])
        return pa.array(
            [hashlib.sha256(template.tobytes()).digest() for template in templates]
        )

    def item_windows(self, texts: pa.Array) -> pa.ListArray:
        """Return all windows of each benchmark item. Items shorter than ``window`` are used whole."""

        def matches_item_width(
            hashes: np.ndarray, lengths: np.ndarray, width: int
        ) -> np.ndarray:
            return np.minimum(lengths, self.window) == width

        return self.windows(
            texts, range(self.min_literals, self.window + 1), matches_item_width
        )

    def windows(
        self,
        texts: pa.Array,
        widths: Iterable[int],
        is_wanted: Callable[[np.ndarray, np.ndarray, int], np.ndarray],
    ) -> pa.ListArray:
        """Return the verbatim and template windows of each text that satisfy ``is_wanted``.

        The predicate receives the window hashes, the token counts of their texts and the width.
        Only template windows have ``slots``: the hashes of the values replaced by placeholders.
        """
        tokens, token_hashes, kinds = self._classify(texts)
        phrases, phrase_hashes, kinds = _merge_adjacent_placeholders(
            tokens, token_hashes, kinds
        )
        is_slot = kinds != LITERAL
        canonical = np.where(is_slot, kinds, phrase_hashes)
        slot_offsets = np.append(0, np.cumsum(is_slot))
        results = [np.empty((7, 0), np.int64)]
        for width, (spans, sequence) in product(
            widths, [(tokens, token_hashes), (phrases, canonical)]
        ):
            starts, rows = spans.windows(width)
            hashes = window_hashes(sequence, width)[starts]
            selected = np.flatnonzero(is_wanted(hashes, spans.counts()[rows], width))
            offsets = starts[selected]
            rows = rows[selected]
            zeros = np.zeros_like(selected)
            checksums = compute_window_checksums(sequence, offsets, width)
            positions = offsets - spans.firsts[rows]
            window_data = np.stack(
                [
                    rows,
                    hashes[selected],
                    checksums,
                    positions,
                    zeros + width,
                    zeros,
                    zeros,
                ]
            )
            if sequence is canonical:
                window_data[-2] = slot_offsets[offsets]
                window_data[-1] = n_slots = (
                    slot_offsets[offsets + width] - slot_offsets[offsets]
                )
                window_data = window_data[
                    :, (n_slots > 0) & (width - n_slots >= self.min_literals)
                ]
            results.append(window_data)
        results = np.hstack(results)
        rows, *fields, first_slots, n_slots = results[:, np.argsort(results[0])]
        window_ids, ranks = enumerate_group_members(n_slots)
        slots = to_list_array(
            phrase_hashes[is_slot][first_slots[window_ids] + ranks],
            window_ids,
            len(rows),
        )
        windows = dict(zip(("hash", "check", "position", "width"), fields), slots=slots)
        return to_list_array(to_struct_array(windows), rows, len(texts))

    def _classify(self, texts: pa.Array) -> tuple[ByteSpans, np.ndarray, np.ndarray]:
        """Tokenize the texts and return the tokens with their hashes and kinds."""
        cased_tokens = _tokenize(texts)
        tokens = _tokenize(pc.utf8_lower(texts))
        is_capitalised = (
            cased_tokens.data[cased_tokens.starts] != tokens.data[tokens.starts]
        ) | (
            cased_tokens.data[cased_tokens.starts + 1] != tokens.data[tokens.starts + 1]
        )
        kinds = np.where(is_capitalised, NAME, LITERAL)
        kinds[_is_digit(tokens.data[tokens.starts])] = NUMBER
        hashes, (vocab_hashes, vocab_kinds) = tokens.hashes(), self._vocabulary
        vocab_indices = (
            pc.index_in(pa.array(hashes), vocab_hashes).fill_null(-1).to_numpy()
        )
        return (
            tokens,
            hashes,
            np.where(vocab_indices < 0, kinds, vocab_kinds[vocab_indices]),
        )

    @cached_property
    def _vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        word_lists = pa.array([self.number_words, self.unit_words, self.function_words])
        words = _tokenize(pc.utf8_lower(word_lists))
        return pa.array(words.hashes()), np.array([NUMBER, UNIT, LITERAL])[words.rows()]


def _merge_adjacent_placeholders(
    tokens: ByteSpans, hashes: np.ndarray, kinds: np.ndarray
) -> tuple[ByteSpans, np.ndarray, np.ndarray]:
    """Merge placeholders of the same kind that are separated by a single space or hyphen."""
    candidates = np.flatnonzero((kinds[1:] == kinds[:-1]) & (kinds[1:] != LITERAL)) + 1
    gap_starts = tokens.ends[candidates - 1]
    is_start = np.ones(len(kinds), bool)
    is_start[candidates] = (tokens.starts[candidates] - gap_starts > 1) | ~np.isin(
        tokens.data[gap_starts], list(b" -")
    )
    starts = np.flatnonzero(is_start)
    lengths = np.diff(starts, append=len(kinds))
    row_offsets = np.searchsorted(starts, tokens.firsts)
    phrases = ByteSpans(
        tokens.data,
        tokens.starts[starts],
        tokens.ends[starts + lengths - 1],
        row_offsets,
    )
    _, ranks = enumerate_group_members(lengths)
    return phrases, np.add.reduceat(hashes * (2 * ranks + 1), starts), kinds[starts]


def _tokenize(texts: pa.Array) -> ByteSpans:
    data, bounds = flatten(texts)
    lowercased = data | 0x20
    is_digit = _is_digit(data)
    is_token_byte = (
        is_digit
        | (data >= 0x80)
        | ((lowercased >= ord("a")) & (lowercased <= ord("z")))
    )
    is_separator = (data[1:-1] == ord(".")) | (data[1:-1] == ord(","))
    is_token_byte[1:-1] |= is_separator & is_digit[:-2] & is_digit[2:]
    # Split on U+0080 to U+00BF and U+2000 to U+20BF (spaces, quotes, dashes and currency signs).
    symbol_starts = np.flatnonzero(data == 0xC2)
    is_token_byte[symbol_starts[:, None] + np.arange(2)] = False
    symbol_starts = np.flatnonzero((data[:-1] == 0xE2) & (data[1:] <= 0x82))
    is_token_byte[symbol_starts[:, None] + np.arange(3)] = False
    return find_byte_runs(data, bounds, is_token_byte)


def _is_digit(data: np.ndarray) -> np.ndarray:
    return (data >= ord("0")) & (data <= ord("9"))
