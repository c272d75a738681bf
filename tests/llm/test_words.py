"""Tests for vectorized word tokenization, hashing and sampling."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rowrinse.llm.batches import SLICE_BYTES, SLICE_ROWS, iter_batch_slices
from rowrinse.llm.samples import SampleLimits
from rowrinse.llm.words import find_words, window_hashes
from tests.llm.support import split_words
from tests.support import table

TEXTS = st.lists(
    st.none() | st.text("ab\0é😀 \x1c \t\n\v\f\r", max_size=60), min_size=2
)


@settings(max_examples=200)
@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_ngrams_match(texts, width):
    words = find_words(pa.array(texts, pa.string())[1:])
    tokenized = [split_words(text) for text in texts[1:]]
    ngrams = [
        tuple(tokens[i : i + width])
        for tokens in tokenized
        for i in range(len(tokens) - width + 1)
    ]
    hashes = window_hashes(words.hashes(), width)[words.windows(width)[0]]
    assert words.counts().tolist() == [len(tokens) for tokens in tokenized]
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_long_word_hash_depends_on_every_byte():
    variants = ["a" * i + "b" + "a" * (99 - i) for i in range(100)]
    assert len(set(find_words(pa.array(variants)).hashes())) == 100


def test_batch_slices_cover_all_rows_within_size_limits():
    texts = pa.array(
        ["x" * 3 * SLICE_BYTES, None, *[""] * 1000, *["y" * (SLICE_BYTES // 3)] * 10]
    )
    slices = list(iter_batch_slices(texts))
    assert [i for row_slice in slices for i in range(len(texts))[row_slice]] == list(
        range(len(texts))
    )
    assert all(len(texts[row_slice]) <= SLICE_ROWS for row_slice in slices)
    assert all(texts[row_slice].nbytes < 2 * SLICE_BYTES for row_slice in slices[1:])


def test_sample_respects_limits_and_keeps_rare_labels_regardless_of_partitioning():
    rows = [(i, "rare" if i < 3 else "common", f"{i:010d}") for i in range(2000)]
    labelled_df = table("doc_id bigint, label string, text string", *rows)

    def collect_sample(limits, df):
        return limits.collect(limits.draw(df, limits.count_labels(df)), 2).to_pydict()

    row_limited = collect_sample(SampleLimits(max_rows=40), labelled_df)
    assert (
        row_limited["label"].count("rare"),
        row_limited["label"].count("common"),
    ) == (3, 20)
    assert (
        collect_sample(SampleLimits(max_rows=40), labelled_df.repartition(5))
        == row_limited
    )
    assert (
        len(collect_sample(SampleLimits(max_bytes=100), labelled_df)["text"]) == 3 + 5
    )
    with pytest.raises(ValueError, match="more labels"):
        SampleLimits(max_rows=1).count_labels(labelled_df)
