"""Tests for language identification: the spectrum kernel, edge cases and held-out accuracy."""

import base64
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowrinse.llm import queries
from rowrinse.llm.language_id import (
    SpectrumKernel,
    fit_language_model,
    identify_languages,
)
from tests.llm.support import assert_input_columns_preserved, documents
from tests.support import assert_rows_equal, get_query_plan, read_table_rows

# Synthetic languages that share an alphabet and differ only in letter order.
SYLLABLES = {
    "ka": ["ka", "mi", "to"],
    "ak": ["ak", "im", "ot"],
    "ki": ["ki", "mo", "ta"],
}


def generate_language_text(language, n_words, seed):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=3)) for _ in range(n_words)
    )


def test_kernel_counts_distinct_shared_ngrams_of_each_length():
    texts = ["Banana", "bandana bandana", "é", "", "a"]
    encoded_texts = [text.lower().encode() for text in texts]
    ngrams = [
        {t[start : start + n] for n in (1, 2, 3, 4) for start in range(len(t) - n + 1)}
        for t in encoded_texts
    ]
    expected = [
        [len(x & y) / max(len(x) * len(y), 1) ** 0.5 for x in ngrams] for y in ngrams
    ]
    vectors = SpectrumKernel(hash_bits=20).vectors(pa.array(texts))
    assert vectors @ vectors.T == pytest.approx(np.array(expected), abs=1e-6)
    assert not SpectrumKernel().vectors(pa.array([None], pa.string())).any()


def test_identifies_languages_and_handles_edge_cases():
    rows = [(i, generate_language_text("ka", 30, i), "ka") for i in range(200)] + [
        (200, generate_language_text("ki", 30, 0), "ki")
    ]
    rows += [
        (300 + i, generate_language_text("ak", 30, i % 3), "ak") for i in range(20)
    ]
    rows += [
        (400, None, "ka"),
        (401, "123", "digits"),
        (402, "kami", None),
        (None, "x", "x"),
    ]
    model = fit_language_model(documents([*rows, rows[0]], "lang"), n_landmarks=16)
    assert sorted(model.languages) == sorted(SYLLABLES)

    known_language_rows = [
        (None, generate_language_text(language, n, 999), language)
        for language in SYLLABLES
        for n in (4, 100_000)
    ]
    undetermined_rows = [(1, text, "und") for text in (None, "", "", "12 + 3 😀")]
    result_df = identify_languages(
        documents(
            [*known_language_rows, *undetermined_rows, (2, "Ελληνικά", None)], "lang"
        ),
        model,
    )
    for row in result_df.drop("text").collect():
        assert row.lang_pred == row.lang or (
            row.lang is None and row.lang_pred in SYLLABLES
        )
        assert 0.5 < row.score <= 1 if row.lang in SYLLABLES else 0 <= row.score < 0.5
    assert "Exchange" not in get_query_plan(result_df)
    assert_input_columns_preserved(result_df, "lang_pred", "score")


def test_segments_cover_text_without_splitting_characters():
    texts = [None, "aé語𐐀" * 50, "", "12 34", "x", "語" * 7]
    segments, row_indices = SpectrumKernel(segment_bytes=16).segments(
        pa.array(["before", *texts])[1:]
    )
    reassembled = [
        "".join(segments.filter(row_indices == i).to_pylist())
        for i in range(len(texts))
    ]
    assert reassembled == ["", texts[1], "", "", "x", texts[5]]
    assert max(len(segment.encode()) for segment in segments.to_pylist()) < 16 + 4


def test_predicts_dominant_language_for_long_text():
    rows = [
        (i, generate_language_text(language, 30, i), language)
        for i, language in enumerate(list(SYLLABLES) * 20)
    ]
    model = fit_language_model(documents(rows, "lang"))
    base64_image = base64.b64encode(random.Random(0).randbytes(30_000)).decode()
    quotations = " ".join(
        generate_language_text(language, 300, 0) for language in SYLLABLES
    )
    texts = [
        f"{quotations} {base64_image} {generate_language_text(language, 80_000, 1)}"
        for language in SYLLABLES
    ]
    predictions = model.predict(pa.array(texts)).to_pylist()
    assert [row["lang_pred"] for row in predictions] == list(SYLLABLES)
    assert all(row["score"] > 0.9 for row in predictions)


def test_predicts_undetermined_without_training_data():
    model = fit_language_model(documents([], "lang"))
    result_df = identify_languages(documents([(1, "text")]), model)
    assert_rows_equal(result_df.select("lang_pred", "score"), [("und", 0.0)])
    assert identify_languages(documents([]), model).collect() == []


def test_held_out_accuracy_exceeds_threshold(spark, medium_dir):
    languages = {
        row["doc_id"]: row["lang"] for row in read_table_rows(medium_dir, "documents")
    }
    predictions = queries.language_id(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in predictions
    )
    assert (
        np.mean(
            [
                row.lang_pred == languages[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        > 0.98
    )
