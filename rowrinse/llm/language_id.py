"""Language identification by kernel ridge regression on a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct n-grams, up to a maximum
length, that two texts share, normalized so that self-similarity is 1. N-grams are taken from the
lowercased UTF-8 bytes, with ASCII digits and punctuation replaced by spaces, and hashed into a fixed
number of buckets. The Nystrom method restricts the solution to the span of a few landmark texts,
and languages are fitted one-vs-rest.

Presence features ignore frequency: in a long text, a few foreign paragraphs or an encoded image
would count as much as all the rest. Texts are therefore split into segments for both training and
scoring, and a text's scores are the length-weighted average of its segments' scores.

The regressions only rank the training languages, and would assign any text in the same script to
one of them. A segment's scores are therefore scaled down when few of its n-grams are common in
those languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from rowrinse.llm.batches import to_struct_array, apply_text_udf, iter_batch_slices
from rowrinse.llm.rows import with_struct_fields
from rowrinse.llm.samples import SampleLimits
from rowrinse.llm.words import flatten, enumerate_group_members

UNDETERMINED = "und"
LETTER_PATTERN = r"\pL"

_PREDICTION_TYPE = "struct<lang_pred: string, score: double, known_score: double>"

# Scores are a scaled softmax over the regression outputs and a constant baseline. The baseline acts
# as an "unknown language" class, so text in an unseen script gets a low score.
_SOFTMAX_SCALE = 20
_UNKNOWN_LANGUAGE_BASELINE = 0.1

# An n-gram is common in a language if it occurs in at least this fraction of its segments. A
# segment's scores drop linearly once its fraction of common n-grams is below the coverage threshold.
_COMMON_NGRAM_THRESHOLD = 0.02
_NGRAM_COVERAGE_THRESHOLD = 0.8

_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256)], np.uint8
)

# The odd number nearest to 2**32 divided by the golden ratio, for multiplicative hashing.
_HASH_FACTOR = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class SpectrumKernel:
    longest_gram: int = 4
    hash_bits: int = 15
    segment_bytes: int = 2**12

    def segments(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split each text evenly; return the segments containing a letter and their source rows."""
        data, bounds = flatten(texts)
        lengths = np.diff(bounds) - 1
        n_segments = -(-lengths // self.segment_bytes)
        rows, segment_indices = enumerate_group_members(n_segments)
        starts = bounds[rows] + lengths[rows] * segment_indices // n_segments[rows]
        while (is_continuation_byte := (data[starts] & 0xC0) == 0x80).any():
            starts += is_continuation_byte
        data = np.delete(data, bounds[1:] - 1)
        offsets = np.append(starts - rows, len(data)).astype(np.int32)
        segments = pa.StringArray.from_buffers(
            len(rows), pa.py_buffer(offsets), pa.py_buffer(data)
        )
        has_letter = pc.match_substring_regex(segments, LETTER_PATTERN).to_numpy(
            zero_copy_only=False
        )
        return segments.filter(has_letter), rows[has_letter]

    def times(self, texts: pa.Array, matrix: np.ndarray) -> np.ndarray:
        """Multiply the texts' L2-normalized presence vectors by a matrix."""
        products = np.empty((len(texts), matrix.shape[1]))
        for batch in iter_batch_slices(texts):
            presence = self._presence(texts[batch])
            products[batch] = (presence.astype(np.float32) @ matrix) / _compute_norms(
                presence
            )
        return products

    def vectors(self, texts: pa.Array) -> np.ndarray:
        """Return one feature vector per text. The dot product of two vectors is the kernel."""
        presence = self._presence(texts)
        return presence / _compute_norms(presence)

    def frequencies(self, texts: pa.Array) -> np.ndarray:
        """Return the fraction of texts with an n-gram in each hash bucket."""
        return sum(
            self._presence(texts[batch]).sum(axis=0)
            for batch in iter_batch_slices(texts)
        ) / len(texts)

    def _presence(self, texts: pa.Array) -> np.ndarray:
        data, bounds = flatten(pc.utf8_lower(texts))
        data = _BYTE_NORMALIZATION_TABLE.take(data)
        n_buckets = 2**self.hash_bits
        # An extra row, dropped on return, collects n-grams that run past the end of their text.
        presence = np.zeros((len(texts) + 1) * n_buckets, bool)
        row_offsets = np.repeat(np.arange(len(texts)) * n_buckets, np.diff(bounds))
        hashes = np.zeros(len(data) + 1, np.uint32)
        for length in range(1, self.longest_gram + 1):
            hashes = (hashes[:-1] + data[length - 1 :] + np.uint32(1)) * _HASH_FACTOR
            row_offsets[np.maximum(bounds[1:] - length, bounds[:-1])] = (
                len(texts) * n_buckets
            )
            presence[
                row_offsets[: len(hashes)] + (hashes >> np.uint32(32 - self.hash_bits))
            ] = True
        return presence.reshape(-1, n_buckets)[:-1]


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``weights`` is the landmark vectors times their coefficients, with one column per language.
    Precomputing this product is equivalent to evaluating the kernel against each landmark, but
    makes prediction cost independent of the number of landmarks. ``common`` is a mask of the same
    shape that marks the hash buckets of each language's common n-grams.
    """

    kernel: SpectrumKernel
    languages: tuple[str, ...]
    weights: np.ndarray
    common: np.ndarray

    def predict(self, texts: pa.Array) -> pa.StructArray:
        segments, rows = self.kernel.segments(texts)
        sizes = pc.binary_length(segments).to_numpy()
        total_sizes = np.bincount(rows, sizes, len(texts))
        scores = np.zeros((len(texts), len(self.languages)))
        np.add.at(
            scores, rows, self._score(segments) * (sizes / total_sizes[rows])[:, None]
        )
        predictions = pa.array(self.languages).take(scores.argmax(axis=1))
        return to_struct_array(
            {
                "lang_pred": pc.if_else(total_sizes > 0, predictions, UNDETERMINED),
                "score": np.round(scores.max(axis=1), 4),
                "known_score": np.round(scores.sum(axis=1), 4),
            }
        )

    def _score(self, segments: pa.Array) -> np.ndarray:
        """Score every segment against every language with a single matrix product."""
        products = self.kernel.times(segments, self._columns)
        raw_scores, uncommon_mass, total_mass = np.hsplit(
            products, [len(self.languages), -1]
        )
        coverage = 1 - uncommon_mass.min(axis=1, keepdims=True) / total_mass
        odds = np.exp(_SOFTMAX_SCALE * (raw_scores - _UNKNOWN_LANGUAGE_BASELINE))
        return (
            odds
            / (1 + odds.sum(axis=1, keepdims=True))
            * (coverage / _NGRAM_COVERAGE_THRESHOLD).clip(0, 1)
        )

    @cached_property
    def _columns(self) -> np.ndarray:
        """The scoring matrix: the weights, uncommon n-gram indicators, and a column of ones.

        There is one indicator column per language and one for all languages combined. Indicators
        are scaled up to correct for uncommon n-grams that collide with a common hash bucket.
        """
        is_uncommon = ~np.column_stack([self.common, self.common.any(axis=1)])
        indicators = is_uncommon * (
            len(is_uncommon) / np.maximum(is_uncommon.sum(axis=0), 1)
        )
        return np.column_stack(
            [self.weights, indicators, np.ones(len(indicators))]
        ).astype(np.float32)


def fit_language_model(
    docs: DataFrame,
    sample_limits: SampleLimits = SampleLimits(),
    n_landmarks: int = 256,
    ridge_alpha: float = 0.01,
    kernel: SpectrumKernel = SpectrumKernel(),
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` of a bounded sample, weighting languages equally.

    Rows with a null id, a null language or no letters are ignored. Every language gets a landmark.
    """
    labeled = docs.select("doc_id", col("lang").alias("label"), "text")
    labeled = labeled.dropna(subset=["doc_id", "label"])
    label_counts = sample_limits.count_labels(labeled)
    examples = sample_limits.collect(
        sample_limits.draw(labeled, label_counts), len(label_counts)
    )
    segments, source_rows = kernel.segments(examples["text"])
    if not len(segments):
        return LanguageModel(kernel, (), np.empty((0, 0)), np.empty((0, 0), bool))
    # Interleave segments round-robin so that one long text doesn't supply all the landmarks.
    order = np.argsort(
        enumerate_group_members(np.bincount(source_rows))[1], kind="stable"
    )
    segments = segments.take(order)
    labels = examples["label"].take(source_rows[order]).dictionary_encode()
    languages = tuple(labels.dictionary.to_pylist())
    class_ids = labels.indices.to_numpy()

    landmark_texts = segments[: max(n_landmarks, len(languages))]
    landmarks = np.concatenate(
        [
            kernel.vectors(landmark_texts[batch])
            for batch in iter_batch_slices(landmark_texts)
        ]
    ).T
    coefficients = _fit_nystrom_ridge(
        kernel.times(segments, landmarks), class_ids, ridge_alpha
    )
    weights = landmarks @ coefficients.astype(np.float32)
    frequencies = [
        kernel.frequencies(segments.filter(class_ids == i))
        for i in range(len(languages))
    ]
    return LanguageModel(
        kernel,
        languages,
        weights,
        np.column_stack(frequencies) >= _COMMON_NGRAM_THRESHOLD,
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add a document-level ``lang_pred`` and a ``score`` from 0 to 1, without a shuffle.

    For long texts, ``score`` approximates the fraction written in that language. ``known_score`` is
    the sum over all training languages: high for a mix of them, and low for any other language.

    Null texts and texts with no letters get ``und`` with scores of 0, as does every text if the
    model has no languages. Ties are broken by the model's language order. Only ``text`` is read, so
    duplicate rows get the same prediction.
    """
    if not model.languages:
        scores = dict.fromkeys(("score", "known_score"), lit(0.0))
        return docs.withColumns({"lang_pred": lit(UNDETERMINED), **scores})
    return with_struct_fields(docs, apply_text_udf(model.predict, _PREDICTION_TYPE))


def _fit_nystrom_ridge(
    similarities: np.ndarray, class_ids: np.ndarray, ridge_alpha: float
) -> np.ndarray:
    """Solve for each landmark's per-class coefficients. Landmarks must be the first examples."""
    n_landmarks = similarities.shape[1]
    class_counts = np.bincount(class_ids)
    eigenvalues, eigenvectors = np.linalg.eigh(similarities[:n_landmarks])
    # Drop near-zero eigenvalues, since duplicate landmarks make the kernel matrix rank-deficient.
    is_significant = eigenvalues > 1e-6 * eigenvalues.max()
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = similarities @ whitening
    weighted = features.T * (class_counts.mean() / class_counts)[class_ids]
    targets = np.eye(len(class_counts))[class_ids]
    penalty = ridge_alpha * np.eye(features.shape[1])
    return whitening @ np.linalg.solve(
        weighted @ features + penalty, weighted @ targets
    )


def _compute_norms(presence: np.ndarray) -> np.ndarray:
    counts = [max(np.count_nonzero(row), 1) for row in presence]
    return np.sqrt(counts, dtype=np.float32)[:, None]
