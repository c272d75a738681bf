"""A byte-level convolutional network that scores the quality of whole documents.

Each text is split into overlapping chunks. Learned filters are convolved over each chunk's bytes
and max-pooled within it. The max and mean over all chunks then pass through one hidden layer to
produce a probability. The max captures whether a pattern occurs at all, and the mean captures how
much of the text contains it, which also detects text that repeats a few words.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col

from rowrinse.llm.batches import apply_text_udf
from rowrinse.llm.samples import SampleLimits
from rowrinse.llm.words import flatten, enumerate_group_members

# Filter positions per chunk. Chunks extend past the stride so that the last window fits.
CHUNK_STRIDE = 128

# Pads texts that are shorter than one chunk.
_PADDING_SYMBOL = 256
# Sized so that a batch's feature maps fit in a CPU core's cache.
_CHUNKS_PER_BATCH = 16


@dataclass(frozen=True)
class TrainingConfig:
    """Network architecture and hyperparameters for training with Adam on a bounded ``sample``."""

    sample: SampleLimits = SampleLimits()
    n_filters: int = 32
    filter_width: int = 4
    n_hidden: int = 16
    n_steps: int = 300
    batch_size: int = 32
    learning_rate: float = 0.01


class Network(NamedTuple):
    """Model weights. ``filters[k, s]`` holds each filter's weight for symbol s at offset k."""

    filters: np.ndarray
    hidden: np.ndarray
    hidden_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> pa.Array:
        chunks, counts = _split_into_chunks(texts, len(self.filters))
        pooled = np.concatenate(
            [self._convolve(batch).max(axis=0) for batch in _parts(chunks)]
        )
        return pa.array(self._decide(_pool_chunk_features(pooled, counts))[1])

    def gradients(
        self, texts: pa.Array, labels: np.ndarray, sample_weights: np.ndarray
    ) -> Network:
        """Compute the gradient of the weighted cross-entropy loss for each model parameter."""
        width, _, n_filters = self.filters.shape
        chunks, counts = _split_into_chunks(texts, width)
        max_indices = np.concatenate(
            [self._convolve(batch).argmax(axis=0) for batch in _parts(chunks)]
        )
        # With max pooling, only the symbols in each filter's argmax window receive a gradient.
        symbols = [
            chunks[max_indices + k, np.arange(len(max_indices))[:, None]]
            for k in range(width)
        ]
        filter_indices = np.arange(n_filters)
        pooled = sum(self.filters[k][symbols[k], filter_indices] for k in range(width))
        features = _pool_chunk_features(pooled, counts)
        activations, probabilities = self._decide(features)

        d_logits = (probabilities - labels) * sample_weights
        d_hidden = np.outer(d_logits, self.output) * (1 - activations**2)
        d_max, d_mean = np.hsplit(d_hidden @ self.hidden.T, 2)
        rows, _ = enumerate_group_members(counts)
        is_max = (pooled == features[rows, :n_filters]).astype(np.float64)
        n_maxima = np.add.reduceat(is_max, np.cumsum(counts) - counts)
        d_pooled = is_max * (d_max / n_maxima)[rows] + (d_mean / counts[:, None])[rows]
        d_filters = np.zeros(self.filters.shape)
        for k in range(width):
            flat_indices = symbols[k] * n_filters + filter_indices
            np.add.at(d_filters[k].ravel(), flat_indices.ravel(), d_pooled.ravel())
        d_output = activations.T @ d_logits, d_logits.sum(keepdims=True)
        return Network(
            d_filters, features.T @ d_hidden, d_hidden.sum(axis=0), *d_output
        )

    def _convolve(self, chunks: np.ndarray) -> np.ndarray:
        """Return feature maps indexed by position, chunk and filter.

        For one-hot encoded bytes, multiplication reduces to a table lookup.
        """
        feature_maps = self.filters[0].take(chunks[:CHUNK_STRIDE], axis=0)
        for k in range(1, len(self.filters)):
            feature_maps += self.filters[k].take(chunks[k : k + CHUNK_STRIDE], axis=0)
        return feature_maps

    def _decide(self, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        activations = np.tanh(features @ self.hidden + self.hidden_bias)
        return activations, 1 / (
            1 + np.exp(-(activations @ self.output + self.output_bias))
        )


def fit_quality_network(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> Network:
    """Train on documents sampled from ``labels``, which has ``doc_id`` and ``quality`` columns.

    Only labels 0 and 1 are used. Both classes get the same sample quota and are reweighted to their
    original proportions. Duplicate labels are sampled once; conflicting labels are sampled
    separately. If no labelled document is found, the network scores every text 0.5.
    """
    binary_labels = labels.select("doc_id", col("quality").cast("int").alias("label"))
    binary_labels = binary_labels.filter(
        col("label").isin(0, 1) & col("doc_id").isNotNull()
    )
    label_counts = config.sample.count_labels(binary_labels)
    sampled_docs = docs.select("doc_id", "text").join(
        broadcast(config.sample.draw(binary_labels, label_counts)), "doc_id"
    )
    sample = config.sample.collect(sampled_docs, len(label_counts))
    return _train(sample["text"], sample["label"].to_numpy(), label_counts, config)


def score_quality(docs: DataFrame, network: Network) -> DataFrame:
    """Add a ``score`` column with the probability of label 1, without a shuffle.

    Texts are never truncated, and null texts are treated as empty. Only ``text`` is read, so
    duplicate rows get the same score.
    """
    return docs.withColumn(
        "score", F.round(apply_text_udf(network.probabilities, "double"), 9)
    )


def _train(
    texts: pa.Array, labels: np.ndarray, label_counts: dict, config: TrainingConfig
) -> Network:
    rng = np.random.default_rng(config.sample.seed)
    network = _initialize_network(config, rng)
    if not len(labels):
        return network
    sample_weights = (
        np.array([label_counts[label] for label in labels])
        / np.bincount(labels)[labels]
    )
    sample_weights /= sample_weights.mean() * config.batch_size
    first_moments, second_moments = (
        [np.zeros(param.shape) for param in network] for _ in range(2)
    )
    for step in range(1, config.n_steps + 1):
        batch = rng.integers(len(labels), size=config.batch_size)
        gradients = network.gradients(
            texts.take(batch), labels[batch], sample_weights[batch]
        )
        learning_rate = config.learning_rate * min(
            1, 2 * (1 - (step - 1) / config.n_steps)
        )
        for param, gradient, m, v in zip(
            network, gradients, first_moments, second_moments, strict=True
        ):
            m += 0.1 * (gradient - m)
            v += 0.01 * (gradient**2 - v)
            param -= (
                learning_rate
                * m
                / (1 - 0.9**step)
                / (np.sqrt(v / (1 - 0.99**step)) + 1e-6)
            )
    return network


def _initialize_network(config: TrainingConfig, rng: np.random.Generator) -> Network:
    shape = config.filter_width, _PADDING_SYMBOL + 1, config.n_filters
    n_inputs = 2 * config.n_filters
    return Network(
        filters=rng.normal(0, 0.1, shape).astype(np.float32),
        hidden=rng.normal(0, n_inputs**-0.5, (n_inputs, config.n_hidden)),
        hidden_bias=np.zeros(config.n_hidden),
        output=np.zeros(config.n_hidden),
        output_bias=np.zeros(1),
    )


def _split_into_chunks(
    texts: pa.Array, filter_width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a symbol matrix with one column per chunk, and the number of chunks per text.

    The last chunk is aligned with the end of its text, so only short texts need padding.
    """
    data, offsets = flatten(texts)
    chunk_length = CHUNK_STRIDE + filter_width - 1
    lengths = np.diff(offsets) - 1
    last_starts = np.maximum(lengths - chunk_length, 0)
    counts = 1 + -(-last_starts // CHUNK_STRIDE)
    rows, chunk_indices = enumerate_group_members(counts)
    starts = offsets[rows] + np.minimum(chunk_indices * CHUNK_STRIDE, last_starts[rows])
    windows = sliding_window_view(np.pad(data, (0, chunk_length)), chunk_length)
    chunks = windows[starts].astype(np.int16)
    chunks[np.arange(chunk_length) >= lengths[rows, None]] = _PADDING_SYMBOL
    return chunks.T, counts


def _parts(chunks: np.ndarray) -> list[np.ndarray]:
    return np.hsplit(
        chunks, range(_CHUNKS_PER_BATCH, chunks.shape[1], _CHUNKS_PER_BATCH)
    )


def _pool_chunk_features(pooled: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the max and mean of each filter's output over each text's chunks."""
    starts = np.cumsum(counts) - counts
    means = np.add.reduceat(pooled, starts, dtype=np.float64) / counts[:, None]
    return np.hstack([np.maximum.reduceat(pooled, starts), means])
