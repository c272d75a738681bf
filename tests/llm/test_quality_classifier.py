"""Tests for the convolutional quality classifier: gradients, text coverage and held-out accuracy."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from rowrinse.llm import queries
from rowrinse.llm.quality_classifier import (
    Network,
    TrainingConfig,
    fit_quality_network,
    score_quality,
)
from tests.llm.support import assert_input_columns_preserved, documents, generate_text
from tests.support import get_query_plan, read_table_rows, table

LABEL_SCHEMA = "doc_id bigint, quality int"
FAST_TRAINING_CONFIG = TrainingConfig(n_filters=8, n_steps=150)
LOW_QUALITY_TEXT = " $$$ ### " * 5


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    network = Network(
        *[rng.normal(0, 0.3, shape) for shape in [(3, 257, 2), (4, 3), 3, 3, 1]]
    )
    texts = pa.array([generate_text(1, 90), "", "ab", "ab" * 200])
    labels = np.array([1, 0, 1, 0])
    weights = np.array([1.0, 2.0, 0.5, 1.0])

    def compute_loss(model):
        scores = model.probabilities(texts).to_numpy()
        return -weights @ np.log(np.where(labels, scores, 1 - scores))

    for name, gradient in network.gradients(texts, labels, weights)._asdict().items():
        step = 1e-7 * rng.normal(size=gradient.shape)
        perturbed = network._replace(**{name: getattr(network, name) + step})
        assert compute_loss(perturbed) - compute_loss(network) == pytest.approx(
            (gradient * step).sum(), rel=1e-3
        )


def test_detects_low_quality_text_at_any_position_and_handles_edge_cases():
    rows = [
        (
            i,
            generate_text(i, 20 + i)
            + LOW_QUALITY_TEXT * (i % 2)
            + generate_text(-i, i % 90),
        )
        for i in range(300)
    ]
    labels = [(i, 1 - i % 2) for i in range(300)]
    rows += [(300, None), (301, ""), (None, "no id"), rows[0]]
    labels += [(300, 0), (301, None), (None, 1), (999, 1), (0, 1), (1, 7)]
    network = fit_quality_network(
        documents(rows), table(LABEL_SCHEMA, *labels), FAST_TRAINING_CONFIG
    )

    long_text = generate_text("long", 200_000)
    test_rows = [
        (1, long_text),
        (2, long_text + LOW_QUALITY_TEXT),
        (3, LOW_QUALITY_TEXT + long_text),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    scored_df = score_quality(documents([*test_rows, (5, "")]), network)
    scores = dict(scored_df.select("doc_id", "score").collect())
    assert max(scores[2], scores[3]) < 0.5 < scores[1]
    assert scores[4] == scores[5] and all(0 <= score <= 1 for score in scores.values())
    assert scored_df.count() == 7 and "Exchange" not in get_query_plan(scored_df)
    assert_input_columns_preserved(scored_df, "score")


def test_returns_neutral_score_without_training_labels():
    network = fit_quality_network(
        documents([]), table(LABEL_SCHEMA), FAST_TRAINING_CONFIG
    )
    assert score_quality(documents([(1, "text")]), network).first().score == 0.5
    assert score_quality(documents([]), network).collect() == []


def test_held_out_recall_exceeds_threshold_for_both_classes(spark, medium_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(medium_dir, "labels")
    }
    predictions = queries.quality_classifier(spark, medium_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in predictions
    )
    for label in (0, 1):
        class_rows = [
            row
            for row in predictions
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) > 0.8
