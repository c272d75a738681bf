"""Tests that saving and reloading a model preserves its predictions exactly."""

import pyarrow as pa

from rowrinse.llm import model_files
from rowrinse.llm.language_id import SpectrumKernel, fit_language_model
from rowrinse.llm.quality_classifier import TrainingConfig, fit_quality_network
from tests.llm.support import documents, generate_text
from tests.support import table

ROWS = [(1, generate_text(1, 60), "xx"), (2, "Ελληνικά κείμενα", "ελ")]
TEXTS = pa.array([generate_text(2, 300), "κείμενα", "", None])


def test_language_model_save_load_round_trip(spark, tmp_path):
    path = str(tmp_path / "models" / "languages.npz")
    model = fit_language_model(documents(ROWS, "lang"), kernel=SpectrumKernel(3, 12))
    model_files.save_language_model(spark, model, path)
    assert model_files.load_language_model(spark, path).predict(TEXTS) == model.predict(
        TEXTS
    )

    model_files.save_language_model(
        spark, fit_language_model(documents([], "lang")), path
    )
    assert model_files.load_language_model(spark, path).languages == ()


def test_quality_network_save_load_round_trip(spark, tmp_path):
    path = str(tmp_path / "quality.npz")
    labels_df = table("doc_id bigint, quality int", (1, 1), (2, 0))
    network = fit_quality_network(
        documents(ROWS, "lang"), labels_df, TrainingConfig(n_filters=4, n_steps=5)
    )
    model_files.save_quality_network(spark, network, path)
    loaded = model_files.load_quality_network(spark, path)
    assert loaded.probabilities(TEXTS) == network.probabilities(TEXTS)
