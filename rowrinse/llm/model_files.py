"""Save and load fitted models so that every batch of a corpus is scored by the same model.

Each model is stored as one NumPy archive on any Hadoop file system. The archive contains only
arrays, so loading it executes no code.
"""

from __future__ import annotations

import io
from dataclasses import astuple

import numpy as np
from pyspark.sql import SparkSession

from rowrinse import storage
from rowrinse.llm.language_id import LanguageModel, SpectrumKernel
from rowrinse.llm.quality_classifier import Network


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    arrays = {"weights": model.weights, "common": model.common}
    languages = np.array(model.languages, str)
    _write_arrays(
        spark, path, kernel=astuple(model.kernel), languages=languages, **arrays
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    arrays = _read(spark, path)
    kernel = SpectrumKernel(*arrays["kernel"].tolist())
    languages = tuple(arrays["languages"].tolist())
    return LanguageModel(kernel, languages, arrays["weights"], arrays["common"])


def save_quality_network(spark: SparkSession, network: Network, path: str) -> None:
    _write_arrays(spark, path, **network._asdict())


def load_quality_network(spark: SparkSession, path: str) -> Network:
    return Network(**_read(spark, path))


def _write_arrays(spark: SparkSession, path: str, **arrays) -> None:
    archive = io.BytesIO()
    np.savez(archive, **arrays)
    storage.write_bytes(spark, path, archive.getvalue())


def _read(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    with np.load(
        io.BytesIO(storage.read_bytes(spark, path)), allow_pickle=False
    ) as archive:
        return dict(archive)
