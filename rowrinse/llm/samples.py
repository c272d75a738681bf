"""Bounded, deterministic text samples for fitting models and profiling rules."""

from __future__ import annotations

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    map_from_arrays,
    octet_length,
    row_number,
    xxhash64,
)

# Oversample each label by this factor, plus a few extra rows, before applying its quota.
_OVERSAMPLING_FACTOR = 1.25
_OVERSAMPLING_EXTRA_ROWS = 20


@dataclass(frozen=True)
class SampleLimits:
    """Limits a sample to ``max_rows`` untruncated texts and ``max_bytes`` of text in total."""

    max_rows: int = 4_000
    max_bytes: int = 32 * 2**20
    seed: int = 0

    def count_labels(self, df: DataFrame) -> dict:
        """Count rows per ``label``. The number of labels must not exceed ``max_rows``."""
        label_counts = df.groupBy("label").count().limit(self.max_rows + 1).collect()
        if len(label_counts) > self.max_rows:
            raise ValueError(
                f"There are more labels than the {self.max_rows} rows of the sample"
            )
        return dict(label_counts)

    def draw(self, df: DataFrame, label_counts: dict) -> DataFrame:
        """Draw a stratified sample by ``doc_id`` hash, with an equal quota per counted ``label``.

        Rows are filtered map-side, so little more than the final sample is shuffled.
        """
        if not label_counts:
            return df.withColumn("rank", lit(0)).limit(0)
        quota = self.max_rows // len(label_counts)
        fractions = [
            (quota * _OVERSAMPLING_FACTOR + _OVERSAMPLING_EXTRA_ROWS) / count
            for count in label_counts.values()
        ]
        fraction = map_from_arrays(lit(list(label_counts)), lit(fractions))[
            col("label")
        ]
        uniform_hash = xxhash64(lit(self.seed), "doc_id") / 2.0**64 + 0.5
        sampled = df.filter(uniform_hash < fraction).distinct()
        rank = row_number().over(
            Window.partitionBy("label").orderBy(uniform_hash, *df.columns)
        )
        return sampled.withColumn("rank", rank).filter(col("rank") <= quota)

    def collect(self, sampled: DataFrame, n_labels: int) -> pa.RecordBatch:
        """Collect ``label`` and ``text`` within a per-label byte budget, interleaving labels."""
        size = octet_length("text")
        byte_budget = self.max_bytes // max(n_labels, 1)
        window = Window.partitionBy("label").orderBy("rank", "text")
        table = (
            sampled.fillna({"text": ""})
            .filter(size <= byte_budget)
            .withColumn("bytes_so_far", F.sum(size).over(window))
            .filter(col("bytes_so_far") <= byte_budget)
            .orderBy("rank", "label", "text")
            .limit(self.max_rows)
            .select("label", "text")
            .toArrow()
        )
        return pa.record_batch(
            [column.combine_chunks() for column in table], table.column_names
        )
