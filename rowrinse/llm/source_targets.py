"""Per-source word targets for a data mix. Sources are DataFrame rows, so any number is supported."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, count_if, least, lit, when

from rowrinse.operators.ordering import with_global_row_number
from rowrinse.tables import literal_table

# Weights by source name, or a sequence cycled over the sources in code point order, nulls last.
Weights = Mapping[str | None, float] | Sequence[float]


def assign_source_weights(sources_df: DataFrame, weights: Weights) -> DataFrame:
    """Add a zero-based ``source_no`` and a ``weight`` (0 if unspecified) for each ``source``."""
    numbered_df = with_global_row_number(
        sources_df, [asc_nulls_last("source")], "source_no"
    )
    numbered_df = numbered_df.withColumn("source_no", col("source_no") - 1)
    if not isinstance(weights, Mapping):
        weight_cycle = [float(weight) for weight in weights] or [0.0]
        cycle_index = (col("source_no") % len(weight_cycle)).cast("int")
        return numbered_df.withColumn("weight", lit(weight_cycle)[cycle_index])
    weight_rows = [(name, float(weight)) for name, weight in weights.items()]
    weights_df = literal_table(
        sources_df.sparkSession, weight_rows, "name string, weight double"
    )
    joined_df = numbered_df.join(
        weights_df, col("source").eqNullSafe(col("name")), "left"
    )
    return joined_df.drop("name").fillna({"weight": 0.0})


def water_fill(df: DataFrame, budget: float) -> DataFrame:
    """Add a ``target`` column that allocates ``budget`` by ``weight``, capped at ``limit``.

    Any excess is redistributed among the uncapped rows until no row exceeds its limit. Each
    iteration runs one aggregation and caps all over-limit rows at once. Weights are summed as
    decimals, so the result doesn't depend on row order.
    """
    limit, weight = col("limit"), col("weight")
    allocation, prev_n_capped = lit(0.0), -1
    while True:
        is_capped = allocation > limit
        n_capped, capped_total, uncapped_weight = df.agg(
            count_if(is_capped),
            F.sum(when(is_capped, limit).otherwise(0)),
            F.sum(when(~is_capped, weight.cast("decimal(38, 18)"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return df.withColumn("target", least(limit, allocation))
        allocation = weight * (budget - capped_total) / float(uncapped_weight)
        prev_n_capped = n_capped
