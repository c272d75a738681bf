"""Quality gate that quarantines a tenant's daily batch when too many of its rows have blank keys."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from rowrinse.functions.text import all_not_blank
from rowrinse.operators.cleanse import cleanse
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.sinks.writers import write_parquet
from rowrinse.tables import KEY_COLUMNS
from rowrinse.workspace import materialize

TENANT_DAY_KEYS = ["tenant_id", "landed_day"]


def publish_with_quality_gate(
    deliveries_df: DataFrame,
    published_path: str,
    quarantine_path: str,
    max_blank_ratio: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Cleanse and publish the batches that pass the gate, and quarantine the others unchanged.

    Each tenant's daily batch is validated and cleansed independently. Returns one result per batch,
    including its row count in the published files.
    """
    df = deliveries_df.withColumn("landed_day", col("landed_at").cast("date"))
    n_rows = count("*")
    n_blank = count_if(~all_not_blank(KEY_COLUMNS))
    passed = n_blank * max_blank_ratio.denominator <= n_rows * max_blank_ratio.numerator
    results_df = materialize(
        df.groupBy(*TENANT_DAY_KEYS).agg(
            n_rows.alias("n_rows"), n_blank.alias("n_blank"), passed.alias("passed")
        )
    )

    hot_keys = find_hot_keys_from_counts(results_df, TENANT_DAY_KEYS, "n_rows")
    status_df = results_df.select(*TENANT_DAY_KEYS, "passed")
    flagged_df = join_skewed(df, status_df, TENANT_DAY_KEYS, hot_keys=hot_keys)
    write_parquet(
        flagged_df.filter(~col("passed")).select(deliveries_df.columns), quarantine_path
    )
    passed_df = flagged_df.filter("passed").select(df.columns).drop("landed_at")
    published_df = write_parquet(cleanse(passed_df), published_path)

    counts_df = published_df.groupBy(*TENANT_DAY_KEYS).agg(
        count("*").alias("n_published")
    )
    return results_df.join(counts_df, TENANT_DAY_KEYS, "left").fillna(
        {"n_published": 0}
    )
