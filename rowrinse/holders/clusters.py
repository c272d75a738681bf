"""Cluster accounts into customers by shared SSN or email address."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, array_compact, coalesce, col, explode, lit

from rowrinse.functions.identifiers import normalize_email, normalize_ssn
from rowrinse.operators.cleanse import drop_blank_keys
from rowrinse.operators.graph import connected_components, link_nodes_by_shared_value


def build_identity_clusters(records: DataFrame) -> DataFrame:
    """Return each account with its cluster ID (the smallest account number) and cluster size.

    Links are transitive and are drawn from all versions of each account.
    """
    valid_records = drop_blank_keys(records, ["acct_num"]).withColumnRenamed(
        "acct_num", "node"
    )
    # Only emails contain an @, so the two identifier types can't collide.
    identifiers = array_compact(
        array(normalize_ssn(col("ssn")), normalize_email(col("email")))
    )
    components = connected_components(
        link_nodes_by_shared_value(
            valid_records.withColumn("value", explode(identifiers))
        )
    )
    accounts = valid_records.select("node").distinct()
    return accounts.join(components, "node", "left").select(
        col("node").alias("acct_num"),
        coalesce("component", "node").alias("cluster_id"),
        coalesce("size", lit(1)).alias("cluster_size"),
    )
