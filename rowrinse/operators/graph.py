"""Chain resolution and connected components in a logarithmic number of iterations.

Each iteration is materialized to the shared workspace, so query plans stay small and losing an
executor costs at most the current iteration.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
)

from rowrinse.operators.skew import (
    find_hot_keys,
    find_hot_keys_from_counts,
    join_skewed,
)
from rowrinse.workspace import materialize, materialize_and_count, release_materialized


def resolve_chains(links: DataFrame) -> DataFrame:
    """Resolve ``node`` to ``target`` links (one per node) to the terminal node of each chain.

    Returns every node with its final ``target`` and the ``hops`` to it; both are null if the chain
    is part of or leads into a cycle. Pointer jumping doubles the distance covered per iteration.
    Once an iteration resolves no chains, only cycles remain.
    """
    initial = links.select("node", "target", lit(1).cast("long").alias("hops"))
    unresolved, n_unresolved = materialize_and_count(
        initial.withColumn("ended", lit(False))
    )
    resolved: list[DataFrame] = []
    while n_unresolved:
        successors = reduce(DataFrame.unionByName, resolved, unresolved).select(
            col("node").alias("target"),
            struct("target", "hops", "ended").alias("onward"),
        )
        hot_targets = find_hot_keys(unresolved, ["target"], n_unresolved)
        advanced = join_skewed(
            unresolved, successors, ["target"], "left", hot_targets
        ).select(
            "node",
            coalesce("onward.target", "target").alias("target"),
            (col("hops") + coalesce("onward.hops", lit(0))).alias("hops"),
            coalesce("onward.ended", lit(True)).alias("ended"),
        )
        advanced, n_resolved = materialize_and_count(advanced, where=col("ended"))
        resolved.append(advanced.filter("ended"))
        unresolved = advanced.filter(~col("ended"))
        n_unresolved = n_unresolved - n_resolved
        if not n_resolved:
            break
    chains = reduce(DataFrame.unionByName, resolved, unresolved)
    result_columns = {
        name: when(col("ended"), col(name)) for name in ("target", "hops")
    }
    return chains.withColumns(result_columns).drop("ended")


def link_nodes_by_shared_value(node_values: DataFrame) -> DataFrame:
    """Build edges ``a``-``b`` that connect each ``node`` to the others with the same ``value``.

    Each node is linked only to the smallest in its group, ``b``, rather than pairwise, so a value
    shared by a million nodes produces a million edges.
    """
    node_values, n_rows = materialize_and_count(
        node_values.select("node", "value").distinct()
    )
    min_nodes = node_values.groupBy("value").agg(F.min("node").alias("b"))
    hot_values = find_hot_keys(node_values, ["value"], n_rows)
    edges = join_skewed(node_values, min_nodes, ["value"], hot_keys=hot_values)
    return edges.select(col("node").alias("a"), "b").filter(col("a") != col("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``component`` and component ``size`` for the undirected edges ``a``-``b``.

    A component's ID is its smallest node. Nodes with only self-loops are excluded.
    """
    non_root_nodes = find_min_reachable_nodes(edges)
    sizes = materialize(
        non_root_nodes.groupBy("component").agg((count("*") + 1).alias("size"))
    )
    hot_components = find_hot_keys_from_counts(sizes, ["component"], "size")
    members = join_skewed(non_root_nodes, sizes, ["component"], hot_keys=hot_components)
    return sizes.select(
        col("component").alias("node"), "component", "size"
    ).unionByName(members)


def find_min_reachable_nodes(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` of edges ``a``-``b`` to its minimum reachable node, ``component``.

    Large-star and small-star steps alternate (Kiveris, Lattanzi, Mirrokni, Rastogi and
    Vassilvitskii, 2014) until no edge changes. Edges that already form stars take one iteration.
    """
    oriented_edges = edges.filter(col("a") != col("b")).select(
        greatest("a", "b").alias("high"), least("a", "b").alias("low")
    )
    edges, n_edges = materialize_and_count(oriented_edges)
    n_changes = n_edges
    while n_changes:
        hot_nodes = find_hot_keys(
            edges.select(explode(array("high", "low"))), ["col"], n_edges
        )
        large_star_edges, n_large_changes = materialize_and_count(
            _large_star(edges, hot_nodes), col("moved")
        )
        release_materialized(edges)
        edges, n_small_changes = materialize_and_count(
            _small_star(large_star_edges, hot_nodes), col("moved")
        )
        release_materialized(large_star_edges)
        n_changes = n_large_changes + n_small_changes
    return edges.select(col("high").alias("node"), col("low").alias("component"))


def _large_star(edges: DataFrame, hot_nodes: list[int]) -> DataFrame:
    """Replace each edge's ``low`` node with its smallest lower neighbour, then deduplicate."""
    joined = join_skewed(
        edges, _find_min_neighbours(edges, "low"), ["low"], "left", hot_nodes
    )
    grouped = joined.groupBy("high", coalesce("smallest", "low").alias("low"))
    return grouped.agg(bool_or(col("smallest").isNotNull()).alias("moved"))


def _small_star(edges: DataFrame, hot_nodes: list[int]) -> DataFrame:
    """Reconnect each node and its other lower neighbours to its smallest lower neighbour."""
    joined = join_skewed(
        edges, _find_min_neighbours(edges, "high"), ["high"], hot_keys=hot_nodes
    )
    moved = col("low") != col("smallest")
    high = when(moved, col("low")).otherwise(col("high"))
    return joined.select(
        high.alias("high"), col("smallest").alias("low"), moved.alias("moved")
    )


def _find_min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return edges.groupBy(col("high").alias(join_key)).agg(
        F.min("low").alias("smallest")
    )
