"""Random assignment of blocks from multiple sources to shards, emulating a global shuffle.

The root of a binary tree holds every source's block quota and all shards. Each node assigns a
multivariate hypergeometric sample of its blocks to its left child and the rest to its right child.
Every quota is met exactly, shard sizes differ by at most one block, and each shard gets an unbiased
random mix, without a global sort. Sampling uses Spark expressions and is deterministic for a seed.

Each node is one row. To bound the row size, every group of ``SOURCES_PER_TREE`` sources gets its
own tree over all shards, so shard sizes may differ by up to one block per tree.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    call_function,
    ceil,
    col,
    collect_list,
    explode,
    expr,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from rowrinse.session import get_shuffle_partitions

SOURCES_PER_TREE = 256

# Number of tree levels between repartitions, which spread the nodes across all tasks.
_LEVELS_PER_STAGE = 8
# By Hoeffding's bound, a sample deviates from its mean by more than this factor times the square
# root of the smaller class size with probability below 1e-17.
_MAX_STANDARD_DEVIATIONS = 4.5


def assign_blocks_to_shards(
    quotas_df: DataFrame, n_shards: int, seed: int
) -> DataFrame:
    """Assign a ``shard`` to each ``block``, given a quota of ``n_blocks`` per ``source_no``.

    Shard, block and source numbers are zero-based.
    """
    zero = lit(0).cast("long")
    run = _fields(source_no=col("source_no"), first=zero, count=col("n_blocks"))
    nodes_df = (
        quotas_df.filter("n_blocks > 0")
        .groupBy(expr(f"source_no div {SOURCES_PER_TREE}").alias("tree"))
        .agg(sort_array(collect_list(run)).alias("runs"))
        .withColumns({"shard": zero, "n_shards": lit(n_shards).cast("long")})
    )
    left_counts = _sample_left_counts(seed)
    children = inline(_split_node(col("left")))
    for level in range(1, (n_shards - 1).bit_length() + 1):
        nodes_df = (
            nodes_df.withColumn("left", left_counts)
            .select("tree", children)
            .filter(size("runs") > 0)
        )
        if level % _LEVELS_PER_STAGE == 0:
            nodes_df = nodes_df.repartition(
                get_shuffle_partitions(quotas_df.sparkSession), "tree", "shard"
            )

    # Offset each tree's shard numbers so that remainder blocks don't all land on the same shards.
    shard = (col("shard") + pmod(xxhash64(lit(seed), "tree"), lit(n_shards))) % n_shards
    blocks = explode(sequence("first", col("first") + col("count") - 1)).alias("block")
    return nodes_df.select(shard.alias("shard"), inline("runs")).select(
        "source_no", blocks, "shard"
    )


def _sample_left_counts(seed: int) -> Column:
    """Sample how many blocks from each of a node's runs go to its left child."""
    counts = col("runs")["count"]
    total = aggregate(counts, lit(0).cast("long"), lambda acc, count: acc + count)
    left_total = call_function("div", total * expr("n_shards div 2"), col("n_shards"))
    node_seed = xxhash64(lit(seed), "tree", "shard", "n_shards")
    return _sample_multivariate_hypergeometric(counts, total, left_total, node_seed)


def _split_node(left_counts: Column) -> Column:
    """Split a node into its left and right children, dropping empty runs."""

    def take_left(run: Column, k: Column) -> Column:
        return _fields(source_no=run["source_no"], first=run["first"], count=k)

    def take_right(run: Column, k: Column) -> Column:
        return _fields(
            source_no=run["source_no"], first=run["first"] + k, count=run["count"] - k
        )

    def slice_runs(slice_fn: Callable[[Column, Column], Column]) -> Column:
        return F.filter(
            zip_with("runs", left_counts, slice_fn), lambda run: run["count"] > 0
        )

    shard = col("shard")
    n_left = expr("n_shards div 2")
    return array(
        _fields(shard=shard, n_shards=n_left, runs=slice_runs(take_left)),
        _fields(
            shard=shard + n_left,
            n_shards=col("n_shards") - n_left,
            runs=slice_runs(take_right),
        ),
    )


def _sample_multivariate_hypergeometric(
    counts: Column, total: Column, n: Column, seed: Column
) -> Column:
    """Sample per-class counts for ``n`` draws, taking each class in turn against all later ones."""

    def sample_class(state: Column, count: Column) -> Column:
        samples = state["taken"]
        n_draws = state["wanted"]
        n_others = state["rest"] - count
        return _let(
            _sample_hypergeometric(
                count, n_others, n_draws, xxhash64(seed, size(samples))
            ),
            lambda k: _fields(
                taken=array_append(samples, k), wanted=n_draws - k, rest=n_others
            ),
        )

    initial_state = _fields(taken=array().cast("array<bigint>"), wanted=n, rest=total)
    return aggregate(counts, initial_state, sample_class)["taken"]


def _sample_hypergeometric(
    n_good: Column, n_bad: Column, n: Column, seed: Column
) -> Column:
    """Sample the number of good items in ``n`` draws without replacement.

    Uses single-pass weighted reservoir sampling: each possible value replaces the current choice
    with probability weight / cumulative weight. Only ratios of consecutive probabilities are needed.
    """
    mean = n.cast("double") * n_good / greatest(n_good + n_bad, lit(1))
    max_deviation = _MAX_STANDARD_DEVIATIONS * sqrt(least(n_good, n_bad))
    lower_bound = greatest(lit(0), n - n_bad, floor(mean - max_deviation))
    upper_bound = least(n, n_good, ceil(mean + max_deviation))

    def update_reservoir(state: Column, k: Column) -> Column:
        weight = state["weight"]
        cumulative_weight = state["so_far"] + state["weight"]
        uniform = shiftrightunsigned(xxhash64(seed, k), 11) / 2.0**53
        return _fields(
            choice=when(uniform * cumulative_weight < weight, k).otherwise(
                state["choice"]
            ),
            weight=weight * (n_good - k) * (n - k) / (k + 1) / (n_bad - n + k + 1),
            so_far=cumulative_weight,
        )

    initial_state = _fields(choice=lower_bound, weight=lit(1.0), so_far=lit(0.0))
    return aggregate(
        sequence(lower_bound, upper_bound), initial_state, update_reservoir
    )["choice"]


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Bind ``value`` so that it is evaluated once, however often ``body`` references it."""
    return transform(array(value), body)[0]


def _fields(**values: Column) -> Column:
    return struct(*[value.alias(name) for name, value in values.items()])
