"""Operators for large and skewed datasets, checked against brute-force implementations."""

import random
from itertools import combinations, pairwise

import pytest
from pyspark.sql import Window
from pyspark.sql.functions import col, desc, lag, lit, when, xxhash64

from rowrinse.operators import similarity, skew
from rowrinse.operators.graph import (
    connected_components,
    resolve_chains,
    link_nodes_by_shared_value,
)
from rowrinse.operators.ordering import with_global_row_number, with_previous
from rowrinse.session import scoped_settings
from tests import plain
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    measure_max_task_share,
    get_query_plan,
    table,
)

N_ROWS = 300_000


@pytest.fixture
def as_on_a_cluster(spark):
    with scoped_settings(spark, NO_BROADCAST_CONF):
        yield


@pytest.fixture
def skewed(spark, as_on_a_cluster):
    """Return a skewed DataFrame in which half of the rows have key 0."""
    key = when(col("id") % 2 == 0, 0).otherwise(col("id") % 10_000)
    return spark.range(N_ROWS, numPartitions=8).withColumn("k", key)


def words(rng: random.Random, count: int, prefix: str = "") -> list[str]:
    unique_words = {
        prefix + "".join(rng.choices("ab😀", k=rng.randrange(9))) for _ in range(count)
    }
    return sorted(unique_words)


class TestSkew:
    def test_detects_hot_key_and_distributes_join_across_tasks(self, spark, skewed):
        lookup_df = spark.range(5000).select(
            col("id").alias("k"), lit("found").alias("v")
        )
        assert len(skew.find_hot_keys(skewed, ["k"])) == 1
        assert measure_max_task_share(skewed.join(lookup_df, "k", "left")) > 0.5
        assert (
            measure_max_task_share(skew.join_skewed(skewed, lookup_df, ["k"], "left"))
            < 0.3
        )

    @pytest.mark.usefixtures("hot_keys_everywhere", "as_on_a_cluster")
    @pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
    def test_salted_join_equals_unsalted_join(self, how):
        df = table(
            "k string, n int", *[(k, 1) for k in ["a", "b", None] * 9 + ["c", "d"]]
        )
        lookup_df = table(
            "k string, v int", ("a", 1), ("a", 2), ("c", 3), (None, 4), ("e", 5)
        )
        assert_rows_equal(
            skew.join_skewed(df, lookup_df, ["k"], how), df.join(lookup_df, "k", how)
        )

    def test_salt_counts_are_sufficient_and_bounded_on_large_cluster(self, spark):
        keys_df, n_tasks = spark.range(1, 3001), 20_000
        hashes = [key_hash for (key_hash,) in keys_df.select(xxhash64("id")).collect()]
        salt_count_col = skew.salt_count(["id"], hashes[: skew.MAX_HOT_KEYS], n_tasks)
        salt_counts = dict(keys_df.select("id", salt_count_col).collect())
        assert all(
            salt_counts[rank] >= n_tasks / rank
            for rank in range(1, skew.MAX_HOT_KEYS + 1)
        )
        assert salt_counts[3000] == 1 and sum(salt_counts.values()) < 20 * n_tasks

    def test_large_repeat_count_is_distributed_across_tasks(self):
        counts = [("a", 400_001), ("b", 1)]
        repeated_df = skew.repeat_rows(
            table("k string, n bigint", *counts, ("none", 0)), "n"
        )
        assert_rows_equal(repeated_df.groupBy("k").count(), counts)
        assert measure_max_task_share(repeated_df) < 0.3


class TestOrdering:
    def test_lag_splits_hot_key_across_tasks_and_equals_window_lag(self, skewed):
        lagged_df = with_previous(skewed, ["k"], ["id"], {"before": "id"})
        expected_df = skewed.withColumn(
            "before", lag("id").over(Window.partitionBy("k").orderBy("id"))
        )
        assert (
            lagged_df.count() == N_ROWS and lagged_df.exceptAll(expected_df).isEmpty()
        )
        assert measure_max_task_share(lagged_df) < 0.35

    def test_row_numbers_are_consecutive_across_partitions(self, skewed):
        numbered_df = with_global_row_number(skewed, [desc("id")], "place")
        assert numbered_df.filter(col("place") + col("id") == N_ROWS).count() == N_ROWS


class TestGraphs:
    def test_resolves_long_chains_and_returns_null_for_cycles(self):
        chain = list(pairwise(range(301)))
        cycle = [(400, 401), (401, 402), (402, 400), (399, 400)]
        resolved_df = resolve_chains(table("node int, target int", *chain, *cycle))
        expected = [(node, 300, 300 - node) for node, _ in chain]
        assert_rows_equal(
            resolved_df, expected + [(node, None, None) for node, _ in cycle]
        )

    def test_finds_connected_components_in_path_star_and_random_graphs(self):
        rng = random.Random(3)
        edges = list(pairwise(rng.sample(range(500), 500)))
        edges += [(1100, leaf) for leaf in range(1000, 1100)]
        edges += [tuple(rng.sample(range(2000, 2300), 2)) for _ in range(150)]
        components_df = connected_components(
            table("a int, b int", *edges, *edges[:9], (7777, 7777))
        )
        expected = plain.find_connected_components(edges)
        assert_rows_equal(
            components_df,
            [
                (node, min(component), len(component))
                for node, component in expected.items()
            ],
        )

    def test_widely_shared_value_creates_one_edge_per_node(self):
        node_values_df = table(
            "node int, value string", *[(node, "branch") for node in range(100)] * 2
        )
        assert_rows_equal(
            link_nodes_by_shared_value(node_values_df),
            [(node, 0) for node in range(1, 100)],
        )


@pytest.mark.parametrize("crowded_bucket", [similarity.CROWDED_BUCKET, 25])
class TestSimilarity:
    @pytest.fixture(autouse=True)
    def bucket_limit(self, monkeypatch, crowded_bucket):
        monkeypatch.setattr(similarity, "CROWDED_BUCKET", crowded_bucket)

    def test_fuzzy_join_equals_brute_force_without_cross_join(self):
        rng = random.Random(5)
        texts, targets = (
            words(rng, 150) + words(rng, 100, "common start ") for _ in range(2)
        )
        matches_df = similarity.fuzzy_join(
            table("text string", *zip(texts)), table("text string", *zip(targets))
        )
        pairs = [(a, b, plain.edit_distance(a, b)) for a in texts for b in targets]
        expected = [pair for pair in pairs if pair[2] is not None]
        assert "Cartesian" not in get_query_plan(
            matches_df
        ) and "NestedLoop" not in get_query_plan(matches_df)
        assert "SortMergeJoin [bucket" in get_query_plan(matches_df)
        assert_rows_equal(
            matches_df.select("text", "other.text", "edit_distance").toDF(*"abd"),
            expected,
        )

    def test_fuzzy_self_join_matches_only_within_blocks_of_any_size(self):
        rng = random.Random(6)
        blocks = {
            1: words(rng, 250),
            2: words(rng, 150, "common start "),
            3: words(rng, 20),
        }
        rows = [(block, text) for block, texts in blocks.items() for text in texts]
        matches_df = similarity.fuzzy_self_join(
            table("block int, text string", *rows), ["block"]
        )
        pairs = [
            (block, a, b, plain.edit_distance(a, b))
            for block, texts in blocks.items()
            for a, b in combinations(sorted(texts, key=len), 2)
        ]
        result_df = matches_df.select(
            "block", "text", "other.text", "edit_distance"
        ).toDF(*"kabd")
        assert_rows_equal(result_df, [pair for pair in pairs if pair[3] is not None])
