"""Tests for source mixing: targets, splitting tree quotas and randomness, and output rows."""

import math
from collections import Counter, defaultdict
from itertools import cycle

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from rowrinse.llm import mixing, queries
from rowrinse.llm.mixing import MixConfig, mix_sources, plan_mix
from rowrinse.llm.source_targets import water_fill
from rowrinse.llm.splitting_tree import assign_blocks_to_shards
from rowrinse.session import scoped_settings
from tests.llm.support import (
    assert_input_columns_preserved,
    documents,
    generate_text,
    split_words,
)
from tests.support import (
    NO_BROADCAST_CONF,
    assert_rows_equal,
    get_query_plan,
    read_table_rows,
    table,
)

QUOTA_SCHEMA = "source_no bigint, n_blocks bigint"
SOURCES = ["big", "big", "big", "Z", "a", "ｚ", "😀", "", None]
ROWS = [(i, generate_text(i, i % 70), SOURCES[i % len(SOURCES)]) for i in range(400)]
ROWS += [
    (400, None, "mute"),
    (401, generate_text("long", 30_000), "a"),
    (None, "no id", "Z"),
]
ROWS += [(5, "the same id again", "big"), (402, "one small text", "small")]


def allocate_capped_shares(limits, weights, budget):
    """Allocate the budget by weight, redistributing the excess until no share exceeds its limit."""
    capped = set()
    while True:
        remaining_budget = budget - sum(limits[i] for i in capped)
        uncapped_weight = sum(w for i, w in enumerate(weights) if i not in capped) or 1
        shares = [
            limits[i] if i in capped else remaining_budget * w / uncapped_weight
            for i, w in enumerate(weights)
        ]
        if not (
            over_limit := {i for i, share in enumerate(shares) if share > limits[i]}
        ):
            return shares
        capped |= over_limit


def expected_sizes_and_targets(rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(split_words(text))
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = [weight for _, weight in zip(sources, cycle((5, 2, 1)))]
    shares = allocate_capped_shares(
        [2 * sizes[source] for source in sources], weights, 1.5 * sizes.total()
    )
    return sizes, dict(zip(sources, shares, strict=True))


@settings(max_examples=200)
@given(
    st.lists(st.tuples(st.integers(0, 99), st.integers(0, 5)), min_size=1),
    st.integers(0, 500),
)
@example([(10, 1), (20, 1), (27, 1), (99, 1), (5, 0)], 90)
def test_water_fill_redistributes_excess_by_weight(sources, budget):
    limits, weights = zip(*sources)
    expected = allocate_capped_shares(limits, weights, budget)
    sources_df = table("limit bigint, weight double", *sources).coalesce(1)
    assert [
        row.target for row in water_fill(sources_df, budget).collect()
    ] == pytest.approx(expected)


def test_tree_assigns_each_block_once_and_matches_full_shuffle_distribution():
    quotas, n_shards = [20_000, 0, 9_990, 10], 3_000
    assignments = assign_blocks_to_shards(
        table(QUOTA_SCHEMA, *enumerate(quotas)), n_shards, seed=1
    ).collect()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert Counter(row.shard for row in assignments) == dict.fromkeys(
        range(n_shards), 10
    )

    first_source_counts = np.bincount(
        [row.shard for row in assignments if row.source_no == 0], minlength=n_shards
    )
    hypergeom_weights = [
        math.comb(20_000, k) * math.comb(10_000, 10 - k) for k in range(11)
    ]
    frequencies = np.bincount(first_source_counts, minlength=11) / n_shards
    assert frequencies == pytest.approx(
        [weight / sum(hypergeom_weights) for weight in hypergeom_weights], abs=0.025
    )


@pytest.mark.parametrize("n_shards", [1, 37])
def test_multiple_trees_assign_each_block_once_and_balance_shards(n_shards):
    quotas = [source % 4 for source in range(1_000)]
    n_trees = 4
    assignments = assign_blocks_to_shards(
        table(QUOTA_SCHEMA, *enumerate(quotas)), n_shards, seed=1
    ).collect()
    expected_blocks = [
        (source, block) for source, quota in enumerate(quotas) for block in range(quota)
    ]
    assert sorted(row[:2] for row in assignments) == expected_blocks
    assert (
        np.ptp(np.bincount([row.shard for row in assignments], minlength=n_shards))
        <= n_trees
    )


def test_mix_meets_source_targets_and_shuffles_shards():
    config = MixConfig(block_words=100, min_shards=5)
    mixed_df = mix_sources(documents(ROWS + ROWS[:50], "source"), config)
    rows = mixed_df.collect()
    input_texts = {text for _, text, _ in ROWS}
    sampled_words = Counter()
    positions_by_shard = defaultdict(list)
    for row in rows:
        assert len(split_words(row.text)) == row.n_words > 0
        assert (row.text in input_texts) != row.is_cut
        sampled_words[row.source] += row.n_words
        positions_by_shard[row.shard].append(row.position)
    assert all(
        abs(sampled_words[source] - target) <= 0.5
        for source, target in expected_sizes_and_targets(ROWS)[1].items()
    )
    assert max(Counter((row.doc_id, row.text[:9]) for row in rows).values()) == 2
    assert (
        all(
            positions == list(range(len(positions)))
            for positions in positions_by_shard.values()
        )
        and len(positions_by_shard) == 5
    )
    assert len({row.source for row in rows[:30]}) > 3
    assert_input_columns_preserved(mixed_df, "shard", "position", "epoch", "n_words")


def test_whole_document_mix_respects_named_weights_regardless_of_partitioning():
    config = MixConfig(
        {"big": 3, None: 1}, scale=0.1, whole_documents=True, block_words=100
    )
    docs_df = documents(ROWS[:400], "source")
    tally_rows = plan_mix(docs_df, config).tally().collect()
    sampled_words = Counter()
    for row in tally_rows:
        assert row.taken in (0, row.size)
        sampled_words[ROWS[row.doc_id][2], row.target] += row.taken
    assert {source for source, _ in +sampled_words} == {"big", None}
    assert all(
        abs(n_words - target) <= 35 for (_, target), n_words in sampled_words.items()
    )
    assert_rows_equal(plan_mix(docs_df.repartition(7), config).tally(), tally_rows)


@pytest.mark.usefixtures("hot_keys_everywhere")
def test_high_cardinality_mix_is_identical_with_and_without_broadcast(
    spark, monkeypatch
):
    rows = [
        (i, "word " * (i % 9), f"host{i}" if i % 3 else None) for i in range(18_000)
    ]
    docs_df = documents(rows, "source")
    sampled_words = Counter()
    tally_rows = plan_mix(docs_df).tally().collect()
    for row in tally_rows:
        sampled_words[rows[row.doc_id][2]] += row.taken
    assert sampled_words == pytest.approx(expected_sizes_and_targets(rows)[1], abs=0.5)

    monkeypatch.setattr(mixing, "BROADCAST_BYTES", 0)
    with scoped_settings(spark, NO_BROADCAST_CONF):
        assert_rows_equal(plan_mix(docs_df).tally(), tally_rows)


def test_handles_empty_table_or_weights_and_rejects_negative_weight():
    assert mix_sources(documents([], "source")).collect() == []
    assert (
        mix_sources(documents(ROWS[:9], "source"), MixConfig(weights=())).collect()
        == []
    )
    with pytest.raises(ValueError, match="must not be negative"):
        MixConfig({"big": -1})


def test_query_meets_targets_without_python_udfs(spark, medium_dir):
    input_rows = read_table_rows(medium_dir, "documents")
    docs_by_id = {
        row["doc_id"]: (row["doc_id"], row["text"], row["source"]) for row in input_rows
    }
    (sizes, targets), sampled_words = (
        expected_sizes_and_targets(docs_by_id.values()),
        Counter(),
    )
    tally_df = queries.source_mix(spark, medium_dir)
    for row in tally_df.collect():
        _, text, source = docs_by_id.pop(row.doc_id)
        assert (row.size, row.source_size) == (len(split_words(text)), sizes[source])
        assert (
            row.target == pytest.approx(targets[source]) and row.taken <= 2 * row.size
        )
        sampled_words[source] += row.taken
    assert not docs_by_id and sampled_words == pytest.approx(targets, abs=0.5)
    assert "Python" not in get_query_plan(tally_df)
