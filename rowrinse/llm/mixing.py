"""Mix sources by target weight into shuffled shards. Runs entirely in the JVM.

Each source's documents are reshuffled for every epoch and concatenated. The resulting word stream
is split into blocks, up to the source's target. A splitting tree assigns each shard a contiguous
range of every source's blocks, and each shard is then shuffled independently. A document belongs to
the block in which it starts. Results are deterministic regardless of input partitioning.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    format_string,
    least,
    lit,
    octet_length,
    pmod,
    regexp_substr,
    row_number,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from rowrinse.llm.rows import row_key, get_unused_column_name, join_results
from rowrinse.llm.source_targets import Weights, water_fill, assign_source_weights
from rowrinse.llm.splitting_tree import assign_blocks_to_shards
from rowrinse.llm.words import count_words
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.workspace import materialize

# Above this size, the sources table uses a salted shuffle join instead of a broadcast join.
BROADCAST_BYTES = 16 * 2**20
_SOURCE_ROW_OVERHEAD_BYTES = 100


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix with ``scale`` times the corpus's word count.

    Each document is sampled at most ``max_epochs`` times. The document that crosses a source's
    target is truncated, or with ``whole_documents``, included in full if at least half of it fits.
    """

    weights: Weights = (5, 2, 1)
    scale: float = 1.5
    max_epochs: int = 2
    whole_documents: bool = False
    block_words: int = 2**13
    shard_words: int = 2**25
    min_shards: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if min(weights, default=0) < 0:
            raise ValueError("A source's weight must not be negative")


class MixPlan(NamedTuple):
    """The deduplicated ``documents`` and their ``draws``, with one row per sampled copy."""

    documents: DataFrame
    draws: DataFrame

    def tally(self) -> DataFrame:
        """Return each document's size, source size and target, sampled words and first shard."""
        draw_totals = self.draws.groupBy("key").agg(
            F.sum("n_words").alias("taken"), F.min("shard").alias("first_shard")
        )
        joined = self.documents.join(draw_totals, "key", "left").fillna({"taken": 0})
        return joined.select(
            "key.doc_id", "size", "source_size", "target", "taken", "first_shard"
        )


def plan_mix(docs: DataFrame, recipe: MixConfig = MixConfig()) -> MixPlan:
    """Plan how many times each document is sampled and into which shards, without shuffling text.

    Sizes are word counts, so null or empty texts are never sampled. A null source is treated like
    any other, and sources missing from the weights contribute nothing. Rows are deduplicated by id,
    text and source; ids may be null.
    """
    word_counts = docs.select(
        row_key("source").alias("key"), count_words(col("text")).alias("size")
    )
    doc_sizes = materialize(word_counts.distinct())
    sources = _plan_sources(doc_sizes, recipe)
    row_bytes = coalesce(octet_length("source"), lit(0)) + _SOURCE_ROW_OVERHEAD_BYTES
    n_words, n_bytes = sources.agg(F.sum("quota"), F.sum(row_bytes)).fillna(0).first()
    documents = _join_sources(doc_sizes, sources, n_bytes)

    n_shards = max(recipe.min_shards, math.ceil(n_words / recipe.shard_words))
    n_blocks = ceil(col("quota") / recipe.block_words).alias("n_blocks")
    blocks = assign_blocks_to_shards(
        sources.select("source_no", n_blocks), n_shards, recipe.seed
    )
    draws = _split_into_blocks(documents, recipe).join(blocks, ["source_no", "block"])
    return MixPlan(documents, draws.select("key", "shard", "epoch", "n_words", "size"))


def mix_sources(docs: DataFrame, recipe: MixConfig = MixConfig()) -> DataFrame:
    """Return one row per document copy sampled by ``plan_mix``, ordered within each shard.

    Adds ``shard``, ``position``, ``epoch``, ``n_words`` and the truncation flag ``is_cut``.
    """
    key_col = get_unused_column_name(docs)
    keyed = docs.withColumn(key_col, row_key("source"))
    # Repartition first so that deduplication and the join share one shuffle.
    deduplicated = keyed.repartition(key_col).dropDuplicates([key_col])
    draws = plan_mix(docs, recipe).draws.withColumn(
        "is_cut", col("n_words") < col("size")
    )
    sampled = join_results(deduplicated, col(key_col), draws.drop("size"), "inner")
    truncated_text = regexp_substr(
        "text", format_string(r"\A(?:\s*+\S++){%d}+", "n_words")
    )
    sort_key = xxhash64(lit(recipe.seed), "shard", key_col, "epoch")
    position = (
        row_number().over(
            Window.partitionBy("shard").orderBy(sort_key, key_col, "epoch")
        )
        - 1
    )
    text = when(col("is_cut"), truncated_text).otherwise(col("text"))
    return (
        sampled.withColumn("position", position).withColumn("text", text).drop(key_col)
    )


def _plan_sources(doc_sizes: DataFrame, recipe: MixConfig) -> DataFrame:
    """Compute each source's ``target`` and its ``quota``, the target rounded to whole words."""
    totals = doc_sizes.groupBy(col("key.source").alias("source")).agg(
        F.sum("size").alias("source_size"), count("*").alias("n_documents")
    )
    sources = materialize(assign_source_weights(totals, recipe.weights))
    n_words = sources.agg(F.sum("source_size")).first()[0] or 0
    source_limits = sources.withColumn("limit", recipe.max_epochs * col("source_size"))
    targets = water_fill(source_limits, recipe.scale * n_words).drop("limit", "weight")
    return targets.withColumn("quota", floor(col("target") + 0.5))


def _join_sources(doc_sizes: DataFrame, sources: DataFrame, n_bytes: int) -> DataFrame:
    """Join documents to their source's plan, using a struct key to make the join null-safe."""
    keyed_docs = doc_sizes.withColumn(
        "origin", struct(col("key.source").alias("source"))
    )
    source_plans = sources.withColumn("origin", struct("source")).drop("source")
    if n_bytes <= BROADCAST_BYTES:
        return keyed_docs.join(broadcast(source_plans), "origin").drop("origin")
    hot_keys = find_hot_keys_from_counts(source_plans, ["origin"], "n_documents")
    return materialize(
        join_skewed(keyed_docs, source_plans, ["origin"], hot_keys=hot_keys).drop(
            "origin"
        )
    )


def _split_into_blocks(documents: DataFrame, recipe: MixConfig) -> DataFrame:
    """Return one row per sampled document copy, with its ``epoch``, ``block`` and ``n_words``.

    A running sum over a whole source would run in a single task. Instead, its n documents are
    hashed into sqrt(n) slices, and word counts are summed within each slice and across slice totals.
    """
    size, target = col("size"), col("target")
    epochs = sequence(lit(0), ceil(target / col("source_size")).cast("int") - 1)
    copies = (
        documents.filter((size > 0) & (target > 0))
        .withColumn("epoch", explode(epochs))
        .withColumn("lot", xxhash64(lit(recipe.seed), "key", "epoch"))
        .withColumn("slice", pmod("lot", floor(sqrt("n_documents"))))
    )
    keys = ["source_no", "epoch", "slice"]
    slice_end = F.sum("size").over(
        Window.partitionBy("source_no").orderBy("epoch", "slice")
    )
    slice_totals = copies.groupBy(keys).agg(F.sum("size").alias("size"))
    slice_offsets = slice_totals.select(*keys, (slice_end - size).alias("start"))
    end_in_slice = F.sum("size").over(Window.partitionBy(*keys).orderBy("lot", "key"))
    with_offsets = copies.join(slice_offsets, keys).withColumn(
        "start", col("start") + end_in_slice - size
    )

    remaining = col("quota") - col("start")
    n_words = (
        when(2 * remaining >= size, size)
        if recipe.whole_documents
        else least(size, remaining)
    )
    block = expr(f"start div {recipe.block_words}")
    return with_offsets.withColumns({"n_words": n_words, "block": block}).filter(
        "n_words > 0"
    )
