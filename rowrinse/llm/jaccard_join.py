"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Finding a link (a similar pair) is a T-occurrence problem: a match must appear in T of a set's
posting lists. Spark reduces the corpus to tiles of bounded size, and DivideSkip searches each tile.

1. Deduplicate identical sets.
2. Apply a prefix filter: drop a set if too many of its lowest hashes are unique to it. This takes
   one aggregation over a third of the shingles and leaves few candidates.
3. Count the candidates' posting lists over the whole corpus and assign blocks. Two similar sets
   share a list that isn't among the T - 1 longest of either, so boilerplate generates no candidate
   pairs. Short lists that start with the same document form a block. The smaller set of a pair has
   enough lists left to match a set of its own size, which puts it in the block's core. Non-core
   sets, such as many templated texts just below the threshold, needn't be compared with each other.
4. Partition blocks into tiles, and replicate each block's most representative set, the pivot, to
   all its tiles. Sets connected to the pivot within their tile are already in one component. Only
   the unmatched sets are looked up in other tiles, so a huge near-duplicate cluster has linear cost.

No step introduces false negatives. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    greatest,
    least,
    lit,
    max_by,
    monotonically_increasing_id,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from rowrinse.llm.batches import flatten_list_array, apply_text_udf
from rowrinse.llm.divide_skip import InvertedIndex
from rowrinse.llm.rows import with_struct_fields
from rowrinse.llm.shingles import SIGNATURE_TYPE, Similarity
from rowrinse.operators.graph import find_min_reachable_nodes
from rowrinse.operators.skew import find_hot_keys_from_counts, join_skewed
from rowrinse.session import get_shuffle_partitions
from rowrinse.workspace import materialize, materialize_and_count, release_materialized

# A tile holds about this many shingles or sets, whichever is reached first.
TILE_SHINGLES = 500_000
TILE_SETS = 500

_TILE_RESULT_SCHEMA = pa.schema(
    [
        (name, pa.int64())
        for name in ("a", "b", "n_shared", "n_united", "block", "stray")
    ]
)


class Matches(NamedTuple):
    """Similar pairs of shingle sets, and the mapping from documents to sets.

    ``members`` has each row's ``doc_id``, ``n_shingles`` and ``representative``: the smallest id
    with the same set. ``links`` has pairs of representatives ``a`` < ``b``, with their intersection
    size ``n_shared`` and union size ``n_united``.
    """

    members: DataFrame
    links: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> Matches:
    """Find all similar pairs of distinct sets. Near-duplicates produce quadratically many pairs."""
    members, links = _run_similarity_join(docs, similarity, every_link=True)
    return Matches(members, links.distinct())


def cluster_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id in the row's connected component. Null texts and texts with
    no words match nothing. Rows with a null id also match nothing, and get a null component. Rows
    with duplicate ids are all returned and treated as connected. Other columns are ignored.
    """
    members, links = _run_similarity_join(docs, similarity, every_link=False)
    edges = links.select("a", "b").union(members.select("representative", "doc_id"))
    components = find_min_reachable_nodes(edges).withColumnRenamed("node", "doc_id")
    component = coalesce("component", "doc_id").alias("component_id")
    return members.join(components, "doc_id", "left").select(
        "doc_id", "n_shingles", component
    )


def _run_similarity_join(
    docs: DataFrame, similarity: Similarity, every_link: bool
) -> Matches:
    """Run the self-join. Unless ``every_link`` is set, already connected pairs may be omitted."""
    texts = docs.select(col("doc_id").cast("long"), "text")
    with_signatures = with_struct_fields(
        texts, apply_text_udf(similarity.signatures, SIGNATURE_TYPE)
    )
    signatures = materialize(with_signatures.drop("text"))
    members = _group_exact_duplicates(signatures)
    candidate_ids = materialize(_find_candidate_ids(signatures, members, similarity))
    release_materialized(signatures)

    shingles = apply_text_udf(similarity.shingle_sets, "array<bigint>")
    sets = materialize(
        texts.join(candidate_ids, "doc_id", "semi")
        .select("doc_id", shingles.alias("shingles"))
        .withColumns(
            {"set_id": monotonically_increasing_id(), "size": F.size("shingles")}
        )
    )
    block_members = _assign_blocks(sets, similarity)
    links = _search_blocks(block_members, sets, similarity, every_link)
    release_materialized(candidate_ids, sets, block_members)
    return Matches(members, links)


def _group_exact_duplicates(signatures: DataFrame) -> DataFrame:
    fingerprint = when(col("doc_id").isNotNull(), col("fingerprint")).alias(
        "fingerprint"
    )
    fingerprints = signatures.select("doc_id", "n_shingles", fingerprint)
    groups = fingerprints.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("n")
    )
    duplicate_groups = materialize(groups.filter(col("n") > 1))
    hot_keys = find_hot_keys_from_counts(duplicate_groups, ["fingerprint"], "n")
    joined = join_skewed(
        fingerprints, duplicate_groups, ["fingerprint"], "left", hot_keys
    )
    representative = coalesce("first", "doc_id").alias("representative")
    members = materialize(joined.select("doc_id", "n_shingles", representative))
    release_materialized(duplicate_groups)
    return members


def _find_candidate_ids(
    signatures: DataFrame, members: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return the ids of representatives whose prefix (``head``) overlaps others enough to match."""
    size = col("n_shingles")
    representatives = members.filter(
        (col("doc_id") == col("representative")) & (size > 0)
    )
    singleton_penalties = (
        signatures.join(representatives, "doc_id", "semi")
        .select("doc_id", explode("head").alias("shingle"))
        .groupBy("shingle")
        .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("length"))
        .filter(col("length") == 1)
        .select("doc_id", lit(-1).alias("slack"), lit(0).alias("n_rows"))
    )
    slack = (size - similarity.least_overlap(size)).alias("slack")
    initial_slack = members.join(representatives, "doc_id", "semi").select(
        "doc_id", slack, lit(1)
    )
    by_doc = singleton_penalties.union(initial_slack).groupBy("doc_id")
    # Counts can't be attributed to individual rows of a duplicate id, so keep it as a candidate.
    flagged = by_doc.agg(
        ((F.sum("slack") >= 0) | (F.sum("n_rows") > 1)).alias("may_link")
    )
    return flagged.filter("may_link").select("doc_id")


def _assign_blocks(sets: DataFrame, similarity: Similarity) -> DataFrame:
    """Return a row for each ``set_id`` and each ``block`` that has one of its short posting lists.

    A pair is searched for in the block of the shortest list its sets share. Their overlap is
    therefore at most ``reach``, the rank of that list by descending length.
    """
    postings = sets.select(
        "doc_id", "set_id", "size", explode("shingles").alias("shingle")
    )
    shingle_counts = postings.groupBy("shingle").agg(
        F.count("*").alias("length"), F.min("doc_id").alias("block")
    )
    shared_shingles = materialize(shingle_counts.filter(col("length") > 1))
    longest_first = Window.partitionBy("set_id").orderBy(desc("length"), "block")
    block_members = materialize(
        join_skewed(
            postings,
            shared_shingles,
            ["shingle"],
            hot_keys=find_hot_keys_from_counts(shared_shingles, ["shingle"], "length"),
        )
        .groupBy("set_id", "size", "length", "block")
        .agg(F.count("*").alias("n_lists"))
        .withColumn("rank", F.sum("n_lists").over(longest_first))
        .filter(col("rank") >= similarity.least_overlap(col("size")))
        .groupBy("set_id", "size", "block")
        .agg(F.max("rank").alias("reach"))
        .withColumn("is_core", similarity.suffices(col("reach"), 2 * col("size")))
    )
    release_materialized(shared_shingles)
    return block_members


def _search_blocks(
    block_members: DataFrame, sets: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    def search(tile_rows: DataFrame) -> DataFrame:
        return _search_tiles(tile_rows.join(sets, "set_id"), similarity, every_link)

    block_stats = block_members.groupBy("block").agg(
        F.count("*").alias("n"),
        _count_groups().alias("n_tiles"),
        max_by("set_id", col("reach") / col("size")).alias("pivot"),
        F.min(when(col("is_core"), col("size"))).alias("smallest"),
    )
    blocks = materialize(
        block_stats.filter((col("n") > 1) & col("smallest").isNotNull())
    )
    hot_keys = find_hot_keys_from_counts(blocks, ["block"], "n")
    assignments = (
        join_skewed(block_members, blocks, ["block"], hot_keys=hot_keys)
        .filter(similarity.suffices(col("reach"), col("size") + col("smallest")))
        .withColumn("home", _assign_group("n_tiles"))
    )

    is_pivot = col("set_id") == col("pivot")
    tiles = when(is_pivot, _groups_to_compare("n_tiles")).otherwise(array("home"))
    first_pass_rows = assignments.withColumn("tile", explode(tiles)).withColumn(
        "party", lit(0)
    )
    first_pass_results = search(
        _build_tile_rows(
            first_pass_rows, asks=True, settled=is_pivot & (col("n_tiles.all") > 1)
        )
    )
    results, n_unmatched = materialize_and_count(
        first_pass_results, col("stray").isNotNull()
    )
    if n_unmatched:
        results = results.union(
            materialize(
                search(_assign_unmatched_to_tiles(assignments, results, hot_keys))
            )
        )
    release_materialized(blocks)
    return results.filter(col("a") != col("b")).select("a", "b", "n_shared", "n_united")


def _assign_unmatched_to_tiles(
    assignments: DataFrame, results: DataFrame, hot_keys: list[int]
) -> DataFrame:
    """Replicate unmatched sets to their block's other tiles, in tile-sized batches (``party``)."""
    is_unmatched = col("stray").isNotNull()
    unmatched = results.filter(is_unmatched).select(
        "block", col("stray").alias("set_id"), "stray"
    )
    flagged = assignments.join(unmatched, ["block", "set_id"], "left")
    batch_counts = (
        flagged.filter(is_unmatched)
        .groupBy("block")
        .agg(_count_groups().alias("n_parties"))
    )
    flagged = materialize(
        join_skewed(flagged, batch_counts, ["block"], hot_keys=hot_keys)
    )
    targets = flagged.withColumn("party", explode(_groups_to_compare("n_parties")))
    queries = (
        flagged.filter(is_unmatched)
        .withColumn("party", _assign_group("n_parties"))
        .withColumn(
            "tile", explode(array_remove(_groups_to_compare("n_tiles"), col("home")))
        )
    )
    return _build_tile_rows(queries, asks=True, settled=lit(False)).union(
        _build_tile_rows(
            targets.withColumnRenamed("home", "tile"), asks=False, settled=~is_unmatched
        )
    )


def _count_groups() -> Column:
    """Count the tile-sized groups needed for ``all`` sets and for the ``core`` sets only."""
    load = least(greatest(col("size") / TILE_SHINGLES, lit(1 / TILE_SETS)), lit(0.5))
    core_load = load * col("is_core").cast("int")
    return struct(ceil(F.sum(load)).alias("all"), ceil(F.sum(core_load)).alias("core"))


def _assign_group(counts_col: str) -> Column:
    """Hash-partition sets into groups, restricting core sets to the first groups."""
    count = when(col("is_core"), col(counts_col)["core"]).otherwise(
        col(counts_col)["all"]
    )
    return pmod(xxhash64("set_id"), count)


def _groups_to_compare(counts_col: str) -> Column:
    count = when(col("is_core"), col(counts_col)["all"]).otherwise(
        col(counts_col)["core"]
    )
    return when(count > 0, sequence(lit(0), count - 1))


def _build_tile_rows(df: DataFrame, asks: bool, settled: Column) -> DataFrame:
    """Select tile rows, flagging queries (``asks``) and the pivot's component (``settled``)."""
    flag_cols = lit(asks).alias("asks"), settled.alias("settled")
    return df.select("block", "tile", "party", "set_id", *flag_cols)


def _search_tiles(
    tile_rows: DataFrame, similarity: Similarity, every_link: bool
) -> DataFrame:
    def search(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(
            _search_tile(tile, similarity, every_link), _TILE_RESULT_SCHEMA
        )

    keys = "block", "tile", "party"
    # A tile's cost isn't proportional to its byte size, so AQE must not coalesce these partitions.
    repartitioned = tile_rows.repartition(
        get_shuffle_partitions(tile_rows.sparkSession), *keys
    )
    schema = ", ".join(f"{name} bigint" for name in _TILE_RESULT_SCHEMA.names)
    return repartitioned.groupBy(*keys).applyInArrow(search, schema)


def _search_tile(
    tile: pa.Table, similarity: Similarity, every_link: bool
) -> list[dict]:
    """Return the links from each query set to the sets sorted before it.

    If the tile has a pivot, also return the sets that aren't connected to it.
    """
    tile = tile.sort_by(
        [("asks", "ascending"), ("settled", "descending"), ("doc_id", "ascending")]
    )
    doc_ids = tile["doc_id"].to_pylist()
    in_pivot_component = tile["settled"].to_numpy()
    sizes = tile["size"].to_numpy().astype(np.int64)
    indices = np.arange(len(tile))
    inverted_index = InvertedIndex(
        *flatten_list_array(tile["shingles"].combine_chunks()), len(tile)
    )
    components = np.where(in_pivot_component, 0, indices)
    results = []
    for query in np.flatnonzero(tile["asks"].to_numpy()):
        candidate_mask = indices < query
        required_overlap = similarity.required_overlap(sizes[query], sizes)
        for other, n_shared in inverted_index.search(
            query, required_overlap, candidate_mask
        ):
            a, b = sorted((doc_ids[query], doc_ids[other]))
            union_size = sizes[query] + sizes[other] - n_shared
            results.append(
                {"a": a, "b": b, "n_shared": n_shared, "n_united": union_size}
            )
            if not every_link:
                merge_mask = components == components[other]
                components[merge_mask], candidate_mask[merge_mask] = query, False
    if in_pivot_component[0]:
        unmatched = tile.select(["block", "set_id"]).filter(components != components[0])
        results += unmatched.rename_columns(["block", "stray"]).to_pylist()
    return results
