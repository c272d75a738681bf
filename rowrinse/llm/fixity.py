"""Audit replicas of a WARC collection with Merkle trees.

Each file is split into fixed-size byte ranges. A leaf is the SHA-256 of a range's bytes and of the
records that start in it, and an internal node is the SHA-256 of its children in order. Replicas
with equal roots are identical. Where roots differ, only mismatched branches are traversed, so after
one scan of each replica the cost is proportional to the amount of corruption.

The leaves of a collection form its manifest. A stored manifest can be used in place of a replica,
so even a single copy can be audited against an earlier snapshot.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    inline,
    lit,
    map_from_entries,
    map_values,
    sha2,
    size,
    sort_array,
    struct,
    try_element_at,
    when,
)

from rowrinse.llm.warc import SEGMENT_BYTES, Record, list_segments, map_segments
from rowrinse.workspace import materialize, materialize_and_count

LEAF_BYTES = 2**16
FAN_OUT = 16

_LEAF_SCHEMA = """
    file string, index bigint, digest string, start bigint, end bigint,
    records array<struct<
        record_id: string, url: string, start: bigint, end: bigint, digest: binary, sound: boolean
    >>
"""
# Domain separation, as in RFC 6962: prevents collisions between leaf and internal node hashes.
_LEAF_PREFIX, _NODE_PREFIX = b"\x00", "\x01"


class AuditResult(NamedTuple):
    """Audit findings by file, range and record. Offsets are in bytes, and ``end`` is exclusive.

    ``files`` has the ``root`` hash per file and replica, with a ``finding`` of identical or
    divergent. Missing and empty files have a null root. ``ranges`` has the leaves that differ
    between replicas. ``records`` identifies the faulty replica for each affected record:

    - unreadable: damaged or missing; the offsets are taken from another replica;
    - corrupt: readable, but the content doesn't match its declared digest;
    - disputed: valid, but not the majority version among the valid copies.
    """

    files: DataFrame
    ranges: DataFrame
    records: DataFrame

    def report(self) -> DataFrame:
        """Union all findings into one DataFrame with a ``level`` column: file, range or record."""
        tables = [
            findings.select(lit(level).alias("level"), "*")
            for level, findings in zip(("file", "range", "record"), self, strict=True)
        ]
        return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), tables)


def audit_replicas(
    spark: SparkSession,
    replicas: Mapping[str, str],
    leaf_bytes: int = LEAF_BYTES,
    fan_out: int = FAN_OUT,
) -> AuditResult:
    """Compare files by relative path across ``replicas``, a mapping of replica name to folder.

    Records that have only moved aren't reported, but their ranges are. Damage shared by all
    replicas is detected only if a record fails its digest check; use a stored manifest to detect
    the rest. Records in a file with the same id, or a null id, are deduplicated to the first
    corrupt one, or the first one if all are valid. Empty folders produce empty DataFrames.
    """
    manifests = {
        name: make_manifest(spark, path, leaf_bytes) for name, path in replicas.items()
    }
    return compare_manifests(manifests, fan_out)


def make_manifest(
    spark: SparkSession, folder: str, leaf_bytes: int = LEAF_BYTES
) -> DataFrame:
    """Return the leaves of all files under a folder, recomputed on each action unless persisted."""
    segments = list_segments(
        spark, folder, leaf_bytes * max(SEGMENT_BYTES // leaf_bytes, 1)
    )
    return map_segments(segments, partial(_hash_leaves, leaf_bytes), _LEAF_SCHEMA)


def compare_manifests(
    manifests: Mapping[str, DataFrame], fan_out: int = FAN_OUT
) -> AuditResult:
    """Compare manifests as in ``audit_replicas``. All must use the same ``leaf_bytes``."""
    if len(manifests) < 2 or fan_out < 2:
        raise ValueError(
            "An audit needs two replicas, and two children to a node, at least"
        )
    tagged = [
        manifest.withColumn("replica", lit(name))
        for name, manifest in manifests.items()
    ]
    nodes = reduce(DataFrame.unionByName, tagged)
    levels, n_siblings = [], 1
    while n_siblings:
        level, n_siblings = materialize_and_count(nodes, col("index") > 0)
        levels.append(level)
        nodes = _build_parent_nodes(level, fan_out)

    replica_names, roots = list(manifests), levels[-1]
    mismatched = _find_mismatched_nodes(roots, len(replica_names))
    for children in reversed(levels[:-1]):
        branches = materialize(
            mismatched.select("file", col("index").alias("parent")).distinct()
        )
        keyed_children = children.withColumn("parent", _parent_index(fan_out))
        mismatched = _find_mismatched_nodes(
            keyed_children.join(branches, ["file", "parent"], "semi"),
            len(replica_names),
        )
    mismatched_leaves = materialize(mismatched)
    ranges = mismatched_leaves.groupBy("file", "start").agg(F.max("end").alias("end"))
    ranges = ranges.withColumn("finding", lit("divergent"))
    candidates = _explode_records(mismatched_leaves).union(
        _explode_records(levels[0]).filter(~col("sound"))
    )
    return AuditResult(
        _audit_files(roots, replica_names),
        ranges,
        _audit_records(candidates, replica_names),
    )


def _hash_leaves(
    leaf_bytes: int, segment: dict, data: bytes, records: Iterator[Record]
) -> Iterator[dict]:
    records_by_leaf = defaultdict(list)
    for record in records:
        records_by_leaf[record.offset // leaf_bytes].append(
            {
                "record_id": record.headers.get("warc-record-id"),
                "url": record.headers.get("warc-target-uri"),
                "start": record.offset,
                "end": record.offset + len(record.stored),
                "digest": hashlib.sha256(record.stored).digest(),
                "sound": record.is_sound(),
            }
        )
    for offset in range(0, len(data), leaf_bytes):
        content = data[offset : offset + leaf_bytes]
        start = segment["start"] + offset
        leaf_records = records_by_leaf[start // leaf_bytes]
        parts = [
            _LEAF_PREFIX,
            hashlib.sha256(content).digest(),
            *(r["digest"] for r in leaf_records),
        ]
        yield {
            **segment,
            "index": start // leaf_bytes,
            "digest": hashlib.sha256(b"".join(parts)).hexdigest(),
            "start": start,
            "end": start + len(content),
            "records": leaf_records,
        }


def _parent_index(fan_out: int) -> Column:
    return expr(f"index div {fan_out}")


def _build_parent_nodes(nodes: DataFrame, fan_out: int) -> DataFrame:
    """Hash sibling nodes into the next level of the tree.

    A single child is promoted unchanged, so a file's root doesn't depend on other files' sizes.
    """
    digests = sort_array(collect_list(struct("index", "digest")))["digest"]
    parent_digest = sha2(concat_ws("", lit(_NODE_PREFIX), digests), 256)
    return nodes.groupBy("replica", "file", _parent_index(fan_out).alias("index")).agg(
        when(count("*") > 1, parent_digest).otherwise(digests[0]).alias("digest"),
        F.min("start").alias("start"),
        F.max("end").alias("end"),
    )


def _find_mismatched_nodes(nodes: DataFrame, n_replicas: int) -> DataFrame:
    """Return the nodes that are missing or have a different digest in at least one replica."""
    n_equal = count("*").over(Window.partitionBy("file", "index", "digest"))
    return nodes.withColumn("n_equal", n_equal).filter(col("n_equal") < n_replicas)


def _expand_by_replica(
    copies: DataFrame, keys: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Return a row per key and ``replica``, with its ``own`` copy (or null) and all ``copies``."""
    entries = sort_array(collect_list(struct("replica", "copy")))
    grouped = copies.groupBy(*keys).agg(map_from_entries(entries).alias("held"))
    exploded = grouped.withColumn("replica", explode(lit(names)))
    replica_copy = try_element_at("held", "replica").alias("own")
    return exploded.select(
        *keys, "replica", replica_copy, map_values("held").alias("copies")
    )


def _count_matching_copies() -> Column:
    return size(F.filter("copies", lambda copy: copy["digest"] == col("own.digest")))


def _audit_files(roots: DataFrame, names: Sequence[str]) -> DataFrame:
    copies = roots.withColumn("copy", struct("start", "end", "digest"))
    finding = when(_count_matching_copies() == len(names), "identical").otherwise(
        "divergent"
    )
    files = _expand_by_replica(copies, ["file"], names)
    audited = files.select("file", "replica", finding.alias("finding"), "own.*")
    return audited.withColumnRenamed("digest", "root")


def _explode_records(leaves: DataFrame) -> DataFrame:
    return leaves.select("replica", "file", inline("records"))


def _audit_records(records: DataFrame, names: Sequence[str]) -> DataFrame:
    first_copy = F.min(struct("sound", "start", "end", "url", "digest")).alias("copy")
    copies = records.groupBy("file", "record_id", "replica").agg(first_copy)
    n_valid = size(F.filter("copies", lambda copy: copy["sound"]))
    finding = (
        when(col("own").isNull(), "unreadable")
        .when(~col("own.sound"), "corrupt")
        .when(2 * _count_matching_copies() <= n_valid, "disputed")
    )
    reference_copy = coalesce("own", col("copies")[0])
    detail_cols = [reference_copy[name].alias(name) for name in ("start", "end", "url")]
    audited = _expand_by_replica(copies, ["file", "record_id"], names).withColumn(
        "finding", finding
    )
    failed = audited.filter(col("finding").isNotNull())
    return failed.select("file", "replica", "finding", *detail_cols, "record_id")
