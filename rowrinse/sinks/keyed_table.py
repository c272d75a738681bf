"""A bucketed Parquet table that supports batch upserts and keeps the latest version of each key."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    collect_set,
    pmod,
    when,
    xxhash64,
)

from rowrinse import storage
from rowrinse.operators.versions import (
    IS_EXISTING_COLUMN,
    get_latest_per_key,
    merged_versions,
)
from rowrinse.session import scoped_settings, get_shuffle_partitions
from rowrinse.sinks.writers import UNSORTED_WRITE_SETTINGS
from rowrinse.workspace import materialized

# The (relative path, size in bytes) of each of a bucket's data directories, oldest first.
Bucket = list[tuple[str, int]]

_MANIFEST_FILE = "_contents.json"


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table that keeps the row with the greatest ``order`` for each key.

    The ``keys`` columns must not be null. Rows are hash-bucketed by key, and the bucket count is
    the number of shuffle partitions at the first merge. A merge adds a delta directory to each
    affected bucket and compacts only buckets whose deltas exceed ``max_change_share`` or
    ``max_change_folders``. Readers see only committed merges, so a failed merge leaves the table
    unchanged. Batches may be replayed or arrive out of order, but must not be merged concurrently.
    """

    spark: SparkSession
    root: str
    keys: Sequence[str]
    order: Sequence[str]
    max_change_share: float = 0.2
    max_change_folders: int = 100

    def exists(self) -> bool:
        return self.next_merge_number() > 1

    def next_merge_number(self) -> int:
        merge_dirs = reversed(
            storage.glob(self.spark, storage.join(self.root, "[0-9]*"))
        )
        latest = next(
            (path for path in merge_dirs if storage.is_committed(self.spark, path)), "0"
        )
        return int(storage.base_name(latest)) + 1

    def read(self) -> DataFrame:
        """Read the latest row per key in one scan, shuffling only buckets that have deltas."""
        schema, buckets = self._contents()
        compacted_df = self._scan(
            schema, [bucket for bucket in buckets if len(bucket) == 1]
        )
        uncompacted_df = self._scan(
            schema, [bucket for bucket in buckets if len(bucket) > 1]
        )
        return compacted_df.union(
            get_latest_per_key(uncompacted_df, self.keys, self.order)
        )

    def read_versions(self) -> DataFrame:
        """Read current rows and superseded versions not yet compacted, without a shuffle."""
        return self._scan(*self._contents())

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch, replacing only older rows. The batch must have the table's columns."""
        initial = batch_df.schema.toDDL(), [
            [] for _ in range(get_shuffle_partitions(self.spark))
        ]
        schema, buckets = self._contents() if self.exists() else initial
        merge_id = f"{self.next_merge_number():010d}"
        empty_df = self._scan(schema, [])
        df = empty_df.unionByName(batch_df)
        if df.dtypes != empty_df.dtypes:
            raise ValueError(
                f"The batch's types don't fit those of {self.root}: {schema}"
            )
        if any(buckets):
            observation = Observation()
            n_keys = approx_count_distinct(xxhash64(*self.keys))
            observed = df.observe(
                observation, F.count("*").alias("n_rows"), n_keys.alias("n_keys")
            )
            with materialized(observed) as staged:
                added_bytes = self._sizes_by_bucket(staged, buckets, **observation.get)
                self._update(staged, added_bytes, merge_id, schema, buckets)
        else:
            self._add_changes(df, merge_id, buckets)
        merge_dir = storage.join(self.root, merge_id)
        manifest = json.dumps([schema, buckets])
        storage.write_text(
            self.spark, storage.join(merge_dir, _MANIFEST_FILE), manifest
        )
        storage.mark_committed(self.spark, merge_dir)

    def _update(
        self,
        staged: DataFrame,
        added_bytes: dict[int, float],
        merge_id: str,
        schema: str,
        buckets: list[Bucket],
    ) -> None:
        """Write rows as deltas, or compact them directly into buckets that would exceed a limit."""
        to_compact = [
            n for n, size in added_bytes.items() if self._is_outgrown(buckets[n], size)
        ]
        needs_compaction = self._bucket_number(buckets).isin(to_compact)
        if len(to_compact) < len(added_bytes):
            self._add_changes(staged.filter(~needs_compaction), merge_id, buckets)
        if to_compact:
            self._rewrite(
                staged.filter(needs_compaction), to_compact, merge_id, schema, buckets
            )

    def _add_changes(self, df: DataFrame, merge_id: str, buckets: list[Bucket]) -> None:
        rel_path = f"{merge_id}/changes"
        self._add(
            get_latest_per_key(df, self.keys, self.order),
            rel_path,
            buckets,
            "overwrite",
        )
        for n, part in self._parts(rel_path).items():
            buckets[n].append(part)

    def _rewrite(
        self,
        df: DataFrame,
        to_compact: list[int],
        merge_id: str,
        schema: str,
        buckets: list[Bucket],
    ) -> None:
        """Compact buckets. A bucket with no effective changes keeps its existing base directory."""
        rel_path = f"{merge_id}/rewritten"
        observation = Observation()
        base_df = self._scan(schema, [buckets[n][:1] for n in to_compact])
        delta_df = self._scan(schema, [buckets[n][1:] for n in to_compact]).union(df)
        changed_agg = collect_set(
            when(~col(IS_EXISTING_COLUMN), self._bucket_number(buckets))
        )
        with merged_versions(base_df, delta_df, self.keys, self.order) as (
            latest_df,
            get_unmatched,
        ):
            observed = latest_df.observe(observation, changed_agg.alias("buckets"))
            self._add(observed.drop(IS_EXISTING_COLUMN), rel_path, buckets, "overwrite")
            if changed_buckets := set(observation.get["buckets"]):
                existing_df = self._scan(
                    schema, [buckets[n][:1] for n in changed_buckets]
                )
                self._add(get_unmatched(existing_df), rel_path, buckets, "append")
        parts = self._parts(rel_path)
        for n in to_compact:
            buckets[n] = [parts[n]] if n in changed_buckets else buckets[n][:1]

    def _add(
        self, df: DataFrame, rel_path: str, buckets: list[Bucket], mode: str
    ) -> None:
        bucketed_df = df.withColumn("key_bucket", self._bucket_number(buckets))
        writer = bucketed_df.write.option("partitionOverwriteMode", "static")
        with scoped_settings(self.spark, UNSORTED_WRITE_SETTINGS):
            writer.parquet(storage.join(self.root, rel_path), mode, "key_bucket")

    def _parts(self, rel_path: str) -> dict[int, tuple[str, int]]:
        """Return the relative path and size of each bucket directory under ``rel_path``."""
        parts = {}
        for path in storage.glob(
            self.spark, storage.join(self.root, rel_path, "key_bucket=*")
        ):
            part = f"{rel_path}/{storage.base_name(path)}", storage.size_in_bytes(
                self.spark, path
            )
            parts[int(path.rpartition("=")[2])] = part
        return parts

    def _bucket_number(self, buckets: list[Bucket]) -> Column:
        # Match Spark's shuffle hash partitioning so that a bucket is not split across tasks.
        return pmod(F.hash(*self.keys), len(buckets))

    def _sizes_by_bucket(
        self, staged: DataFrame, buckets: list[Bucket], n_rows: int, n_keys: int
    ) -> dict[int, float]:
        """Estimate the bytes the batch adds to each affected bucket, in proportion to row count.

        Distinct keys are distributed evenly even when rows are skewed. If one row per key is enough
        to trigger compaction of every bucket, skip the scan that counts rows per bucket.
        """
        size = sum(
            storage.size_in_bytes(self.spark, unquote(uri))
            for uri in staged.inputFiles()
        )
        if n_keys > len(buckets):
            min_bucket_bytes = size * n_keys / n_rows / len(buckets)
            if all(self._is_outgrown(bucket, min_bucket_bytes) for bucket in buckets):
                return dict.fromkeys(range(len(buckets)), min_bucket_bytes)
        counts = dict(staged.groupBy(self._bucket_number(buckets)).count().collect())
        return {n: size * count / n_rows for n, count in counts.items()}

    def _is_outgrown(self, bucket: Bucket, added_bytes: float) -> bool:
        sizes = [*[size for _, size in bucket], added_bytes]
        has_too_many_deltas = len(sizes) > 1 + self.max_change_folders
        return has_too_many_deltas or sum(sizes[1:]) > self.max_change_share * sum(
            sizes[:1]
        )

    def _scan(self, schema: str, buckets: Iterable[Bucket]) -> DataFrame:
        paths = [
            storage.join(self.root, rel_path)
            for bucket in buckets
            for rel_path, _ in bucket
        ]
        return self.spark.read.schema(schema).parquet(*paths)

    def _contents(self) -> tuple[str, list[Bucket]]:
        if not (latest := self.next_merge_number() - 1):
            raise FileNotFoundError(f"Nothing has been merged into {self.root} yet")
        path = storage.join(self.root, f"{latest:010d}", _MANIFEST_FILE)
        return json.loads(storage.read_text(self.spark, path))
