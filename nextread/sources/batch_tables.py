"""Parquet tables with idempotent, exactly-once commits of named batches.

A batch writes new data directories and then commits a manifest that adds them to the table, so
readers never see a partial batch and a failed job can safely be rerun. Opening a table reads only
the latest manifest, which lists the most recent batches; each older batch has a small index file.
Files are never deleted, and a table supports only one writer at a time.
"""

import hashlib
import math
import uuid
from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, desc, expr, lit, row_number
from pyspark.sql.types import StructType, TimestampType

from nextread.functions.clock import utc_period_index
from nextread.functions.numbers import hash_bucket
from nextread.operators.joins import join_lookup
from nextread.sources import files
from nextread.sources.scratch import materialize, scratch_scope

# Timestamps within the same period of this length hash to the same bucket.
_PERIOD = timedelta(days=1)
_BATCHES_PER_MANIFEST = 256


class _Part(NamedTuple):
    folder: str
    bucket: int = 0
    rows: int = 0
    is_patch: bool = False


class _Manifest(NamedTuple):
    batches: list[str]
    parts: list[_Part]
    buckets: int = 1
    earlier_batches: int = 0

    @property
    def commits(self) -> int:
        return self.earlier_batches + len(self.batches)


class _BatchTable:
    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self.spark = spark
        self.path = path
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        self._latest = self._manifest_after(self._count_commits())

    @property
    def batches(self) -> list[str]:
        """The names of all committed batches, oldest first."""
        return [
            batch
            for manifest in self._history(self._latest)
            for batch in manifest.batches
        ]

    @property
    def last_batch(self) -> str | None:
        """The name of the most recently committed batch, if any."""
        return self._latest.batches[-1] if self._latest.batches else None

    def has(self, batch: str) -> bool:
        """Return whether a batch has been committed. Reads at most one small file."""
        return self._commits_before(batch) < self._latest.commits

    def read(self) -> DataFrame:
        """Read the table as of the latest commit."""
        return self._current(self._parts(self._latest)).drop("_commit")

    def read_before(self, batch: str) -> DataFrame:
        """Read the table as of just before a batch, whether or not that batch is committed."""
        manifest = self._manifest_after(self._commits_before(batch))
        return self._current(self._parts(manifest)).drop("_commit")

    def superseded_folders(self) -> list[str]:
        """List data directories the table no longer references, for a retention job to delete."""
        referenced_dirs = {
            part.folder.partition("/")[0] for part in self._parts(self._latest)
        }
        dir_names = files.list_names(self.spark, f"{self.path}/data")
        return [
            f"{self.path}/data/{name}"
            for name in dir_names
            if name not in referenced_dirs
        ]

    def _manifest_path(self, number: int) -> str:
        return f"{self.path}/commits/{number:09d}.json"

    def _number_path(self, batch: str) -> str:
        return f"{self.path}/batches/{hashlib.sha256(batch.encode()).hexdigest()}.json"

    def _commits_before(self, batch: str) -> int:
        """Return the batch's commit number, or the next commit number if it is uncommitted."""
        latest = self._latest
        index_path = self._number_path(batch)
        if batch in latest.batches:
            return latest.earlier_batches + latest.batches.index(batch)
        if latest.earlier_batches and files.exists(self.spark, index_path):
            return files.read_json(self.spark, index_path)
        return latest.commits

    def _count_commits(self) -> int:
        def is_uncommitted(number: int) -> bool:
            return not files.exists(self.spark, self._manifest_path(number))

        upper_bound = 0
        while not is_uncommitted(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect_left(range(upper_bound), True, key=is_uncommitted)

    def _manifest_after(self, num_commits: int) -> _Manifest:
        if not num_commits:
            return _Manifest([], [])
        manifest = _Manifest(
            **files.read_json(self.spark, self._manifest_path(num_commits - 1))
        )
        return manifest._replace(parts=[_Part(*part) for part in manifest.parts])

    def _manifest_of(self, batch: str) -> _Manifest:
        if not self.has(batch):
            raise ValueError(f"batch {batch} has not been applied to {self.path}")
        return self._manifest_after(self._commits_before(batch) + 1)

    def _history(self, manifest: _Manifest) -> list[_Manifest]:
        """Return manifests covering each batch up to ``manifest`` exactly once, oldest first."""
        manifests = [manifest]
        while num_earlier := manifests[-1].earlier_batches:
            manifests.append(self._manifest_after(num_earlier))
        return manifests[::-1]

    def _parts(self, manifest: _Manifest) -> list[_Part]:
        return manifest.parts

    def _write(self, rows: DataFrame, *partition_by: str) -> _Part:
        folder = f"{self._latest.commits:09d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.path}/data/{folder}")
        return _Part(folder)

    def _commit(self, batch: str, parts: list[_Part], buckets: int = 1) -> None:
        batch_names = [*self._latest.batches, batch]
        num_earlier = self._latest.earlier_batches
        for name in batch_names[:-_BATCHES_PER_MANIFEST]:
            if not files.exists(self.spark, self._number_path(name)):
                files.publish_json(self.spark, self._number_path(name), num_earlier)
            num_earlier += 1
        manifest = _Manifest(
            batch_names[-_BATCHES_PER_MANIFEST:], parts, buckets, num_earlier
        )
        path = self._manifest_path(self._latest.commits)
        files.publish_json(self.spark, path, manifest._asdict())
        self._latest = manifest

    def _declared(self, name: str) -> Column:
        return col(name).cast(self.schema[name].dataType.simpleString())

    def _stamped(self, rows: DataFrame) -> DataFrame:
        """Cast rows to the table schema and add the pending commit number as ``_commit``."""
        commit_col = lit(self._latest.commits).alias("_commit")
        return rows.select(*map(self._declared, self.schema.names), commit_col)

    def _current(self, parts: Sequence[_Part]) -> DataFrame:
        """Return the live rows in ``parts``, each with the ``_commit`` that last modified it."""
        return self._scan(parts).drop("_deleted")

    def _scan(self, parts: Iterable[_Part]) -> DataFrame:
        schema = (
            StructType([*self.schema])
            .add("_commit", "integer")
            .add("_deleted", "boolean")
        )
        if paths := [f"{self.path}/data/{part.folder}" for part in parts]:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema).limit(0)


class AppendTable(_BatchTable):
    """An append-only table, such as a quarantine table."""

    def append(self, batch: str, rows: DataFrame) -> None:
        """Append the rows of a batch. No-op if the batch is already committed."""
        if not self.has(batch):
            parts = [*self._latest.parts, self._write(self._stamped(rows))]
            self._commit(batch, parts[-_BATCHES_PER_MANIFEST:])

    def _parts(self, manifest: _Manifest) -> list[_Part]:
        return [part for entry in self._history(manifest) for part in entry.parts]


class SnapshotTable(_BatchTable):
    """A table that each batch fully overwrites, such as state with time-based eviction."""

    def replace(self, batch: str, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``. No-op if the batch is already committed."""
        if not self.has(batch):
            self._commit(batch, [self._write(self._stamped(rows))])


class KeyedTable(_BatchTable):
    """A table with one row per key that supports batch upserts and deletes.

    Rows are hash-bucketed on the key column ``bucket_by`` (the first key by default); timestamps
    are hashed by day. A batch reads only the buckets it affects. If they hold at most
    ``rewrite_rows`` rows in total, they are rewritten (copy-on-write). Otherwise only the changes
    are written, as a patch (merge-on-read) that is compacted with the bucket's newest parts as long
    as each is at most twice the patch's size. A bucket of n rows therefore has about log n parts,
    and each row is written about log n times.

    Once the average bucket exceeds ``bucket_rows``, the next batch rewrites into more buckets.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        keys: Sequence[str],
        bucket_by: str | None = None,
        bucket_rows: int = 4_000_000,
        rewrite_rows: int = 200_000,
    ):
        super().__init__(spark, path, schema)
        self.keys = list(keys)
        self._bucket_by = bucket_by or self.keys[0]
        self._bucket_rows = bucket_rows
        self._rewrite_rows = rewrite_rows

    def read(self, matching: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally filtered by ``matching`` (``bucket_by`` and any other keys)."""
        if matching is None:
            return super().read()
        df = self._current(self._parts_holding(matching)).drop("_commit")
        keys_df = matching.select(*map(self._declared, matching.columns)).distinct()
        return join_lookup(df, keys_df, keys_df.columns, "left_semi").select(df.columns)

    def changed_keys(self, batch: str) -> DataFrame:
        """Return the keys that a batch inserted or updated."""
        manifest = self._manifest_of(batch)
        commit_id = manifest.commits - 1
        df = self._scan(
            p for p in manifest.parts if p.folder.startswith(f"{commit_id:09d}")
        )
        return df.filter(f"_commit = {commit_id} AND _deleted IS NOT TRUE").select(
            *self.keys
        )

    @scratch_scope()
    def load(self, batch: str, rows: DataFrame) -> None:
        """``upsert`` the rows, sizing the bucket count to fit them on the initial load."""
        if not self._latest.commits:
            rows = materialize(rows, "batch")
            buckets = math.ceil(rows.count() / self._bucket_rows) or 1
            self._latest = self._latest._replace(buckets=buckets)
        self.upsert(batch, rows)

    def upsert(
        self, batch: str, rows: DataFrame, delete_where: Column | None = None
    ) -> None:
        """Upsert or delete one row per key. No-op if the batch is already committed."""
        self._apply(batch, rows, None, delete_where)

    def merge(
        self,
        batch: str,
        rows: DataFrame,
        *agg_exprs: Column,
        delete_where: Column | None = None,
    ) -> None:
        """Aggregate each key's new and existing rows with ``agg_exprs`` and upsert the result."""

        def aggregate_by_key(df: DataFrame) -> DataFrame:
            return df.groupBy(*self.keys).agg(
                *agg_exprs, F.max("_commit").alias("_commit")
            )

        self._apply(batch, rows, aggregate_by_key, delete_where)

    def audit(self, batch: str) -> DataFrame:
        """Return the table as of a batch's commit, with the ``action`` it took on each key.

        Actions are ``inserted``, ``updated``, ``kept`` or ``deleted``. Deleted keys have null values.
        """
        manifest = self._manifest_of(batch)
        commit_id = manifest.commits - 1
        value_cols = [name for name in self.schema.names if name not in self.keys]
        before_df = self.read_before(batch).select(
            *self.keys, lit(True).alias("_existed")
        )
        after_df = self._current(manifest.parts)
        action = f"""
            CASE WHEN _commit IS NULL THEN 'deleted' WHEN _commit < {commit_id} THEN 'kept'
                 WHEN _existed THEN 'updated' ELSE 'inserted' END AS action
        """
        return before_df.join(after_df, self.keys, "full").selectExpr(
            *self.keys, action, *value_cols
        )

    @scratch_scope()
    def _apply(
        self,
        batch: str,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame], DataFrame] | None,
        delete_where: Column | None,
    ) -> None:
        """Commit ``rows``, combining them with their keys' existing rows if given a ``merge_fn``."""
        if self.has(batch):
            return
        rows, affected_parts, buckets = (
            self._stamped(rows),
            self._latest.parts,
            self._latest.buckets,
        )
        min_buckets, retained_parts = (
            math.ceil(_total_rows(affected_parts) / self._bucket_rows),
            [],
        )
        if min_buckets > buckets:
            buckets = 2 * min_buckets
        elif affected_parts and (
            buckets > 1 or _total_rows(affected_parts) > self._rewrite_rows
        ):
            rows = materialize(rows, "batch")
            incoming_counts = dict(
                rows.groupBy(self._bucket(buckets)).count().collect()
            )
            affected_parts = [
                part for part in affected_parts if part.bucket in incoming_counts
            ]
            if _total_rows(affected_parts) > self._rewrite_rows:
                retained_parts = _select_parts_to_keep(affected_parts, incoming_counts)
        replaced_parts = sorted({*affected_parts} - {*retained_parts})
        patched_buckets = {part.bucket for part in retained_parts}

        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        if retained_parts:
            if merge_fn:
                existing_df = self._with_keys(
                    self._current(affected_parts), rows, "left_semi"
                )
                rows = merge_fn(rows.unionByName(existing_df))
            changes_df = rows.withColumn("_deleted", is_deleted)
            rows = self._newest(changes_df.unionByName(self._scan(replaced_parts)))
        else:
            deduplicate = merge_fn or (
                self._newest if self._latest.parts else lambda df: df
            )
            rows = deduplicate(rows.unionByName(self._current(affected_parts)))
            rows = rows.withColumn("_deleted", is_deleted)
        new_parts = self._write_buckets(rows, buckets, patched_buckets)
        self._commit(
            batch,
            sorted({*self._latest.parts, *new_parts} - {*replaced_parts}),
            buckets,
        )

    def _write_buckets(
        self, rows: DataFrame, buckets: int, patched_buckets: set[int]
    ) -> list[_Part]:
        """Write one new directory per bucket. Only patches need tombstones for deleted keys."""
        df = rows.withColumn("_bucket", self._bucket(buckets))
        df = df.filter(
            expr("_deleted IS NOT TRUE") | col("_bucket").isin(*patched_buckets)
        )
        if buckets > 1:
            df = df.hint("rebalance", "_bucket")
        folder = self._write(df, "_bucket").folder
        written_df = self.spark.read.schema(df.schema).parquet(
            f"{self.path}/data/{folder}"
        )
        return [
            _Part(
                f"{folder}/_bucket={bucket}",
                bucket,
                row_count,
                bucket in patched_buckets,
            )
            for bucket, row_count in written_df.groupBy("_bucket").count().collect()
        ]

    def _current(self, parts: Sequence[_Part]) -> DataFrame:
        base_df = super()._current([part for part in parts if not part.is_patch])
        if not any(part.is_patch for part in parts):
            return base_df
        patches_df = self._scan([part for part in parts if part.is_patch])
        upserts_df = (
            self._newest(patches_df).filter("_deleted IS NOT TRUE").drop("_deleted")
        )
        return self._with_keys(base_df, patches_df, "left_anti").unionByName(upserts_df)

    def _newest(self, rows: DataFrame) -> DataFrame:
        row_num = row_number().over(
            Window.partitionBy(*self.keys).orderBy(desc("_commit"))
        )
        return rows.withColumn("_age", row_num).filter(col("_age") == 1).drop("_age")

    def _with_keys(self, rows: DataFrame, other_df: DataFrame, how: str) -> DataFrame:
        """Apply a null-safe semi or anti join on the key columns."""
        keys_df = other_df.select(
            [col(key).alias(f"_other_{key}") for key in self.keys]
        ).distinct()
        join_condition = [
            col(key).eqNullSafe(col(f"_other_{key}")) for key in self.keys
        ]
        return rows.join(keys_df, join_condition, how)

    def _parts_holding(self, rows: DataFrame) -> list[_Part]:
        if self._latest.buckets == 1:
            return self._latest.parts
        bucket_ids = set(
            rows.agg(collect_set(self._bucket(self._latest.buckets))).first()[0]
        )
        return [part for part in self._latest.parts if part.bucket in bucket_ids]

    def _bucket(self, buckets: int) -> Column:
        key_col = self._declared(self._bucket_by)
        is_timestamp = isinstance(self.schema[self._bucket_by].dataType, TimestampType)
        return hash_bucket(
            utc_period_index(key_col, _PERIOD) if is_timestamp else key_col, buckets
        )


def _total_rows(parts: Iterable[_Part]) -> int:
    return sum(part.rows for part in parts)


def _select_parts_to_keep(
    parts: Iterable[_Part], incoming_counts: Mapping[int, int]
) -> list[_Part]:
    """Return each bucket's parts up to the newest one over twice the size of all newer data."""
    newer_counts = dict(incoming_counts)
    retained_parts = []
    for part in sorted(parts, reverse=True):
        if part.rows <= 2 * newer_counts[part.bucket]:
            newer_counts[part.bucket] += part.rows
        else:
            newer_counts[part.bucket] = 0
            retained_parts.append(part)
    return retained_parts
