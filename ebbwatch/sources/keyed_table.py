"""Merge-on-read upserts on plain Parquet.

Each write goes to a new versioned directory and is committed once Spark writes its _SUCCESS marker,
so an interrupted write leaves the previous version readable. An upsert writes only the changed
keys, which readers merge with the latest full snapshot.
"""

import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, desc, lit, pmod, rank, xxhash64
from pyspark.sql.types import StructType

from ebbwatch.functions.joins import (
    null_safe_join_conditions,
    estimate_source_bytes,
    skew_aware_join,
)
from ebbwatch.sources.files import Folder

# Minimum bucket count for a table that serves key lookups in every batch.
LOOKUP_BUCKETS = 16
_BUCKET_BYTES = 256 << 20
_MOST_BUCKETS = 8192
_COMPACT_SHARE = 0.25
_MOST_UPSERTS = 200
# Broadcast the upserted keys on read if the upsert files total at most this many bytes.
BROADCAST_BYTES = 32 << 20
# From version 100 on, commits are stored in nested directories named after these slices of the
# zero-padded version. This limits each listing to about 100 entries, whatever the version count.
_SHELF_DIGITS = (slice(0, 4), slice(4, 6), slice(6, 8))


class _Commit(NamedTuple):
    version: int
    attempt: str
    is_full: bool
    buckets: int
    folder: str


class KeyedTable:
    """A versioned table with upserts by key. Only one writer at a time is supported.

    For idempotent retries, such as after a stream restart, pass an explicit version and derive its
    rows from the previous version. If a version is written twice, the last write wins. If `schema`
    is omitted, it is inferred from the first write.

    With `buckets`, full snapshots are hash-partitioned by key so that lookups can prune partitions.
    The bucket count grows with the table. Set `hot_keys` for skewed tables, where one key can have
    any number of rows; such keys must not be null. These tables are compacted as soon as their
    upserts exceed the broadcast threshold, so readers do not have to shuffle them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        schema: str | None = None,
        compact_after: int = 8,
        hot_keys: bool = False,
        buckets: int = 1,
    ) -> None:
        self.spark = spark
        self.path = path
        self.keys = list(keys)
        self.compact_after = compact_after
        self.hot_keys = hot_keys
        self.buckets = buckets
        self._schema = StructType.fromDDL(schema) if schema else None
        self._folder = Folder(spark, path)

    @property
    def version(self) -> int | None:
        """The latest committed version, or None before the first write."""
        return next((commit.version for commit in self._newest_first()), None)

    @property
    def schema(self) -> StructType:
        if self._schema is None:
            commits = self._live_writes()
            if not commits:
                raise FileNotFoundError(f"no table has been stored at {self.path}")
            snapshot = self.spark.read.parquet(f"{self.path}/{commits[0].folder}")
            self._schema = snapshot.drop("_bucket").schema
        return self._schema

    def read(
        self, version: int | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the table as of `version`, which defaults to the latest.

        If `matching` is given, return only rows with those keys. The semi join is applied to each
        scan before merging, so a small lookup does not shuffle the table.
        """

        def scan(directories: Sequence[str], schema: StructType) -> DataFrame:
            if not directories:
                return self.spark.createDataFrame([], schema).limit(0)
            df = self._scan(directories, schema)
            if matching is None:
                return df
            return df.join(
                matching,
                null_safe_join_conditions(df, matching, self.keys),
                "left_semi",
            )

        commits = self._live_writes(version)
        base = scan(
            self._partitions(commits[0], matching) if commits else [], self.schema
        )
        upserts = commits[1:]
        if not upserts:
            return base

        changes = latest = scan(
            [commit.folder for commit in upserts], self._marked_schema
        )
        if len(upserts) > 1:
            version_rank = rank().over(
                Window.partitionBy(*self.keys).orderBy(desc("_version"))
            )
            latest = changes.withColumn("_age", version_rank).filter(col("_age") == 1)
        join_on = (
            self.keys
            if self.hot_keys
            else null_safe_join_conditions(base, changes, self.keys)
        )
        if self._size(upserts) <= BROADCAST_BYTES:
            unchanged = base.join(broadcast(changes), join_on, "left_anti")
        elif self.hot_keys:
            unchanged = skew_aware_join(
                base, changes.select(*self.keys), self.keys, "left_anti"
            )
        else:
            unchanged = base.join(changes, join_on, "left_anti")
        return (
            latest.filter(~col("_is_marker"))
            .select(*base.columns)
            .unionByName(unchanged)
        )

    def read_by_key(self, version: int | None = None) -> DataFrame:
        """Return the same rows as `read`, optimized for a downstream shuffle join on the key.

        Selecting the latest rows shares the join's shuffle, so each commit is scanned once and
        nothing is broadcast. All rows for a key go to one task, so keys should not be skewed.
        """
        commits = self._live_writes(version)
        if len(commits) < 2:
            return self.read(version)
        # Full snapshots have no _version or _is_marker column, so both are read as null.
        df = self._scan([commit.folder for commit in commits], self._marked_schema)
        latest_version = F.max("_version").over(Window.partitionBy(*self.keys))
        return (
            df.withColumn("_is_newest", col("_version").eqNullSafe(latest_version))
            .filter(col("_is_newest") & ~col("_is_marker").eqNullSafe(True))
            .select(*self.schema.names)
        )

    def replace(self, rows: DataFrame, version: int | None = None) -> None:
        """Overwrite the table by writing `rows` as a full snapshot."""
        version = self._or_next(version)
        buckets = self.buckets
        if buckets > 1:
            target_buckets = self._expected_bytes(rows, version) // _BUCKET_BYTES
            buckets = max(buckets, min(target_buckets, _MOST_BUCKETS))
        self._write(self._typed(rows), version, "full", buckets)

    def upsert(
        self,
        rows: DataFrame,
        clearing: DataFrame | Column | None = None,
        version: int | None = None,
    ) -> None:
        """Replace all rows for the keys in `rows`, and delete keys that are only in `clearing`.

        `clearing` may also be a predicate on the table's columns. Matching `rows` are written as
        tombstones, so a single pass over `rows` handles both upserts and deletes.
        """
        version = self._or_next(version)
        is_tombstone = (
            clearing.eqNullSafe(True) if isinstance(clearing, Column) else lit(False)
        )
        if next(self._newest_first(version - 1), None) is None:
            self.replace(rows.filter(~is_tombstone), version)
            return
        changes = self._typed(rows).withColumn("_is_marker", is_tombstone)
        if isinstance(clearing, DataFrame):
            tombstones = clearing.select(*self.keys, lit(True).alias("_is_marker"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._write(
            changes.withColumn("_version", lit(version).cast("long")), version, "upsert"
        )
        if self._is_worth_compacting(self._live_writes(version)):
            self.replace(self.read(version), version)

    def superseded_folders(self) -> list[str]:
        """List directories for cleanup that are not needed to read or retry the latest version."""
        latest = self.version or 0
        retained = {*self._live_writes(latest), *self._live_writes(latest - 1)}
        superseded = (
            commit for commit in self._newest_first(latest) if commit not in retained
        )
        return [f"{self.path}/{commit.folder}" for commit in superseded]

    @property
    def _marked_schema(self) -> StructType:
        return (
            StructType(list(self.schema))
            .add("_version", "long")
            .add("_is_marker", "boolean")
        )

    def _scan(self, directories: Sequence[str], schema: StructType) -> DataFrame:
        paths = (f"{self.path}/{directory}" for directory in directories)
        return self.spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)

    def _is_worth_compacting(self, commits: Sequence[_Commit]) -> bool:
        """Return whether to compact, waiting for enough upserts to amortize the rewrite."""
        snapshot, upserts = commits[:1], commits[1:]
        if self.hot_keys and self._size(upserts) > BROADCAST_BYTES:
            return True
        if len(commits) <= self.compact_after:
            return False
        meets_size_threshold = (
            self._size(upserts) >= self._size(snapshot) * _COMPACT_SHARE
        )
        return meets_size_threshold or len(upserts) >= _MOST_UPSERTS

    def _size(self, commits: Sequence[_Commit]) -> int:
        return sum(self._folder.size(commit.folder) for commit in commits)

    def _expected_bytes(self, rows: DataFrame, version: int) -> int:
        """Return the current table size or, on first write, the source file size of `rows`."""
        return self._size(self._live_writes(version)) or estimate_source_bytes(rows)

    def _bucket(self, buckets: int) -> Column:
        keys = (col(key).cast(self.schema[key].dataType) for key in self.keys)
        return pmod(xxhash64(*keys), lit(buckets))

    def _partitions(self, snapshot: _Commit, matching: DataFrame | None) -> list[str]:
        """Return the snapshot's partition directories that may contain the keys in `matching`."""
        if matching is None or snapshot.buckets == 1:
            return [snapshot.folder]
        buckets = matching.select(self._bucket(snapshot.buckets)).distinct().collect()
        directories = (f"{snapshot.folder}/_bucket={bucket}" for (bucket,) in buckets)
        return list(filter(self._folder.has, directories))

    def _newest_first(self, max_version: int | None = None) -> Iterator[_Commit]:
        """Yield successful commits in descending order of version, then attempt."""
        for prefix in self._shelves(max_version):
            for commit in sorted(self._attempts(prefix), reverse=True):
                in_range = max_version is None or commit.version <= max_version
                if in_range and self._folder.has(f"{commit.folder}/_SUCCESS"):
                    yield commit

    def _shelves(
        self, max_version: int | None, parent: str = "later/"
    ) -> Iterator[str]:
        """Yield the directory prefixes that contain commits, newest first, listing them lazily."""
        if parent.count("/") > len(_SHELF_DIGITS):
            yield parent
            return
        for child in reversed(self._folder.find(f"{parent}[0-9]*")):
            if max_version is None or child <= _version_dir_prefix(max_version):
                yield from self._shelves(max_version, f"{child}/")
        if parent.count("/") == 1:
            yield ""

    def _attempts(self, prefix: str) -> Iterator[_Commit]:
        for commit_dir in self._folder.find(f"{prefix}[0-9]*-{{full,upsert}}-*"):
            version, kind, attempt, *buckets = commit_dir.removeprefix(prefix).split(
                "-"
            )
            yield _Commit(
                int(version), attempt, kind == "full", int(*buckets or [1]), commit_dir
            )

    def _live_writes(self, version: int | None = None) -> list[_Commit]:
        """Return the latest full snapshot as of `version`, then one upsert per later version."""
        commits_by_version: dict[int, _Commit] = {}
        for commit in self._newest_first(version):
            if commits_by_version.setdefault(commit.version, commit).is_full:
                break
        return sorted(commits_by_version.values())

    def _or_next(self, version: int | None) -> int:
        if version is not None:
            return version
        latest = self.version
        return 0 if latest is None else latest + 1

    def _typed(self, rows: DataFrame) -> DataFrame:
        if self._schema is None and self.version is None:
            self._schema = rows.schema
        return rows.select(
            *(col(column.name).cast(column.dataType) for column in self.schema)
        )

    def _write(
        self, rows: DataFrame, version: int, kind: str, buckets: int = 1
    ) -> None:
        version_path = f"{_version_dir_prefix(version)}{version:010d}"
        attempt = (
            f"{len(self._folder.find(f'{version_path}-*')):04d}{uuid.uuid4().hex[:8]}"
        )
        commit_dir = f"{version_path}-{kind}-{attempt}-{buckets}"
        writer = rows.write
        if buckets > 1:
            # Rebalancing splits large or skewed buckets across multiple tasks.
            bucketed = rows.withColumn("_bucket", self._bucket(buckets)).hint(
                "rebalance", "_bucket"
            )
            writer = bucketed.write.partitionBy("_bucket")
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
        writer.parquet(f"{self.path}/{commit_dir}")
        if buckets > 1 and not self._folder.find(f"{commit_dir}/_bucket=*"):
            # An empty partitioned write has no data files. Write unpartitioned to store the schema.
            self._write(rows.limit(0), version, kind)


def _version_dir_prefix(version: int) -> str:
    digits = f"{version:010d}"
    return (
        ""
        if version < 100
        else "/".join(["later", *(digits[d] for d in _SHELF_DIGITS), ""])
    )
