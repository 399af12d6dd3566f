"""Parquet table store with atomic multi-table commits.

Spark's `overwrite` deletes a table before it writes the new one, and cannot span tables. Here
every write goes to a new directory, and a small versioned manifest then lists the directories of
each table. A job that fails before that leaves the previous version intact. Nothing is deleted.

Keyed tables are hash-partitioned into buckets on their first key column, with the bucket count
based on table size. A small change then reads and rewrites only the affected buckets.
"""

import json
import math
import uuid
from bisect import bisect_left
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass, replace
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from tallyhouse.sources.files import FileSystem

# Compact after this many appends or upserts to keep reads of streaming tables fast.
MERGE_AFTER = 16

# Target bucket size. A keyed table is rebucketed when its average bucket exceeds twice this size.
BUCKET_BYTES = 256 << 20


@dataclass(frozen=True)
class Append:
    """Append rows. With a `key`, rows whose key already exists are skipped, making reruns idempotent."""

    rows: DataFrame
    key: Sequence[str] = ()


@dataclass(frozen=True)
class Upsert:
    """Insert or replace rows by `key`, and delete keys that are in `removed` but not in `rows`."""

    rows: DataFrame
    key: Sequence[str]
    removed: DataFrame | None = None

    @classmethod
    def between(
        cls, before: DataFrame, after: DataFrame, key: Sequence[str]
    ) -> "Upsert":
        """Diff two snapshots and return the minimal upsert that turns `before` into `after`."""
        return cls(
            after.subtract(before.select(*after.columns)),
            key,
            before.join(after, list(key), "left_anti"),
        )


@dataclass(frozen=True)
class KeyedOverwrite:
    """Overwrite a table and set its `key` for later upserts."""

    rows: DataFrame
    key: Sequence[str]


# A plain DataFrame overwrites its table.
Change = DataFrame | Append | Upsert | KeyedOverwrite


@dataclass(frozen=True)
class _ManifestEntry:
    """Manifest metadata for one table. `overlays` hold upserts that are merged with the base `folders` on read.

    With multiple `buckets`, each directory holds one bucket and `size` is their total size in bytes.
    """

    schema: dict
    folders: Sequence[str]
    appends: int = 0
    overlays: Sequence[str] = ()
    key: Sequence[str] = ()
    buckets: int = 1
    size: int = 0

    def bucket(self) -> Column:
        key_field = StructType.fromJson(self.schema)[self.key[0]]
        return pmod(
            xxhash64(col(key_field.name).cast(key_field.dataType)), lit(self.buckets)
        )

    def buckets_of(self, rows: DataFrame) -> set[int]:
        return {bucket for (bucket,) in rows.select(self.bucket()).distinct().collect()}

    def folders_of(self, buckets: set[int]) -> list[str]:
        return [
            folder
            for folder in self.folders
            if int(folder.rpartition("=")[2]) in buckets
        ]


class Store:
    """Tables and commit metadata (`marks`) at a location, as of the latest commit. Supports one writer at a time."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location.rstrip("/")
        self._files = FileSystem(spark, location)
        self.version = self._latest_version()
        manifest = (
            json.loads(self._files.read_text(self._manifest_path(self.version)))
            if self.version
            else {}
        )
        self._tables = {
            name: _ManifestEntry(**entry)
            for name, entry in manifest.get("tables", {}).items()
        }
        self.marks: dict[str, Any] = manifest.get("marks", {})

    def __contains__(self, name: str) -> bool:
        return name in self._tables

    def key_of(self, name: str) -> list[str]:
        """Return a table's key columns, or an empty list if it has no key or does not exist."""
        return list(self._tables[name].key) if name in self else []

    def read(self, name: str, near: DataFrame | None = None) -> DataFrame:
        """Read the committed rows of a table.

        For keyed tables, `near` enables bucket pruning: rows with no match on the first key column may be omitted.
        """
        if name not in self:
            raise KeyError(
                f"{self.location} has no table {name!r}; it has {sorted(self._tables)}"
            )
        table = self._tables[name]
        if near is None or table.buckets == 1:
            return self._scan(table)
        return self._scan_buckets(table, table.buckets_of(near))

    def unseen(self, name: str, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not yet in the table."""
        if name not in self:
            return rows
        return rows.join(self.read(name), list(key), "left_anti").select(*rows.columns)

    def folders_in_use(self) -> list[str]:
        """List the data directories referenced by the current version, which a retention policy must keep."""
        tables = self._tables.values()
        return [
            f"{self.location}/{folder}"
            for table in tables
            for folder in (*table.folders, *table.overlays)
        ]

    def commit(self, changes: Mapping[str, Change], **marks: Any) -> None:
        """Write all changes in parallel, then publish them atomically together with `marks` (JSON values)."""
        in_job_group = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor() as pool:
            futures = {
                name: pool.submit(in_job_group(self._stage), name, change)
                for name, change in changes.items()
            }
        tables = self._tables | {
            name: future.result() for name, future in futures.items()
        }
        manifest = {
            "tables": {name: asdict(table) for name, table in tables.items()},
            "marks": self.marks | marks,
        }
        if not self._files.create_text(
            self._manifest_path(self.version + 1), json.dumps(manifest)
        ):
            raise RuntimeError(
                f"Another job changed {self.location} in the meantime; nothing was committed."
            )
        self.version, self._tables, self.marks = (
            self.version + 1,
            tables,
            manifest["marks"],
        )

    def _stage(self, name: str, change: Change) -> _ManifestEntry:
        """Write one change and return its uncommitted manifest entry."""
        if isinstance(change, DataFrame):
            return _ManifestEntry(
                change.schema.jsonValue(), [self._write(name, change)]
            )
        if isinstance(change, KeyedOverwrite) or (
            isinstance(change, Upsert) and name not in self
        ):
            entry = self._stage(name, change.rows)
            return self._resized(
                name,
                replace(entry, key=list(change.key), size=self._size(entry.folders)),
            )
        if name not in self:
            return self._stage(name, change.rows)
        return (
            self._stage_upsert(name, change)
            if isinstance(change, Upsert)
            else self._stage_append(name, change)
        )

    def _stage_append(self, name: str, change: Append) -> _ManifestEntry:
        table = self._tables[name]
        new_df = (
            self.unseen(name, change.rows, change.key) if change.key else change.rows
        )
        if table.key:
            return self._stage_upsert(name, Upsert(new_df, table.key))
        folders = [*table.folders, self._write(name, new_df)]
        compaction_interval = MERGE_AFTER
        # Tiered compaction: every MERGE_AFTER directories in a tier are merged into one in the next tier.
        while (table.appends + 1) % compaction_interval == 0:
            folders[-MERGE_AFTER:] = [
                self._write(
                    name,
                    self._scan(_ManifestEntry(table.schema, folders[-MERGE_AFTER:])),
                )
            ]
            compaction_interval *= MERGE_AFTER
        return replace(table, folders=folders, appends=table.appends + 1)

    def _stage_upsert(self, name: str, change: Upsert) -> _ManifestEntry:
        overlay_df = change.rows.withColumn("_kept", lit(True))
        if change.removed is not None:
            overlay_df = overlay_df.unionByName(
                change.removed.select(*change.key), allowMissingColumns=True
            )
        folder = self._write(
            name, overlay_df.withColumn("_version", lit(self.version + 1).cast("long"))
        )
        table = replace(
            self._tables[name],
            key=list(change.key),
            overlays=[*self._tables[name].overlays, folder],
        )
        return (
            table
            if len(table.overlays) < MERGE_AFTER
            else self._merge_overlays(name, table)
        )

    def _merge_overlays(self, name: str, table: _ManifestEntry) -> _ManifestEntry:
        if table.buckets == 1:
            return self._stage(name, KeyedOverwrite(self._scan(table), table.key))
        bucket_ids = table.buckets_of(
            self._scan_folders(table.overlays, StructType.fromJson(table.schema))
        )
        old_dirs = table.folders_of(bucket_ids)
        new_dirs = self._write_buckets(
            name, table, self._scan_buckets(table, bucket_ids)
        )
        folders = sorted({*table.folders, *new_dirs} - {*old_dirs})
        size = table.size - self._size(old_dirs) + self._size(new_dirs)
        return self._resized(
            name, replace(table, folders=folders, overlays=(), size=size)
        )

    def _resized(self, name: str, table: _ManifestEntry) -> _ManifestEntry:
        if table.size <= 2 * BUCKET_BYTES * table.buckets:
            return table
        rebucketed = replace(table, buckets=math.ceil(table.size / BUCKET_BYTES))
        folders = self._write_buckets(name, rebucketed, self._scan(table))
        return replace(rebucketed, folders=folders, size=self._size(folders))

    def _write_buckets(
        self, name: str, table: _ManifestEntry, rows: DataFrame
    ) -> list[str]:
        """Write rows partitioned by bucket. Rebalancing limits small files but still splits skewed buckets across tasks."""
        folder = self._write(
            name,
            rows.withColumn("bucket", table.bucket()).hint("rebalance", "bucket"),
            "bucket",
        )
        return [
            f"{folder}/{bucket}"
            for bucket in self._files.subfolders(f"{self.location}/{folder}")
        ]

    def _write(self, name: str, rows: DataFrame, *partition_by: str) -> str:
        folder = f"{name}/{self.version + 1:010d}-{uuid.uuid4().hex[:12]}"
        rows.write.partitionBy(*partition_by).parquet(f"{self.location}/{folder}")
        return folder

    def _size(self, folders: Sequence[str]) -> int:
        return sum(
            self._files.total_bytes(f"{self.location}/{folder}") for folder in folders
        )

    def _scan_buckets(self, table: _ManifestEntry, buckets: set[int]) -> DataFrame:
        return self._scan(replace(table, folders=table.folders_of(buckets))).filter(
            table.bucket().isin(*buckets)
        )

    def _scan(self, table: _ManifestEntry) -> DataFrame:
        base_df = self._scan_folders(table.folders, StructType.fromJson(table.schema))
        if not table.overlays:
            return base_df
        overlay_schema = (
            StructType.fromJson(table.schema)
            .add("_kept", "boolean")
            .add("_version", "long")
        )
        overlay_df = self._scan_folders(table.overlays, overlay_schema)
        latest_row = max_by(struct(*overlay_df.columns), struct("_version", "_kept"))
        latest_df = overlay_df.groupBy(*table.key).agg(latest_row.alias("row"))
        upserted_df = latest_df.select("row.*").filter("_kept").select(*base_df.columns)
        return upserted_df.unionByName(
            base_df.join(overlay_df, list(table.key), "left_anti")
        )

    def _scan_folders(self, folders: Sequence[str], schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            *(f"{self.location}/{folder}" for folder in folders)
        )

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:010d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids listing all manifests."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._manifest_path(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)
