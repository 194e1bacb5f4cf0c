"""Parquet tables with atomic commits and idempotent micro-batch writes.

Overwriting a Parquet folder leaves readers with no data during the write, and loses the data if the write fails.
Instead, every change is written to new folders, and a small manifest lists which folders are current::

    <path>/README
    <path>/_manifests/000000000007.json
    <path>/_data/part=<id>/...                  or, partitioned by day,
    <path>/_data/dt=20240212/part=<id>/...

A failed write is never committed to a manifest, and a replayed batch is detected by its id and skipped. A table
supports one writer at a time and any number of readers. A plain Parquet reader ignores the underscore-prefixed
paths and fails on the README, which prevents it from double-counting superseded rows.
"""

import json
import time
import uuid
import zlib
from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, max_by, when
from pyspark.sql.types import StructType

from tillroll.files import Folder

# Tiered compaction: this many writes at one level are compacted into one at the next, regardless of size. Both
# write amplification and the number of folders read therefore grow logarithmically with the number of writes.
COMPACT_AT = 16

# How long superseded folders are retained for readers that have already listed them.
READER_GRACE_SECONDS = 3600

# Day values are unvalidated strings. Malformed ones share a fallback partition to keep the partition count bounded.
_DATE_PATTERN = r"\A\d{4}(0[1-9]|1[0-2])(0[1-9]|[12]\d|3[01])\z"
_FALLBACK_PARTITION = "other"

_README = "Not all files below this folder are current. Read it with tillroll, or copy it with `tillroll export`.\n"


def to_day_partition(day: Column) -> Column:
    """Return the partition value for a day, or the fallback partition if the day is malformed."""
    return when(day.rlike(_DATE_PATTERN), day).otherwise(_FALLBACK_PARTITION)


def collect_day_partitions(rows: DataFrame, column: str = "day") -> list[str]:
    """Collect the distinct day partitions of ``rows``, for partition pruning."""
    return [
        row[0]
        for row in rows.select(to_day_partition(col(column))).distinct().collect()
    ]


def is_table(spark: SparkSession, path: str) -> bool:
    folder = Folder(spark, path)
    return folder.is_folder() and folder.exists("_manifests")


def _get_partition(folder: str) -> str:
    """Return a folder's partition value (day or bucket), or an empty string if the table is unpartitioned."""
    return folder.split("/")[-2].partition("=")[2]


class _WriteMetadata(NamedTuple):
    """A folder's compaction level and the id of the latest micro-batch it contains (-1 for none)."""

    level: int
    batch_id: int


@dataclass
class _Manifest:
    version: int = 0
    batch_id: int | None = None
    schema: dict | None = None
    merged_on_read: bool = False
    writes: dict[str, _WriteMetadata] = field(default_factory=dict)

    def __post_init__(self):
        self.writes = {
            folder: _WriteMetadata(*write) for folder, write in self.writes.items()
        }

    @property
    def file_name(self) -> str:
        return f"_manifests/{self.version:012d}.json"

    def folders(self, partitions: Iterable[str] | None = None) -> list[str]:
        selected = None if partitions is None else set(partitions)
        return [
            folder
            for folder in self.writes
            if selected is None or _get_partition(folder) in selected
        ]

    def crowded_folders(
        self, min_writes: int, partitions: Iterable[str] | None
    ) -> list[str]:
        """Return compaction candidates: folders whose partition has at least ``min_writes`` writes at their level."""
        tiers = {
            folder: (_get_partition(folder), self.writes[folder].level)
            for folder in self.folders(partitions)
        }
        writes_per_tier = Counter(tiers.values())
        return [
            folder
            for folder, tier in tiers.items()
            if writes_per_tier[tier] >= min_writes
        ]


class Table:
    """A manifest-backed Parquet table, optionally partitioned by the day column named in ``by_day``.

    ``merge`` combines rows from different writes on read or during compaction, for example by summing
    counters. It must be associative and commutative. Each write must already be merged, so a table with
    a single write, such as a compacted table, can be read without a shuffle.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        by_day: str | None = None,
        merge: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self._layout = {"dt": to_day_partition(col(by_day))} if by_day else {}
        self._merge = merge
        self._root = Folder(spark, path)
        self._written: set[str] = set()
        self._retired: dict[str, float] = {}

    @property
    def path(self) -> str:
        return self._root.path

    def version(self) -> int:
        """Return the table version, which is the number of commits so far."""
        return self._current().version

    def exists(self) -> bool:
        """Return whether the table has any commit, even an empty one."""
        return self.version() > 0

    def columns(self) -> list[str]:
        """Return the column names from the manifest without reading data; empty before the first write."""
        schema = self._current().schema
        return StructType.fromJson(schema).names if schema else []

    def last_batch(self) -> int | None:
        """Return the id of the last committed micro-batch."""
        return self._current().batch_id

    def writes_per_day(self) -> dict[str, int]:
        """Return the number of separate writes that make up each day partition."""
        return Counter(map(_get_partition, self._current().folders()))

    def days_changed_after(self, batch_id: int | None) -> set[str]:
        """Return the day partitions with rows from batches after ``batch_id``, or all of them if it is ``None``."""
        writes = self._current().writes.items()
        return {
            _get_partition(folder)
            for folder, write in writes
            if batch_id is None or write.batch_id > batch_id
        }

    def leftovers(self) -> list[str]:
        """List orphaned folders from failed writes and earlier runs. They can be deleted while no job is writing."""
        on_disk = self._root.matches("_data/part=*") + self._root.matches(
            "_data/*=*/part=*"
        )
        return [
            f"{self.path}/{folder}"
            for folder in sorted(set(on_disk).difference(self._current().folders()))
        ]

    def read(
        self, days: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        """Read the latest snapshot, optionally filtered to the ``days`` partitions and the keys in ``matching``."""
        manifest = self._current()
        if not manifest.version:
            raise FileNotFoundError(f"nothing has been written to {self.path}")
        return self._read(manifest, manifest.folders(days), matching)

    def append(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Append rows, unless the batch has already been committed."""
        manifest = self._current()
        if not self._has_taken(manifest, batch_id):
            self._fold(self._publish(manifest, rows, batch_id), COMPACT_AT)

    def replace(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Overwrite the whole table, unless the batch has already been committed."""
        manifest = self._current()
        if not self._has_taken(manifest, batch_id):
            self._publish(manifest, rows, batch_id, manifest.folders())

    def seed(self, rows: DataFrame) -> None:
        """Write the table's initial rows. Does nothing if the table already exists."""
        if not self.exists():
            self.append(self._merge(rows) if self._merge else rows)

    def stream_seed(self) -> DataFrame:
        """Stream all seed rows in the first batch. The table must be unpartitioned and have no other writes."""
        manifest = self._current()
        (folder,) = manifest.folders()
        return self.spark.readStream.schema(
            StructType.fromJson(manifest.schema)
        ).parquet(f"{self.path}/{folder}")

    def tidy(self, days: Sequence[str]) -> None:
        """Compact the days' writes once two share a level, so a late row does not rewrite its whole partition."""
        self._fold(self._current(), 2, days)

    def compact(self) -> None:
        """Compact the table, or each partition with multiple writes, into one write. Query results are unchanged."""
        manifest = self._current()
        write_counts = Counter(map(_get_partition, manifest.folders()))
        if fragmented := manifest.folders(
            partition for partition, count in write_counts.items() if count > 1
        ):
            self._rewrite(manifest, fragmented)

    def _current(self) -> _Manifest:
        name = self._root.last_match("_manifests/*.json")
        return (
            _Manifest(**json.loads(self._root.read_text(name))) if name else _Manifest()
        )

    def _has_taken(self, manifest: _Manifest, batch_id: int | None) -> bool:
        if batch_id is None or manifest.batch_id is None:
            return False
        if batch_id < manifest.batch_id:
            raise ValueError(
                f"{self.path} is at batch {manifest.batch_id}; batch {batch_id} is of another checkpoint"
            )
        return batch_id == manifest.batch_id

    def _read(
        self,
        manifest: _Manifest,
        folders: Sequence[str],
        matching: DataFrame | None = None,
    ) -> DataFrame:
        schema = StructType.fromJson(manifest.schema)
        rows = self.spark.read.schema(schema).parquet(
            *[f"{self.path}/{folder}" for folder in folders]
        )
        if matching is not None:
            rows = rows.join(matching, matching.columns, "left_semi")
        if manifest.merged_on_read and len(folders) > len(
            set(map(_get_partition, folders))
        ):
            if not self._merge:
                raise ValueError(
                    f"{self.path} holds changes that only its job can merge; use `show` or `compact`"
                )
            rows = self._merge(rows)
        return rows.select(schema.names)

    def _write(self, rows: DataFrame) -> list[str]:
        part_id = uuid.uuid4().hex
        if not self._layout:
            rows.write.parquet(f"{self.path}/_data/part={part_id}")
            return [f"_data/part={part_id}"]
        (partition_col,) = self._layout
        # Rebalancing coalesces a small partition into one file and splits a skewed one across tasks.
        rebalanced = (
            rows.withColumns(self._layout)
            .hint("rebalance", partition_col)
            .withColumn("part", lit(part_id))
        )
        rebalanced.write.mode("append").partitionBy(partition_col, "part").parquet(
            f"{self.path}/_data"
        )
        return self._root.matches(f"_data/{partition_col}=*/part={part_id}")

    def _publish(
        self,
        base: _Manifest,
        rows: DataFrame,
        batch_id: int | None,
        replaced: Sequence[str] = (),
    ) -> _Manifest:
        default_meta = _WriteMetadata(0, -1 if batch_id is None else batch_id)
        partition_meta = {}
        for folder in replaced:
            old = base.writes[folder]
            new = partition_meta.get(_get_partition(folder), default_meta)
            partition_meta[_get_partition(folder)] = _WriteMetadata(
                max(new.level, old.level + 1), max(new.batch_id, old.batch_id)
            )
        added = {
            folder: partition_meta.get(_get_partition(folder), default_meta)
            for folder in self._write(rows)
        }
        retained = {
            folder: base.writes[folder]
            for folder in sorted(base.writes.keys() - replaced)
        }
        batch_id = base.batch_id if batch_id is None else batch_id
        manifest = _Manifest(
            base.version + 1,
            batch_id,
            rows.schema.jsonValue(),
            bool(self._merge),
            retained | added,
        )
        if not base.version and not self._root.exists("README"):
            self._root.create_text("README", _README)
        self._root.create_text(manifest.file_name, json.dumps(asdict(manifest)))
        self._written.update([*added, manifest.file_name])
        self._retire([*replaced, base.file_name])
        return manifest

    def _fold(
        self, manifest: _Manifest, min_writes: int, days: Sequence[str] | None = None
    ) -> None:
        while folders_to_compact := manifest.crowded_folders(min_writes, days):
            manifest = self._rewrite(manifest, folders_to_compact)

    def _rewrite(self, manifest: _Manifest, folders: Sequence[str]) -> _Manifest:
        rows = self._read(manifest, folders)
        return self._publish(
            manifest, rows if self._layout else rows.hint("rebalance"), None, folders
        )

    def _retire(self, names: Sequence[str]) -> None:
        """Delete superseded files after the reader grace period, but only those written by this instance."""
        now = time.monotonic()
        self._retired.update(dict.fromkeys(self._written.intersection(names), now))
        self._written.difference_update(names)
        for name, retired_at in list(self._retired.items()):
            if now - retired_at >= READER_GRACE_SECONDS:
                self._root.remove(name)
                del self._retired[name]


class SumTable(Table):
    """A table of counters: each write has one increment per key, and all non-key columns are summed."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        by_day: str | None = None,
    ):
        def sum_by_key(rows: DataFrame) -> DataFrame:
            return rows.groupBy(*keys).agg(
                *[F.sum(name).alias(name) for name in rows.columns if name not in keys]
            )

        super().__init__(spark, path, by_day, sum_by_key)


class KeyedTable(Table):
    """A table with one row per key. Upserts write only the changed rows, and reads return the latest version."""

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        def get_latest_by_key(rows: DataFrame) -> DataFrame:
            latest_values = [
                max_by(name, "_version").alias(name)
                for name in rows.columns
                if name not in keys
            ]
            return rows.groupBy(*keys).agg(*latest_values)

        super().__init__(spark, path, merge=get_latest_by_key)

    def read(
        self, days: Iterable[str] | None = None, matching: DataFrame | None = None
    ) -> DataFrame:
        return super().read(days, matching).drop("_version")

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> None:
        """Upsert rows, which must be unique by key, unless the batch has already been committed."""
        self.append(
            rows.withColumn("_version", lit(self.version()).cast("bigint")), batch_id
        )


class BucketedTable(Table):
    """A table hash-bucketed by the string column ``key``, where ``merge`` combines rows with the same key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: str,
        buckets: int,
        merge: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(spark, path, merge=merge)
        self._key, self._buckets = key, buckets
        self._layout = {"bucket": crc32(col(key).cast("binary")) % buckets}

    def find(self, value: str) -> DataFrame:
        """Look up the row for one key, reading only its bucket."""
        return self.read([str(zlib.crc32(value.encode()) % self._buckets)]).filter(
            col(self._key) == value
        )
