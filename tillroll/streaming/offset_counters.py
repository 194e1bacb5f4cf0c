"""Daily and hourly counters for a consumer group that tracks its progress in a table of offset ranges."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from tillroll.operators.counters import build_hash_counters
from tillroll.operators.offsets import (
    COUNTER_GROUP,
    get_latest_offsets,
    lookup_partition_offset,
)
from tillroll.operators.orders import with_order_columns
from tillroll.session import new_scratch_path
from tillroll.sinks.redis import RedisMirror
from tillroll.sinks.table import Table
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.topic import FolderTopic, Topic
from tillroll.streaming.counters import CounterJob


class OffsetCounters(CounterJob):
    """Maintains the daily hash counters, resuming from a group's committed offsets instead of a checkpoint.

    The first run copies the group's commits to ``<store>/offset_commits.parquet``; a partition without a commit starts
    at its end offset. Each batch appends its ranges there, so the lag, audit and correction reports can monitor it.

    A batch takes effect once its increments are written. Its offset ranges are staged before that write and committed
    after it, so recovery from a crash between the write and the commit only has to commit the staged ranges.
    """

    fixed_settings = ("group",)

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        mirror: RedisMirror | None = None,
        group: str = COUNTER_GROUP,
    ):
        super().__init__(spark, store, strict, mirror)
        self.group = group
        self.commits = Table(spark, table_path(self.store, "offset_commits"))
        self.noted_ranges = Table(spark, f"{self.store}/noted_ranges")
        # Deduplicate invalid messages: a batch that failed before taking effect is re-read as part of a later one.
        self.bad_messages = Table(
            spark, self.bad_messages.path, merge=lambda df: df.distinct()
        )

    def checkpoint_path(self) -> str:
        return new_scratch_path(self.spark, "counter-start")

    def prepare(self, topic: Topic, commits: DataFrame) -> DataFrame:
        if not self.commits.exists():
            self.commits.seed(self._inherited(topic, commits))
        staged_batch_id = self.noted_ranges.last_batch()
        if staged_batch_id == self.counters.last_batch() != self.commits.last_batch():
            if self.mirror:
                self.mirror.write(self.counters.read())
            self.commits.append(self.noted_ranges.read(), staged_batch_id)
        self._first_batch = 0 if staged_batch_id is None else staged_batch_id + 1
        self._offsets = self.saved_offsets()
        self._commit_micros = (
            self.commits.read().agg(F.max(unix_micros("committed_at"))).first()[0] or 0
        )
        self.passed_over = topic.count_passed_over(
            self.commits.read().filter(col("consumed") > 0)
        )
        return super().prepare(topic.stream(self.spark, self._offsets))

    def saved_offsets(self) -> Mapping[int, int]:
        """Return the next offset to read for each topic partition."""
        return {
            row.partition_id: row.committed_offset
            for row in get_latest_offsets(self.commits.read()).collect()
        }

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        if batch.isEmpty() and self.counters.exists():
            return
        batch_id += self._first_batch
        self.noted_ranges.replace(self._ranges(batch), batch_id)
        super().write_batch(batch, batch_id)
        ranges = self.noted_ranges.read()
        self.commits.append(ranges, batch_id)
        for row in (
            ranges.withColumn("micros", unix_micros("committed_at"))
            .drop("committed_at")
            .collect()
        ):
            self._offsets[row.partition_id], self._commit_micros = (
                row.until_offset,
                row.micros,
            )

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        self.add(build_hash_counters(with_order_columns(records)), batch_id)

    def result(self) -> DataFrame:
        return self.counters.read()

    def _inherited(self, topic: Topic, commits: DataFrame) -> DataFrame:
        group_commits = commits.filter(col("group_id") == self.group)
        uncommitted = topic.end_offsets(self.spark).join(
            get_latest_offsets(group_commits), "partition_id", "left_anti"
        )
        end_offset_commits = uncommitted.select(
            lit(self.group).alias("group_id"),
            "partition_id",
            *[
                col("end_offset").alias(name)
                for name in ("from_offset", "until_offset")
            ],
            current_timestamp().alias("committed_at"),
        )
        return group_commits.unionByName(end_offset_commits).withColumn(
            "consumed", lit(0).cast("bigint")
        )

    def _ranges(self, batch: DataFrame) -> DataFrame:
        """Build offset ranges contiguous with the previous ones, with later commit times even under clock skew."""
        committed_offset = lookup_partition_offset(self._offsets)
        return batch.groupBy(lit(self.group).alias("group_id"), "partition_id").agg(
            coalesce(committed_offset, F.min("msg_offset")).alias("from_offset"),
            greatest(committed_offset, F.max("msg_offset") + 1).alias("until_offset"),
            greatest(
                current_timestamp(), timestamp_micros(lit(self._commit_micros + 1))
            ).alias("committed_at"),
            count("*").alias("consumed"),
        )


def stream_counters_from_saved_offsets(
    spark: SparkSession, data_dir: str, group: str = COUNTER_GROUP
) -> DataFrame:
    """Add a group's backlog to the existing counters across a stop halfway, a restart and a no-op restart."""
    store = new_scratch_path(spark, "offset-counters")
    path = table_path(data_dir, "order_messages")
    topic = FolderTopic(path)
    commits = read_table(spark, data_dir, "offset_commits")
    backlogs = topic.end_offsets(spark).join(
        get_latest_offsets(commits.filter(col("group_id") == group)), "partition_id"
    )
    midpoint_offsets = {
        row.partition_id: (row.committed_offset + row.end_offset) // 2
        for row in backlogs.collect()
    }
    first_run = OffsetCounters(spark, store, group=group)
    first_run.counters.seed(read_table(spark, data_dir, "counter_store"))
    first_run.catch_up(FolderTopic(path, stop_at=midpoint_offsets), commits)
    OffsetCounters(spark, store, group=group).catch_up(topic, commits)
    return OffsetCounters(spark, store, group=group).catch_up(topic, commits).result()
