"""A consumer that tracks its progress in a table of offset ranges instead of a Spark checkpoint."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnull

from tillroll.operators.figures import METRIC_COLUMNS, order_metric_aggs, sum_columns
from tillroll.operators.offsets import COUNTER_GROUP, get_latest_offsets
from tillroll.operators.orders import parse_messages, with_order_columns
from tillroll.session import new_scratch_path
from tillroll.sinks.table import Table
from tillroll.sources.tables import read_table, table_path
from tillroll.sources.topic import FolderTopic, Topic
from tillroll.streaming.job import StreamJob


class ResumingConsumer(StreamJob):
    """Resumes from a consumer group's committed offsets and maintains metrics per partition.

    The first run reads the group's offsets from the external commits table; a partition without a commit
    starts at its end offset. After a batch's metrics are written, its offset range is saved to the job's own
    ``offsets`` table, and later runs resume from there. Each run uses a new checkpoint, so the job tolerates code
    changes and Spark upgrades that would invalidate one. Resuming relies on the topic's guarantee that
    each partition is delivered in offset order. For a folder-backed topic, each run checks this on start, logs the
    number of messages skipped for arriving too late and records it in ``passed_over``.
    """

    fixed_settings = ("group",)

    def __init__(self, spark: SparkSession, store: str, group: str = COUNTER_GROUP):
        super().__init__(spark, store)
        self.group = group
        self.figures = Table(spark, f"{self.store}/figures", merge=_merge_metrics)
        self.offsets = Table(spark, f"{self.store}/offsets", merge=_merge_ranges)

    def checkpoint_path(self) -> str:
        return new_scratch_path(self.spark, "consumer-start")

    def prepare(self, topic: Topic, commits: DataFrame) -> DataFrame:
        if not self.offsets.exists():
            self.offsets.seed(self._inherited_ranges(topic, commits))
        last_batch_id = self.figures.last_batch()
        if last_batch_id != self.offsets.last_batch():
            # The last run wrote its metrics but not its offsets, so recover the offset ranges from the metrics table.
            self.offsets.append(_merge_ranges(self.figures.read()), last_batch_id)
        self._first_batch = 0 if last_batch_id is None else last_batch_id + 1
        self.passed_over = (
            0
            if last_batch_id is None
            else topic.count_passed_over(self._consumed_ranges())
        )
        messages = topic.stream(self.spark, self.saved_offsets())
        orders = with_order_columns(parse_messages(messages, ids=()))
        return orders.select(
            "partition_id", "msg_offset", "reason", "paid", "paid_amount"
        )

    def _inherited_ranges(self, topic: Topic, commits: DataFrame) -> DataFrame:
        committed_offsets = get_latest_offsets(
            commits.filter(col("group_id") == self.group)
        )
        start_offset = coalesce("committed_offset", "end_offset")
        partitions = topic.end_offsets(self.spark).join(
            committed_offsets, "partition_id", "left"
        )
        return partitions.select(
            "partition_id",
            start_offset.alias("from_offset"),
            start_offset.alias("until_offset"),
        )

    def _consumed_ranges(self) -> DataFrame:
        return self.offsets.read().join(
            self.figures.read().select("partition_id", "consumed"), "partition_id"
        )

    def saved_offsets(self) -> Mapping[int, int]:
        """Return the next offset to read for each topic partition."""
        return {
            row.partition_id: row.until_offset for row in self.offsets.read().collect()
        }

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        metrics = batch.groupBy("partition_id").agg(
            F.min("msg_offset").alias("from_offset"),
            (F.max("msg_offset") + 1).alias("until_offset"),
            count("*").alias("consumed"),
            *order_metric_aggs(isnull("reason")),
        )
        self.figures.append(metrics, self._first_batch + batch_id)
        self.offsets.append(
            metrics.select("partition_id", "from_offset", "until_offset"),
            self._first_batch + batch_id,
        )

    def result(self) -> DataFrame:
        offset_ranges = self.offsets.read().toDF(
            "partition_id", "start_offset", "saved_offset"
        )
        metrics = self.figures.read().select(
            "partition_id", "consumed", *METRIC_COLUMNS
        )
        return offset_ranges.join(metrics, "partition_id", "left").fillna(0)


def _offset_range_aggs() -> list[Column]:
    return [
        F.min("from_offset").alias("from_offset"),
        F.max("until_offset").alias("until_offset"),
    ]


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("partition_id").agg(*_offset_range_aggs())


def _merge_metrics(figures: DataFrame) -> DataFrame:
    return figures.groupBy("partition_id").agg(
        *_offset_range_aggs(), *sum_columns("consumed", *METRIC_COLUMNS)
    )


def stream_resume_from_offsets(
    spark: SparkSession, data_dir: str, group: str = COUNTER_GROUP
) -> DataFrame:
    """Resume from a group's committed offsets, restart once, and return the offsets and metrics per partition."""
    store = new_scratch_path(spark, "resuming-consumer")
    topic = FolderTopic(table_path(data_dir, "order_messages"))
    commits = read_table(spark, data_dir, "offset_commits")
    ResumingConsumer(spark, store, group).catch_up(topic, commits)
    return ResumingConsumer(spark, store, group).catch_up(topic, commits).result()
