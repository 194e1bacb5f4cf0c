"""The order topic, backed by Kafka or by a folder of Parquet files with the same schema."""

import json
import logging
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from tillroll.files import Folder
from tillroll.operators.offsets import has_reached_offset, is_below_offset
from tillroll.session import new_scratch_path
from tillroll.sources.tables import read_path, stream_path

log = logging.getLogger(__name__)

KAFKA_SCHEME = "kafka://"
KAFKA_FORMAT = "kafka"

# Sentinel that Spark's Kafka source interprets as the earliest offset of a partition.
_EARLIEST_OFFSET = -2


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Requires Spark's ``spark-sql-kafka-0-10`` package.

    ``start_at`` (``latest`` or ``earliest``) only applies to a job with no checkpoint or saved offsets.
    """

    brokers: str
    name: str
    group: str | None = None
    start_at: str = "latest"
    max_batch_messages: int | None = None

    def stream_options(
        self, offsets: Mapping[int, int] | None = None
    ) -> dict[str, str]:
        """Return the Kafka source options. Spark itself sets the deserializers and disables auto-commit."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.name,
            "startingOffsets": (
                json.dumps({self.name: dict(offsets)}) if offsets else self.start_at
            ),
            "kafka.group.id": self.group,
            "maxOffsetsPerTrigger": self.max_batch_messages,
        }
        return {key: str(value) for key, value in options.items() if value is not None}

    def publish_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.brokers,
            "topic": self.name,
            "kafka.acks": "all",
        }

    def stream(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream messages. If ``offsets`` is given, start there and read unlisted partitions from the beginning."""
        if offsets:
            offsets = dict.fromkeys(self._ends(spark), _EARLIEST_OFFSET) | dict(offsets)
        reader = spark.readStream.format(KAFKA_FORMAT).options(
            **self.stream_options(offsets), **_get_partitioning_options(spark)
        )
        return from_kafka_records(reader.load())

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return the exclusive ``end_offset`` of each partition, including empty ones."""
        return spark.createDataFrame(
            list(self._ends(spark).items()), "partition_id bigint, end_offset bigint"
        )

    def _ends(self, spark: SparkSession) -> dict[int, int]:
        # A stream starting at the latest offsets fetches no records, but reports those offsets in its progress.
        writer = (
            replace(self, start_at="latest")
            .stream(spark)
            .writeStream.format("noop")
            .trigger(availableNow=True)
        )
        query = writer.option(
            "checkpointLocation", new_scratch_path(spark, "topic-ends")
        ).start()
        query.awaitTermination()
        end_offsets = json.loads(query.lastProgress.json)["sources"][0]["endOffset"][
            self.name
        ]
        return {int(partition): offset for partition, offset in end_offsets.items()}

    def count_passed_over(self, offset_ranges: DataFrame) -> int:
        """Return 0 skipped messages, since a broker never inserts a message below an already delivered offset."""
        return 0

    def publish(self, messages: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value`` with at-least-once delivery: a retried task resends its messages."""
        records = messages.select(
            col("msg_key").alias("key"), col("msg_value").alias("value")
        )
        records.write.format(KAFKA_FORMAT).options(**self.publish_options()).save()


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for replays, tests and environments without a broker.

    ``stop_at`` maps partitions to the exclusive end offsets used when streaming.
    """

    path: str
    stop_at: Mapping[int, int] = field(default_factory=dict)

    def stream(
        self, spark: SparkSession, offsets: Mapping[int, int] | None = None
    ) -> DataFrame:
        """Stream messages, skipping those below their partition's starting offset in ``offsets``."""
        in_range = ~is_below_offset(offsets or {}) & ~has_reached_offset(self.stop_at)
        return stream_path(spark, self.path, "order_messages").filter(in_range)

    def count_passed_over(self, offset_ranges: DataFrame) -> int:
        """Count and log messages skipped because their files arrived after the consumer had passed their offsets.

        ``offset_ranges`` holds the consumer's committed ranges and the number of messages ``consumed`` in each.
        """
        stats = offset_ranges.groupBy("partition_id").agg(
            F.min("from_offset"), F.max("until_offset"), F.sum("consumed")
        )
        partitions, starts, ends, consumed = stats.toArrow().to_pydict().values()
        in_range = is_below_offset(dict(zip(partitions, ends))) & ~is_below_offset(
            dict(zip(partitions, starts))
        )
        skipped = max(
            0,
            self.read(offset_ranges.sparkSession).filter(in_range).count()
            - sum(consumed),
        )
        if skipped:
            log.error(
                "%s: %d messages came late, below the saved offsets, and are not counted",
                self.path,
                skipped,
            )
        return skipped

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Return the exclusive ``end_offset`` of each partition."""
        return (
            self.read(spark)
            .groupBy("partition_id")
            .agg((F.max("msg_offset") + 1).alias("end_offset"))
        )

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages in the folder."""
        return read_path(spark, self.path, "order_messages")

    def publish(self, messages: DataFrame) -> None:
        """Append messages to partition 0, deriving offsets from their keys, which must be sequential from 0.

        ``arrived_at`` defaults to the current timestamp if the column is missing.
        """
        spark = messages.sparkSession
        max_offset = (
            self.read(spark).agg(F.max("msg_offset")).first()[0]
            if Folder(spark, self.path).exists()
            else None
        )
        messages.select(
            lit(0).cast("bigint").alias("partition_id"),
            (
                col("msg_key").cast("bigint")
                + (0 if max_offset is None else max_offset + 1)
            ).alias("msg_offset"),
            (
                "arrived_at"
                if "arrived_at" in messages.columns
                else current_timestamp().alias("arrived_at")
            ),
            "msg_key",
            "msg_value",
        ).write.mode("append").parquet(self.path)


Topic = KafkaTopic | FolderTopic


def _get_partitioning_options(spark: SparkSession) -> dict[str, int]:
    """Return options that split large Kafka partitions across tasks; the default is one task per partition."""
    return {"minPartitions": spark.sparkContext.defaultParallelism}


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert records from Spark's Kafka source to the ``order_messages`` schema."""
    return records.select(
        col("partition").cast("bigint").alias("partition_id"),
        col("offset").alias("msg_offset"),
        col("timestamp").alias("arrived_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("msg_value"),
    )


def open_topic(address: str, **kafka_settings) -> Topic:
    """Return a ``KafkaTopic`` for ``kafka://host:port[,host:port]/name``, or a ``FolderTopic`` for any other path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address)
    brokers, _, name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not brokers or not name:
        raise ValueError(f"expected kafka://host:port/topic, got {address}")
    return KafkaTopic(brokers, name, **kafka_settings)
