"""Lands the raw topic so that batch jobs can replay it beyond the broker's retention period."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
)

from tillroll.functions.moments import arrival_timestamp, format_date
from tillroll.session import new_scratch_path
from tillroll.sinks.table import Table
from tillroll.sources.tables import stream_table, table_path
from tillroll.streaming.job import StreamJob


class RawLanding(StreamJob):
    """Writes each raw message exactly once, partitioned by arrival day, and compacts completed partitions.

    The table is ``<store>/order_messages.parquet``, so the store can be the data directory for the topic's reports.
    """

    reuses_batch = False

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.messages = Table(
            spark, table_path(self.store, "order_messages"), by_day="arrival_day"
        )

    def prepare(self, messages: DataFrame) -> DataFrame:
        return messages.withColumn("arrival_day", format_date(arrival_timestamp()))

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.messages.append(
            batch.withColumn("landed_batch", lit(batch_id).cast("bigint")), batch_id
        )
        # A day partition is complete once a message has arrived on a later day.
        self.messages.tidy(sorted(self.messages.writes_per_day())[:-1])

    def land(self, messages: DataFrame) -> None:
        """Land a static DataFrame of messages as the next batch. Only for stores that no stream writes to."""
        last_batch_id = self.messages.last_batch()
        self.write_batch(
            self.prepare(messages), 0 if last_batch_id is None else last_batch_id + 1
        )

    def landed_after(self, batch_id: int | None) -> DataFrame:
        """Return the messages landed after ``batch_id`` (all if ``None``), reading only the affected partitions."""
        messages = self.messages.read(self.messages.days_changed_after(batch_id))
        return (
            messages
            if batch_id is None
            else messages.filter(col("landed_batch") > batch_id)
        )

    def result(self) -> DataFrame:
        """Return a manifest of the landed messages per arrival day and topic partition."""
        return (
            self.messages.read()
            .groupBy("arrival_day", "partition_id")
            .agg(
                count("*").alias("messages"),
                F.min("msg_offset").alias("first_offset"),
                F.max("msg_offset").alias("last_offset"),
                count_if(isnull("msg_value")).alias("null_values"),
                F.sum(coalesce(octet_length("msg_value"), lit(0))).alias("value_bytes"),
            )
        )


def stream_raw_log_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the whole topic across a simulated crash and a restart, and return the manifest."""
    store = new_scratch_path(spark, "raw-landing")
    messages = stream_table(spark, data_dir, "order_messages")
    RawLanding(spark, store).rehearse_stop(messages)
    return RawLanding(spark, store).catch_up(messages).result()
