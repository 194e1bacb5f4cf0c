"""Producer jobs that publish archived or synthetic order records as keyed JSON messages."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, explode, lit, sequence, timestamp_seconds

from tillroll.functions.moments import MINUTE, order_moment
from tillroll.functions.records import record_json
from tillroll.operators.ordered import with_ranks, with_row_numbers
from tillroll.operators.orders import filter_timestamped_orders
from tillroll.session import materialize, new_scratch_path
from tillroll.sources.generator import made_up_orders
from tillroll.sources.tables import read_path, table_path
from tillroll.sources.topic import FolderTopic, Topic

# Distinguishes load test accounts from real ones.
TEST_ACCOUNT_PREFIX = "load-test-"

# Throttled publishing sends batches spanning this many seconds of event time, and caps idle gaps at one minute.
SLICE_SECONDS = 5
MAX_IDLE_SECONDS = MINUTE


def to_messages(records: DataFrame, *extra_columns: str) -> DataFrame:
    """Serialise order records to ``msg_key`` (from ``number``) and a JSON ``msg_value``, without validation."""
    return records.select(
        col("number").cast("string").alias("msg_key"),
        record_json().alias("msg_value"),
        *extra_columns,
    )


def publish_archive(spark: SparkSession, source: str, topic: Topic) -> None:
    """Publish every record of the archive at ``source``, keyed by its zero-based row number."""
    topic.publish(
        to_messages(
            with_row_numbers(read_path(spark, source, "order_archive"), "number")
        )
    )


def publish_by_event_time(records: DataFrame, topic: Topic, speed: float = 0.0) -> None:
    """Publish numbered records using each record's order time as its arrival time.

    A non-zero ``speed`` publishes in batches at that multiple of real time. Otherwise all records are published at
    once: a folder topic still timestamps each message with its order time, but a broker uses its own clock.
    """
    event_time = col("moment")
    timestamped = records.withColumn("moment", order_moment(col("order_time")))
    messages = to_messages(
        timestamped.withColumn("arrived_at", timestamp_seconds(event_time)),
        "moment",
        "arrived_at",
    )
    if not speed:
        topic.publish(messages)
        return
    messages = materialize(messages)
    start = messages.agg(F.min(event_time)).first()[0]
    publish_at = time.monotonic()
    while start is not None:
        time.sleep(max(0.0, publish_at - time.monotonic()))
        topic.publish(
            messages.filter(event_time.between(start, start + SLICE_SECONDS - 1))
        )
        next_start = (
            messages.filter(event_time >= start + SLICE_SECONDS)
            .agg(F.min(event_time))
            .first()[0]
        )
        publish_at += (
            0
            if next_start is None
            else min(next_start - start, MAX_IDLE_SECONDS) / speed
        )
        start = next_start


def publish_load_test(
    spark: SparkSession,
    source: str,
    topic: Topic,
    factor: int = 2,
    seed: int = 0,
    speed: float = 0.0,
) -> None:
    """Publish ``factor`` synthetic orders at the time of each timestamped order in the archive at ``source``.

    This reproduces the real traffic pattern without using real accounts, orders or amounts. A ``speed`` of 1
    publishes in real time, and 0 publishes everything at once.
    """
    if factor < 1 or speed < 0:
        raise ValueError(
            f"the factor must be at least 1 and the speed not negative, got {factor} and {speed}"
        )
    order_times = filter_timestamped_orders(
        read_path(spark, source, "order_archive")
    ).select("order_time", "orderid")
    ranked = with_ranks(
        order_times.withColumn("orderid", F.hash("orderid")), order_times.columns, "row"
    )
    numbers = sequence(col("row") * factor, (col("row") + 1) * factor - 1)
    orders = made_up_orders(
        ranked.select(explode(numbers).alias("number"), "order_time"), seed
    )
    publish_by_event_time(
        orders.withColumn("userid", concat(lit(TEST_ACCOUNT_PREFIX), "userid")),
        topic,
        speed,
    )


def order_message_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the archive to a folder-backed topic and return the messages read back from it."""
    topic = FolderTopic(new_scratch_path(spark, "order-topic"))
    publish_archive(spark, table_path(data_dir, "order_archive"), topic)
    return topic.read(spark).select("msg_key", "msg_value")


def order_load_test(
    spark: SparkSession, data_dir: str, factor: int = 2, seed: int = 0
) -> DataFrame:
    """Publish synthetic orders at ``factor`` times the archive's order rate and return the topic's messages."""
    topic = FolderTopic(new_scratch_path(spark, "load-test-topic"))
    publish_load_test(spark, table_path(data_dir, "order_archive"), topic, factor, seed)
    return topic.read(spark).select("msg_key", "msg_value", "arrived_at")
