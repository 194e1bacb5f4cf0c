"""Streaming jobs that track individual orders."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.moments import MINUTE, arrival_timestamp, format_timestamp
from tillroll.functions.records import ID_COLUMNS, RECORD_COLUMNS, is_non_empty
from tillroll.operators.figures import aggregate_metrics_by
from tillroll.operators.orders import (
    filter_valid_orders,
    order_milestone_aggs,
    filter_timestamped_orders,
    with_event_time,
    with_order_columns,
)
from tillroll.session import new_scratch_path
from tillroll.sinks.table import BucketedTable, KeyedTable, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.job import OrderJob, StatefulOrderJob


class CleanOrders(StatefulOrderJob):
    """Deduplicates order records into ``records``, regardless of how far apart the duplicates arrive.

    Records without an order id cannot be deduplicated and are all kept. State holds one entry per
    distinct record. Uses an aggregation rather than ``dropDuplicates``, which would shuffle all duplicates of a
    record to one task and would not count them.
    """

    ids = ID_COLUMNS

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.records = Table(spark, f"{self.store}/records", by_day="day")
        self.resent = KeyedTable(spark, f"{self.store}/resent", RECORD_COLUMNS)

    def aggregate(self, records: DataFrame) -> DataFrame:
        fallback_key = when(is_non_empty("orderid"), None).otherwise(
            concat_ws(":", "partition_id", "msg_offset")
        )
        # In a stream, current_timestamp() is the batch's start time, which is checkpointed and stable across replays.
        return (
            filter_valid_orders(records)
            .withColumn("batch_time", current_timestamp())
            .groupBy(*RECORD_COLUMNS, fallback_key.alias("own_place"))
            .agg(
                (count("*") - 1).alias("dropped"),
                (F.min("batch_time") == F.max("batch_time")).alias("is_new"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.resent.upsert(
            batch.filter(col("dropped") > 0).select(*RECORD_COLUMNS, "dropped"),
            batch_id,
        )
        self.records.append(
            with_order_columns(batch.filter("is_new")).select("day", *RECORD_COLUMNS),
            batch_id,
        )

    def result(self) -> DataFrame:
        daily_metrics = aggregate_metrics_by(
            with_order_columns(self.records.read()), "day"
        )
        duplicate_counts = (
            with_order_columns(self.resent.read())
            .groupBy("day")
            .agg(F.sum("dropped").alias("dropped"))
        )
        return daily_metrics.join(duplicate_counts, "day", "left").fillna(0, "dropped")


class OrderStates(OrderJob):
    """Maintains each order's current state from the message with the latest order time, regardless of arrival order.

    The table is split into ``buckets`` by order id, and each bucket is compacted while the job runs.
    """

    needs_moment = True
    ids = ID_COLUMNS
    fixed_settings = ("buckets",)

    def __init__(
        self, spark: SparkSession, store: str, strict: bool = False, buckets: int = 16
    ):
        super().__init__(spark, store, strict)
        self.buckets = buckets
        self.states = BucketedTable(
            spark, f"{self.store}/states", "orderid", buckets, _merge_states
        )

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        sort_columns = ["order_time", "arrived_at", "partition_id", "msg_offset"]
        updates = (
            filter_timestamped_orders(records)
            .filter(is_non_empty("orderid"))
            .select(
                "orderid",
                struct(
                    *sort_columns,
                    "userid",
                    "courseid",
                    col("amount").alias("fee"),
                    "paid",
                ).alias("current"),
                col("order_time").alias("first_time"),
                lit(1).alias("messages"),
            )
        )
        self.states.append(_merge_states(updates), batch_id)

    def result(self) -> DataFrame:
        current_columns = [
            f"current.{name}" for name in ("userid", "courseid", "fee", "paid")
        ]
        last_time = col("current.order_time").alias("last_time")
        return self.states.read().select(
            "orderid", *current_columns, "first_time", last_time, "messages"
        )


def _merge_states(states: DataFrame) -> DataFrame:
    return states.groupBy("orderid").agg(
        F.max("current").alias("current"),
        F.min("first_time").alias("first_time"),
        F.sum("messages").alias("messages"),
    )


class UnpaidTimeouts(StatefulOrderJob):
    """Detects orders not paid within ``patience`` seconds, using the latest arrival time as the clock.

    Unpaid orders stay in ``open_orders`` until the clock reaches their deadline and then move to ``timed_out``.
    A late-arriving payment made within the deadline retracts the timeout. State holds one entry per order.
    """

    needs_moment = True
    ids = ("orderid",)
    fixed_settings = ("patience",)

    def __init__(self, spark: SparkSession, store: str, patience: int = 30 * MINUTE):
        super().__init__(spark, store)
        self.patience = patience
        self.clock = Table(spark, f"{self.store}/clock", merge=_get_latest_arrival)
        self.open_orders = Table(spark, f"{self.store}/open_orders")
        self.timed_out = KeyedTable(spark, f"{self.store}/timed_out", ["orderid"])

    def aggregate(self, records: DataFrame) -> DataFrame:
        # Messages without a valid order still advance the clock; they are grouped under the null key.
        order_id = when(
            isnull("reason") & isnotnull("moment") & is_non_empty("orderid"),
            col("orderid"),
        )
        return (
            with_order_columns(with_event_time(records))
            .groupBy(order_id.alias("orderid"))
            .agg(
                *order_milestone_aggs(),
                bool_or(~col("paid")).alias("seen_unpaid"),
                F.max(arrival_timestamp()).alias("arrived"),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.clock.append(_get_latest_arrival(batch), batch_id)
        orders = batch.filter(isnotnull("orderid")).drop("arrived")
        if self.open_orders.exists():
            orders = orders.unionByName(
                self.open_orders.read().join(orders, "orderid", "left_anti")
            )
        deadline = col("placed_at") + self.patience
        is_due = deadline <= lit(self.clock.read().first().arrived)
        is_unpaid = isnull("paid_at") | (col("paid_at") > deadline)
        due_orders = (
            orders.filter(is_due & col("seen_unpaid"))
            .withColumn("listed", is_unpaid)
            .drop("seen_unpaid")
        )
        # Overwrite the open orders last, so a replay of a partially written batch still reads the previous ones.
        self.timed_out.upsert(due_orders, batch_id)
        self.open_orders.replace(orders.filter(~is_due & is_unpaid), batch_id)

    def result(self) -> DataFrame:
        time_columns = [
            format_timestamp(col(f"{event}_at")).alias(f"{event}_time")
            for event in ("placed", "paid")
        ]
        return self.timed_out.read().filter("listed").select("orderid", *time_columns)


def _get_latest_arrival(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("arrived").alias("arrived"))


def stream_dedup_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the deduplicated daily metrics with the number of duplicates dropped."""
    job = CleanOrders(spark, new_scratch_path(spark, "clean-orders"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the latest state of each order."""
    job = OrderStates(spark, new_scratch_path(spark, "order-states"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_unpaid_order_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the orders that were not paid within thirty minutes."""
    job = UnpaidTimeouts(spark, new_scratch_path(spark, "unpaid-timeouts"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()
