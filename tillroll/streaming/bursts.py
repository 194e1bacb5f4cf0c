"""Detects bursts of rapid orders from one user, a pattern typical of bots and card testing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    explode,
    floor,
    inline,
    isnotnull,
    lit,
    sequence,
    struct,
    when,
)

from tillroll.functions.moments import MINUTE, floor_to, format_timestamp
from tillroll.functions.records import is_non_empty
from tillroll.operators.figures import METRIC_COLUMNS, order_metric_aggs, sum_columns
from tillroll.operators.orders import filter_timestamped_orders
from tillroll.operators.timeline import merge_intervals
from tillroll.session import new_scratch_path
from tillroll.sinks.table import KeyedTable
from tillroll.sources.tables import stream_table
from tillroll.streaming.job import OrderJob

# The slot length equals the session gap, so all orders in a slot belong to the same session.
SLOTS_PER_BUCKET = 8

_USER_BUCKET_KEYS = ["userid", "stretch"]


class OrderBursts(OrderJob):
    """Finds sessions of at least ``min_orders`` orders with at most ``gap`` seconds between consecutive orders.

    A late message can extend or merge any session, so Spark keeps a fixed-size state row per user and time bucket
    (``stretch``), with per-slot metrics and the number of orders in or near the bucket. Each batch reads only its
    own state rows and upserts the sessions of buckets with enough nearby orders. Adjacent sessions are merged on read.
    """

    output_mode = "update"
    keeps_state = True
    needs_moment = True
    ids = ("userid",)
    fixed_settings = ("gap", "min_orders")

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        gap: int = 2 * MINUTE,
        min_orders: int = 5,
    ):
        super().__init__(spark, store, strict)
        self.gap = gap
        self.min_orders = min_orders
        self.bursts = KeyedTable(spark, f"{self.store}/bursts", _USER_BUCKET_KEYS)

    def prepare(self, messages: DataFrame) -> DataFrame:
        records = super().prepare(messages)
        # Every order in a burst has at least min_orders orders, including itself, within `radius` seconds.
        radius = (self.min_orders - 1) * self.gap
        bucket_size = SLOTS_PER_BUCKET * self.gap
        event_time = col("moment")
        bucket_starts = sequence(
            floor_to(event_time - radius, bucket_size),
            event_time + radius,
            lit(bucket_size),
        )
        state = (
            filter_timestamped_orders(records)
            .filter(is_non_empty("userid"))
            .withColumn("stretch", explode(bucket_starts))
            .withColumn("slot", floor((event_time - col("stretch")) / self.gap))
            .groupBy(*_USER_BUCKET_KEYS)
            .agg(
                count("*").alias("around"),
                array(*map(_aggregate_slot_metrics, range(SLOTS_PER_BUCKET))).alias(
                    "slots"
                ),
            )
        )
        return state.unionByName(
            records.filter(isnotnull("reason")), allowMissingColumns=True
        )

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        slots = records.filter(col("around") >= self.min_orders).select(
            *_USER_BUCKET_KEYS, inline("slots")
        )
        sessions = merge_intervals(
            slots.filter(col("total") > 0),
            _USER_BUCKET_KEYS,
            self.gap,
            sum_columns(*METRIC_COLUMNS),
        )
        session_list = collect_list(
            struct("first_at", "last_at", *METRIC_COLUMNS)
        ).alias("runs")
        self.bursts.upsert(
            sessions.groupBy(*_USER_BUCKET_KEYS).agg(session_list), batch_id
        )

    def result(self) -> DataFrame:
        sessions = merge_intervals(
            self.bursts.read().select("userid", inline("runs")),
            ["userid"],
            self.gap,
            sum_columns(*METRIC_COLUMNS),
        )
        time_columns = [
            format_timestamp(col(f"{bound}_at")).alias(f"{bound}_time")
            for bound in ("first", "last")
        ]
        return sessions.filter(col("total") >= self.min_orders).select(
            "userid", *time_columns, *METRIC_COLUMNS
        )


def _aggregate_slot_metrics(slot: int) -> Column:
    in_slot = col("slot") == slot
    event_time = when(in_slot, col("moment"))
    return struct(
        F.min(event_time).alias("first_at"),
        F.max(event_time).alias("last_at"),
        *order_metric_aggs(in_slot),
    )


def stream_user_order_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-user bursts of at least five orders, at most two minutes apart, across the whole topic."""
    job = OrderBursts(spark, new_scratch_path(spark, "order-bursts"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()
