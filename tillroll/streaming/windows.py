"""Streaming order metrics over event-time windows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, explode, lit, sequence, try_divide

from tillroll.functions.moments import (
    HOUR,
    HOUR_CHARS,
    MINUTE,
    arrival_timestamp,
    floor_to,
    format_timestamp,
)
from tillroll.functions.records import ID_COLUMNS, RECORD_COLUMNS
from tillroll.operators.figures import (
    METRIC_COLUMNS,
    aggregate_metrics_by,
    order_metric_aggs,
    sum_if,
    aggregate_window_metrics,
    with_paid_ratio,
)
from tillroll.operators.orders import filter_timestamped_orders
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import KeyedTable, SumTable, Table
from tillroll.sources.tables import stream_table
from tillroll.streaming.job import OrderJob, StatefulOrderJob


class SlidingWindows(OrderJob):
    """Maintains sliding-window metrics, updating them whenever late messages arrive.

    Each micro-batch is pre-aggregated by slide interval, and only those partial sums are added to each
    overlapping window.
    """

    needs_moment = True
    fixed_settings = ("length", "slide")

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        length: int = HOUR,
        slide: int = 5 * MINUTE,
    ):
        super().__init__(spark, store, strict)
        self.length = length
        self.slide = slide
        self.increments = SumTable(spark, f"{self.store}/increments", ["window_start"])
        self.windows = KeyedTable(spark, f"{self.store}/windows", ["window_start"])

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        window_deltas = materialize(
            aggregate_window_metrics(
                filter_timestamped_orders(records), self.length, self.slide
            ).drop("window_end")
        )
        self.increments.append(window_deltas, batch_id)
        self.windows.upsert(
            self.increments.read(matching=window_deltas.select("window_start")),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class ClosedWindows(OrderJob):
    """Aggregates tumbling windows that close ``grace`` seconds after they end. Late messages are stored separately.

    Lateness is based on broker arrival time. With a watermark it would depend on read order, and a single
    order timestamped years in the future would close every window.
    """

    needs_moment = True
    ids = ID_COLUMNS
    fixed_settings = ("length", "grace")

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        strict: bool = False,
        length: int = 10 * MINUTE,
        grace: int = 10 * MINUTE,
    ):
        super().__init__(spark, store, strict)
        self.length = length
        self.grace = grace
        self.windows = SumTable(spark, f"{self.store}/windows", ["window_start"])
        self.late_messages = Table(spark, f"{self.store}/late_messages")

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        orders = filter_timestamped_orders(records).withColumn(
            "start", floor_to(col("moment"), self.length)
        )
        is_late = arrival_timestamp() >= col("start") + self.length + self.grace
        window_start = format_timestamp(col("start")).alias("window_start")
        self.late_messages.append(
            orders.filter(is_late).select(
                window_start,
                "partition_id",
                "msg_offset",
                "arrived_at",
                *RECORD_COLUMNS,
            ),
            batch_id,
        )
        window_metrics = orders.groupBy("start").agg(
            *order_metric_aggs(~is_late), count_if(is_late).alias("late")
        )
        self.windows.append(
            window_metrics.select(window_start, *METRIC_COLUMNS, "late"), batch_id
        )

    def result(self) -> DataFrame:
        return self.windows.read()


class PaidRatioAlerts(StatefulOrderJob):
    """Flags hours whose paid ratio is below ``drop`` times the trailing baseline, a sign of payment failures.

    State holds one row per hour. Alerts are recomputed from it after each micro-batch, so an alert is cleared
    if later messages invalidate it.
    """

    output_mode = "complete"
    needs_moment = True

    def __init__(
        self,
        spark: SparkSession,
        store: str,
        baseline_hours: int = 24,
        min_orders: int = 5,
        drop: float = 0.5,
    ):
        super().__init__(spark, store)
        self.baseline_hours = baseline_hours
        self.min_orders = min_orders
        self.drop = drop
        self.alerts = Table(spark, f"{self.store}/alerts")

    def aggregate(self, records: DataFrame) -> DataFrame:
        return aggregate_metrics_by(
            filter_timestamped_orders(records),
            floor_to(col("moment"), HOUR).alias("start"),
        ).drop("fee")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        is_current_hour = col("hours_ahead") == 0
        hourly_metrics = (
            batch.withColumn(
                "hours_ahead", explode(sequence(lit(0), lit(self.baseline_hours)))
            )
            .groupBy((col("start") + col("hours_ahead") * HOUR).alias("start"))
            .agg(
                sum_if(is_current_hour, "total").alias("total"),
                sum_if(is_current_hour, "success").alias("success"),
                try_divide(
                    sum_if(~is_current_hour, "success"),
                    sum_if(~is_current_hour, "total"),
                ).alias("baseline_ratio"),
            )
        )
        alerts = with_paid_ratio(hourly_metrics).filter(
            (col("total") >= self.min_orders)
            & (col("paid_ratio") < col("baseline_ratio") * self.drop)
        )
        hour_start = format_timestamp(col("start"), HOUR_CHARS).alias("hour_start")
        self.alerts.replace(
            alerts.select(
                hour_start, "total", "success", "paid_ratio", "baseline_ratio"
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


def stream_sliding_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full topic and return metrics for one-hour windows sliding every five minutes."""
    job = SlidingWindows(spark, new_scratch_path(spark, "sliding-windows"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_closed_window_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full topic and return metrics and late message counts per ten-minute tumbling window."""
    job = ClosedWindows(spark, new_scratch_path(spark, "closed-windows"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_paid_ratio_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full topic and return the paid ratio alerts that remain active."""
    job = PaidRatioAlerts(spark, new_scratch_path(spark, "paid-ratio-alerts"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()
