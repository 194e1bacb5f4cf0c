"""Streaming metrics for dashboards."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, desc, hll_sketch_estimate, when

from tillroll.functions.records import is_non_empty
from tillroll.functions.sketches import distinct_sketch
from tillroll.operators.blocklist import Blocklist
from tillroll.operators.figures import (
    roll_up_grains,
    aggregate_metrics_by,
    order_metric_aggs,
    sum_if,
    with_paid_ratio,
)
from tillroll.operators.ordered import top_n_per_group
from tillroll.operators.orders import filter_valid_orders, with_order_columns
from tillroll.session import new_scratch_path
from tillroll.sinks.table import KeyedTable, SumTable, collect_day_partitions
from tillroll.sources.tables import read_table, stream_table
from tillroll.streaming.job import OrderJob, StatefulOrderJob


class GrainFigures(OrderJob):
    """Maintains metrics and paid ratio per day, hour and minute. A single commit keeps all three grains consistent."""

    def __init__(self, spark: SparkSession, store: str, strict: bool = False):
        super().__init__(spark, store, strict)
        self.figures = SumTable(spark, f"{self.store}/figures", ["grain", "bucket"])

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        minute_metrics = aggregate_metrics_by(
            with_order_columns(records), "day", "hour", "minute"
        )
        self.figures.append(roll_up_grains(minute_metrics), batch_id)

    def result(self) -> DataFrame:
        return with_paid_ratio(self.figures.read())


class UnblockedFigures(OrderJob):
    """Maintains daily metrics excluding blocked users, plus the dropped totals. Loads the blocklist on each start."""

    ids = ("userid",)

    def __init__(self, spark: SparkSession, store: str, strict: bool = False):
        super().__init__(spark, store, strict)
        self.figures = SumTable(spark, f"{self.store}/figures", ["day"])

    def prepare(self, messages: DataFrame, block_entries: DataFrame) -> DataFrame:
        self._blocklist = Blocklist(block_entries, "userid")
        return super().prepare(messages)

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        is_blocked = col("blocked")
        dropped_aggs = [
            count_if(is_blocked).alias("dropped"),
            sum_if(is_blocked, "paid_amount").alias("dropped_fee"),
        ]
        orders = with_order_columns(self._blocklist.mark(records))
        self.figures.append(
            orders.groupBy("day").agg(*order_metric_aggs(~is_blocked), *dropped_aggs),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.figures.read()


class CourseLeaderboard(OrderJob):
    """Maintains each day's best-selling courses. Only days with a sale in the current batch are re-ranked."""

    ids = ("courseid",)
    fixed_settings = ("places",)

    def __init__(
        self, spark: SparkSession, store: str, strict: bool = False, places: int = 10
    ):
        super().__init__(spark, store, strict)
        self.places = places
        self.sales = SumTable(
            spark, f"{self.store}/sales", ["day", "courseid"], by_day="day"
        )
        self.leaderboard = KeyedTable(
            spark, f"{self.store}/leaderboard", ["day", "place"]
        )

    def write_records(self, records: DataFrame, batch_id: int) -> None:
        paid_orders = with_order_columns(records).filter(
            col("paid") & is_non_empty("courseid")
        )
        self.sales.append(
            aggregate_metrics_by(paid_orders, "day", "courseid").drop("total"), batch_id
        )
        order_by = [desc("fee"), desc("success"), "courseid"]
        ranked = top_n_per_group(
            self.sales.read(collect_day_partitions(paid_orders)),
            ["day"],
            order_by,
            self.places,
        )
        self.leaderboard.upsert(
            ranked.select("day", "place", "courseid", "success", "fee"), batch_id
        )

    def result(self) -> DataFrame:
        return self.leaderboard.read()


class HourlyUsers(StatefulOrderJob):
    """Estimates distinct ordering and paying users per hour, using two bounded-size HyperLogLog sketches per hour."""

    ids = ("userid",)

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.estimates = KeyedTable(spark, f"{self.store}/estimates", ["day", "hour"])

    def aggregate(self, records: DataFrame) -> DataFrame:
        user_id = when(is_non_empty("userid"), col("userid"))
        return (
            filter_valid_orders(records)
            .groupBy("day", "hour")
            .agg(
                count("*").alias("total"),
                hll_sketch_estimate(distinct_sketch(user_id)).alias("ordering_users"),
                hll_sketch_estimate(distinct_sketch(when(col("paid"), user_id))).alias(
                    "paying_users"
                ),
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.estimates.upsert(batch, batch_id)

    def result(self) -> DataFrame:
        return self.estimates.read()


def stream_kpis_all_grains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the dashboard metrics per day, hour and minute."""
    job = GrainFigures(spark, new_scratch_path(spark, "grain-figures"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_blocked_user_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return the daily metrics excluding blocked users."""
    job = UnblockedFigures(spark, new_scratch_path(spark, "unblocked-figures"))
    messages = stream_table(spark, data_dir, "order_messages")
    return job.catch_up(messages, read_table(spark, data_dir, "block_entries")).result()


def stream_course_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return each day's ten best-selling courses."""
    job = CourseLeaderboard(spark, new_scratch_path(spark, "course-leaderboard"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()


def stream_approx_hourly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the whole topic and return approximate distinct counts of ordering and paying users per hour."""
    job = HourlyUsers(spark, new_scratch_path(spark, "hourly-users"))
    return job.catch_up(stream_table(spark, data_dir, "order_messages")).result()
