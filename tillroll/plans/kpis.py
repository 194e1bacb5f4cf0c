"""Order count, paid order count and revenue per day, hour, minute and window.

The metrics count records, not distinct orders: records are not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import timestamp_seconds

from tillroll.functions.moments import DAY_CHARS, MINUTE, arrival_timestamp, floor_to
from tillroll.operators.counters import build_hash_counters, build_plain_counters
from tillroll.operators.figures import (
    roll_up_grains,
    aggregate_metrics_by,
    aggregate_window_metrics,
    with_paid_ratio,
)
from tillroll.sources.shop import (
    read_archive_orders,
    read_timestamped_archive_orders,
    read_topic_orders,
)


def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate order metrics by day in a single batch over the whole topic."""
    return aggregate_metrics_by(read_topic_orders(spark, data_dir), "day")


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for archived orders by day and hour."""
    return aggregate_metrics_by(read_archive_orders(spark, data_dir), "day", "hour")


def minute_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate metrics for archived orders by day, hour and minute."""
    return aggregate_metrics_by(
        read_archive_orders(spark, data_dir), "day", "hour", "minute"
    )


def paid_ratio_by_grain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the paid ratio of archived orders at day, hour and minute grain."""
    return with_paid_ratio(roll_up_grains(minute_kpis(spark, data_dir))).drop("fee")


def tumbling_kpis(spark: SparkSession, data_dir: str, minutes: int = 10) -> DataFrame:
    """Aggregate metrics for archived orders over tumbling windows."""
    return sliding_kpis(spark, data_dir, minutes, slide_minutes=minutes)


def sliding_kpis(
    spark: SparkSession, data_dir: str, minutes: int = 10, slide_minutes: int = 5
) -> DataFrame:
    """Aggregate metrics for archived orders over sliding windows."""
    return aggregate_window_metrics(
        read_timestamped_archive_orders(spark, data_dir),
        minutes * MINUTE,
        slide_minutes * MINUTE,
    )


def micro_batch_paid_fee(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Compute paid orders and revenue per arrival-time micro-batch and day, simulating a consumer with no lag."""
    batch_start = timestamp_seconds(floor_to(arrival_timestamp(), batch_seconds)).alias(
        "batch_start"
    )
    return aggregate_metrics_by(
        read_topic_orders(spark, data_dir, time_chars=DAY_CHARS), batch_start, "day"
    ).drop("total")


def topic_paid_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the plain paid-order counters from the whole topic, to validate or backfill a store."""
    return build_plain_counters(
        aggregate_metrics_by(
            read_topic_orders(spark, data_dir, time_chars=DAY_CHARS), "day"
        )
    )


def topic_hash_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily hash counters from the whole topic, to validate or backfill a store."""
    return build_hash_counters(read_topic_orders(spark, data_dir))
