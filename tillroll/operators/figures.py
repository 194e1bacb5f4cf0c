"""Order metrics (``total``, ``success`` and ``fee``) and their rollups.

Orders are aggregated once at the finest grain required. Coarser grains and sliding windows are
computed from those partial aggregates, so no order is rescanned or duplicated.
"""

from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    inline,
    lit,
    map_from_entries,
    pmod,
    sequence,
    struct,
    substring,
    timestamp_seconds,
    try_divide,
    try_element_at,
    unix_seconds,
    when,
    window,
)

from tillroll.functions.moments import (
    DAY,
    DAY_CHARS,
    HOUR,
    HOUR_CHARS,
    MINUTE_CHARS,
    floor_to,
    format_timestamp,
)

METRIC_COLUMNS = ("total", "success", "fee")
GRAIN_CHARS = {"day": DAY_CHARS, "hour": HOUR_CHARS, "minute": MINUTE_CHARS}


def order_metric_aggs(condition: Column | None = None) -> list[Column]:
    """Return aggregates for order count, paid order count and paid amount, optionally limited by ``condition``.

    Unpaid orders contribute 0 instead of being filtered out, so a bucket with no payments still appears.
    """
    condition = lit(True) if condition is None else condition
    return [
        count_if(condition).alias("total"),
        count_if(condition & col("paid")).alias("success"),
        F.sum(when(condition, col("paid_amount")).otherwise(0)).alias("fee"),
    ]


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def sum_if(condition: Column, column: str) -> Column:
    """Sum ``column`` over the rows matching ``condition``, returning 0 if none match."""
    return F.sum(when(condition, col(column)).otherwise(0))


def aggregate_metrics_by(orders: DataFrame, *keys: str | Column) -> DataFrame:
    """Compute the order metrics grouped by ``keys``."""
    return orders.groupBy(*keys).agg(*order_metric_aggs())


def with_paid_ratio(metrics: DataFrame) -> DataFrame:
    """Add ``paid_ratio``: each row's fraction of paid orders, or null if it has no orders."""
    return metrics.withColumn("paid_ratio", try_divide("success", "total"))


def roll_up_grains(minute_metrics: DataFrame) -> DataFrame:
    """Roll up metrics per ``day``, ``hour`` and ``minute`` into one row per ``grain`` and ``bucket``."""
    minute_key = concat("day", "hour", "minute")
    buckets = [
        struct(
            lit(grain).alias("grain"),
            substring(minute_key, 1, prefix_length).alias("bucket"),
        )
        for grain, prefix_length in GRAIN_CHARS.items()
    ]
    return (
        minute_metrics.select(inline(array(*buckets)), *METRIC_COLUMNS)
        .groupBy("grain", "bucket")
        .agg(*sum_columns(*METRIC_COLUMNS))
    )


def time_window(length: int, slide: int) -> Column:
    """Return a grouping column for ``length``-second windows over ``moment`` that start every ``slide`` seconds."""
    return window(timestamp_seconds("moment"), f"{length} seconds", f"{slide} seconds")


def format_window_bound(bound: str) -> Column:
    """Format the ``start`` or ``end`` of a ``time_window`` as yyyyMMddHHmmss."""
    return format_timestamp(unix_seconds(f"window.{bound}")).alias(f"window_{bound}")


def aggregate_window_metrics(orders: DataFrame, length: int, slide: int) -> DataFrame:
    """Compute the metrics of timestamped orders for each non-empty tumbling or sliding window."""
    if length == slide:
        windows = aggregate_metrics_by(orders, time_window(length, slide))
    else:
        panes = aggregate_metrics_by(
            orders, floor_to(col("moment"), gcd(length, slide)).alias("moment")
        )
        windows = panes.groupBy(time_window(length, slide)).agg(
            *sum_columns(*METRIC_COLUMNS)
        )
    return windows.select(
        format_window_bound("start"), format_window_bound("end"), *METRIC_COLUMNS
    )


def build_hourly_series(orders: DataFrame) -> DataFrame:
    """Return metrics by ``midnight`` and ``hour_of_day``, zero-filled for each date with a timestamped order."""
    event_time = col("moment")
    hourly_metrics = aggregate_metrics_by(
        orders,
        floor_to(event_time, DAY).alias("midnight"),
        (pmod(event_time, lit(DAY)) / HOUR).cast("int").alias("busy"),
    )
    daily_maps = hourly_metrics.groupBy("midnight").agg(
        map_from_entries(collect_list(struct("busy", struct(*METRIC_COLUMNS)))).alias(
            "hours"
        )
    )
    hour_entry = try_element_at("hours", col("hour_of_day"))
    return daily_maps.withColumn(
        "hour_of_day", explode(sequence(lit(0), lit(23)))
    ).select(
        "midnight",
        "hour_of_day",
        *[coalesce(hour_entry[name], lit(0)).alias(name) for name in METRIC_COLUMNS],
    )
