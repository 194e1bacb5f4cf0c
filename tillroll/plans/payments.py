"""Payment delays, fee quantiles and duplicate charge detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    try_divide,
    when,
)

from tillroll.functions.moments import MINUTE, format_date, format_timestamp
from tillroll.functions.records import ID_COLUMNS, is_non_empty
from tillroll.operators.figures import sum_if
from tillroll.operators.ordered import (
    value_at_rank,
    with_previous_row,
    with_running_sums,
)
from tillroll.operators.orders import order_milestone_aggs
from tillroll.sources.shop import read_archive_orders, read_timestamped_archive_orders

# A KLL sketch of this size has a normalized rank error below 0.1%.
QUANTILE_SKETCH_SIZE = 4096

_NEVER_PAID = -1


def payment_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct orders paid immediately, later or never by order date, with delay stats for those paid later."""
    records = read_timestamped_archive_orders(spark, data_dir).filter(
        is_non_empty("orderid")
    )
    orders = records.groupBy("orderid").agg(*order_milestone_aggs())
    histogram = orders.groupBy(
        format_date(col("placed_at")).alias("day"),
        coalesce(col("paid_at") - col("placed_at"), lit(_NEVER_PAID)).alias("delay"),
    ).count()
    delay = col("delay")
    histogram = histogram.withColumn(
        "later", when(delay > 0, col("count")).otherwise(0)
    )
    lower_median = value_at_rank("delay", "later", expr("(later_overall + 1) div 2"))
    upper_median = value_at_rank("delay", "later", expr("later_overall div 2 + 1"))
    return (
        with_running_sums(histogram, ["day"], "delay", ["later"])
        .groupBy("day")
        .agg(
            F.sum("count").alias("placed"),
            sum_if(delay == 0, "count").alias("paid_at_once"),
            F.sum("later").alias("paid_later"),
            sum_if(delay == _NEVER_PAID, "count").alias("never_paid"),
            try_divide(F.sum(delay * col("later")), F.sum("later")).alias("mean_delay"),
            ((lower_median + upper_median) / 2).alias("median_delay"),
        )
    )


def double_charge_suspects(
    spark: SparkSession, data_dir: str, within: int = 10 * MINUTE
) -> DataFrame:
    """Find an account's repeat purchases of a course under different order ids, at most ``within`` seconds apart."""
    payments = read_timestamped_archive_orders(spark, data_dir).filter(
        col("paid")
        & is_non_empty("userid")
        & is_non_empty("courseid")
        & is_non_empty("orderid")
    )
    purchases = payments.groupBy(*ID_COLUMNS).agg(
        F.min("moment").alias("paid_at"), F.max("amount").alias("fee")
    )
    gap = col("paid_at") - col("previous.paid_at")
    return (
        with_previous_row(purchases, ["userid", "courseid"], ["paid_at", "orderid"])
        .filter(gap <= within)
        .select(
            *ID_COLUMNS,
            col("previous.orderid").alias("previous_orderid"),
            format_timestamp(col("paid_at")).alias("paid_time"),
            gap.alias("gap_seconds"),
            "fee",
        )
    )


def approx_paid_fee_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 of paid fees per day, and overall (``all``) by merging the daily sketches.

    The sketch stores 64-bit integers exactly, so each estimate is an observed fee.
    """
    payments = read_archive_orders(spark, data_dir).filter("paid")
    daily_sketches = payments.groupBy("day").agg(
        kll_sketch_agg_bigint("amount", QUANTILE_SKETCH_SIZE).alias("fees")
    )
    merged_sketches = (
        daily_sketches.withColumn("span", explode(array("day", lit("all"))))
        .groupBy(col("span").alias("day"))
        .agg(kll_merge_agg_bigint("fees", QUANTILE_SKETCH_SIZE).alias("fees"))
    )
    quantiles = [
        kll_sketch_get_quantile_bigint("fees", lit(percent / 100)).alias(
            f"p{percent}_fee"
        )
        for percent in (50, 90, 99)
    ]
    return merged_sketches.select(
        "day", kll_sketch_get_n_bigint("fees").alias("success"), *quantiles
    )
