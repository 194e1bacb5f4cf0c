"""Account-level order summaries, buyer retention and account linking."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    first,
    hll_sketch_estimate,
    hll_union_agg,
    when,
)

from tillroll.functions.moments import (
    DAY,
    WEEK,
    format_date,
    floor_to,
    format_timestamp,
    week_start,
)
from tillroll.functions.records import is_non_empty
from tillroll.functions.sketches import distinct_sketch
from tillroll.operators.components import connected_components
from tillroll.operators.figures import order_metric_aggs
from tillroll.operators.lookup import LookupTable, join_lookup
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import Table
from tillroll.sources.shop import read_web_requests, read_timestamped_archive_orders


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per account with its order metrics, purchased course count and activity period."""
    purchased_course = when(col("paid") & is_non_empty("courseid"), col("courseid"))
    return (
        read_timestamped_archive_orders(spark, data_dir)
        .filter(is_non_empty("userid"))
        .groupBy("userid")
        .agg(
            *order_metric_aggs(),
            count_distinct(purchased_course).alias("courses"),
            count_distinct("day").alias("active_days"),
            format_timestamp(F.min("moment")).alias("first_time"),
            format_timestamp(F.max("moment")).alias("last_time"),
        )
    )


def buyer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention and revenue for buyer cohorts defined by the week of their first payment."""
    payments = read_timestamped_archive_orders(spark, data_dir).filter(
        col("paid") & is_non_empty("userid")
    )
    user_weeks = payments.groupBy(
        "userid", week_start(col("moment")).alias("week")
    ).agg(F.sum("amount").alias("fee"))
    cohorts = (
        user_weeks.withColumn(
            "cohort", F.min("week").over(Window.partitionBy("userid"))
        )
        .groupBy("cohort", "week")
        .agg(count("*").alias("buyers"), F.sum("fee").alias("fee"))
    )
    cohort_size = first("buyers").over(Window.partitionBy("cohort").orderBy("week"))
    return cohorts.select(
        format_date(col("cohort")).alias("cohort_week"),
        ((col("week") - col("cohort")) / WEEK).cast("int").alias("weeks_since"),
        "buyers",
        "fee",
        (col("buyers") / cohort_size).alias("retention"),
    )


def approx_distinct_buyers(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Estimate daily, trailing seven-day and cumulative distinct buyer counts.

    One HLL sketch per day is stored at ``target``. Longer periods are unions of the daily sketches, so they
    cost one small row per date regardless of order volume.
    """
    payments = read_timestamped_archive_orders(spark, data_dir).filter(
        col("paid") & is_non_empty("userid")
    )
    by_day = payments.groupBy(floor_to(col("moment"), DAY).alias("midnight"))
    sketches = Table(spark, target or new_scratch_path(spark, "buyer-sketches"))
    sketches.replace(
        by_day.agg(
            count("*").alias("success"), distinct_sketch(col("userid")).alias("buyers")
        )
    )
    window = Window.orderBy("midnight")
    return sketches.read().select(
        format_date(col("midnight")).alias("day"),
        "success",
        hll_sketch_estimate("buyers").alias("day_buyers"),
        hll_sketch_estimate(
            hll_union_agg("buyers").over(window.rangeBetween(-6 * DAY, 0))
        ).alias("week_buyers"),
        hll_sketch_estimate(hll_union_agg("buyers").over(window)).alias(
            "buyers_to_date"
        ),
    )


def linked_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group accounts linked directly or transitively by shared IPs, labeling each group with its minimum user id.

    All users of an IP are linked to one anchor account, so a gateway's edge count is linear in its users.
    """
    ip_users = materialize(
        read_web_requests(spark, data_dir).select("ip", "userid").dropna().distinct()
    )
    anchors = LookupTable(ip_users.groupBy("ip").agg(F.min("userid").alias("anchor")))
    edges = materialize(
        anchors.join(ip_users, ["ip"])
        .select("userid", "anchor")
        .distinct()
        .toDF("a", "b")
    )
    anchor_ip_counts = anchors.table.groupBy(col("anchor").alias("node")).count()
    members = materialize(
        connected_components(edges).join(anchor_ip_counts, "node", "left")
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_userid"),
        count("*").alias("accounts"),
        F.sum("count").alias("addresses"),
    )
    return join_lookup(
        members.select(col("node").alias("userid"), "component"), groups, ["component"]
    ).drop("component")
