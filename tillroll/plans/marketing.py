"""Conversion and attribution reports that combine the access log with archived orders."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    try_divide,
)

from tillroll.functions.moments import DAY, WEEK, format_date, floor_to
from tillroll.functions.weblog import SITE_HOST, referer_host
from tillroll.operators.figures import aggregate_metrics_by, sum_columns
from tillroll.operators.requests import extract_course_views
from tillroll.operators.timeline import with_latest_event
from tillroll.sources.shop import read_web_requests, read_timestamped_archive_orders
from tillroll.sources.tables import read_table

NO_SOURCE = "(none)"


def course_view_conversion(
    spark: SparkSession, data_dir: str, within: int = DAY
) -> DataFrame:
    """Compute per-course conversion: signed-in viewers who paid at most ``within`` seconds after a page view.

    Events are grouped into time slots of ``within`` seconds to avoid joining views to payments. A payment converts
    if it follows its slot's first view, or is at most ``within`` seconds after the previous slot's last view.
    """
    keys = ["courseid", "userid"]
    event_time = col("moment")
    views = extract_course_views(read_table(spark, data_dir, "access_lines")).filter(
        ~col("courseid").contains("/")
    )
    payments = (
        read_timestamped_archive_orders(spark, data_dir)
        .filter("paid")
        .dropna(subset=keys)
    )
    events = views.select(*keys, event_time, event_time.alias("viewed")).unionByName(
        payments.select(*keys, event_time, event_time.alias("bought")),
        allowMissingColumns=True,
    )
    slots = events.groupBy(*keys, floor_to(event_time, within).alias("slot")).agg(
        count("viewed").alias("views"),
        F.min("viewed").alias("first_view"),
        F.max("viewed").alias("last_view"),
        F.min("bought").alias("first_payment"),
        F.max("bought").alias("last_payment"),
    )
    previous_view = lag("last_view").over(Window.partitionBy(*keys).orderBy("slot"))
    is_converted = (col("first_view") <= col("last_payment")) | (
        col("first_payment") - previous_view <= within
    )
    viewers = (
        slots.withColumn("converted", is_converted)
        .groupBy(*keys)
        .agg(*sum_columns("views"), bool_or("converted").alias("converted"))
        .filter(col("views") > 0)
    )
    return (
        viewers.groupBy("courseid")
        .agg(
            *sum_columns("views"),
            count("userid").alias("viewers"),
            count_if("converted").alias("buyers")
        )
        .withColumn("conversion", try_divide("buyers", "viewers"))
    )


def referrer_revenue_attribution(
    spark: SparkSession, data_dir: str, within: int = WEEK, host: str = SITE_HOST
) -> DataFrame:
    """Attribute daily paid orders and revenue to the buyer's last external referrer to ``host`` (last touch)."""
    referrals = (
        read_web_requests(spark, data_dir)
        .withColumn("source", referer_host(col("referer")))
        .filter(~col("source").isin("", host))
    )
    payments = aggregate_metrics_by(
        read_timestamped_archive_orders(spark, data_dir).filter("paid"),
        "userid",
        "moment",
    )
    return (
        with_latest_event(
            payments, referrals, ["userid"], within, "line_id", ["source"]
        )
        .groupBy(
            format_date(col("moment")).alias("day"),
            coalesce("event.source", lit(NO_SOURCE)).alias("source"),
        )
        .agg(*sum_columns("success", "fee"))
    )
