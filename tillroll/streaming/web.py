"""Streaming jobs for the web access log."""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    exists,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from tillroll.functions.moments import MINUTE, MINUTE_CHARS, floor_to, format_timestamp
from tillroll.functions.records import is_non_empty
from tillroll.operators.orders import filter_timestamped_orders
from tillroll.operators.requests import extract_course_views, parse_lines
from tillroll.session import new_scratch_path
from tillroll.sinks.table import KeyedTable, SumTable
from tillroll.sources.tables import stream_table
from tillroll.streaming.job import StreamJob, observe_message_counts

log = logging.getLogger(__name__)

_USER_COURSE_KEYS = ["userid", "courseid"]


class WebTraffic(StreamJob):
    """Aggregates requests, errors and bytes sent per UTC minute. Malformed lines are counted under a null minute."""

    reuses_batch = False

    def __init__(self, spark: SparkSession, store: str):
        super().__init__(spark, store)
        self.minutes = SumTable(spark, f"{self.store}/minutes", ["minute"])

    def prepare(self, access_lines: DataFrame) -> DataFrame:
        return parse_lines(access_lines).select(
            floor_to(col("moment"), MINUTE).alias("minute"), "status", "bytes"
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        minute_metrics = batch.groupBy("minute").agg(
            count("*").alias("requests"),
            count_if(col("status").between(400, 499)).alias("client_errors"),
            count_if(col("status").between(500, 599)).alias("server_errors"),
            F.sum(coalesce("bytes", lit(0))).alias("bytes"),
        )
        self.minutes.append(minute_metrics, batch_id)

    def unreadable_lines(self) -> int:
        malformed_metrics = self.minutes.read().filter(isnull("minute")).first()
        return malformed_metrics.requests if malformed_metrics else 0

    def result(self) -> DataFrame:
        return (
            self.minutes.read()
            .filter(isnotnull("minute"))
            .select(
                format_timestamp(col("minute"), MINUTE_CHARS).alias("minute_start"), "*"
            )
            .withColumn("error_ratio", col("server_errors") / col("requests"))
            .drop("minute")
        )


class ViewMatches(StreamJob):
    """Attributes each paid order to the user's latest view of the course page in the preceding ``horizon`` seconds.

    State is keyed by user, course and time bucket of ``horizon`` seconds, and holds the bucket's payments and their
    candidate views. Each micro-batch reprocesses only the buckets it updates, so either stream may arrive first
    or arbitrarily late. A stream-stream join would instead pair every candidate view with every payment.
    """

    output_mode = "update"
    keeps_state = True
    needs_moment = True
    fixed_settings = ("horizon",)

    def __init__(self, spark: SparkSession, store: str, horizon: int = 30 * MINUTE):
        super().__init__(spark, store)
        self.horizon = horizon
        self.matches = KeyedTable(
            spark, f"{self.store}/matches", ["partition_id", "msg_offset"]
        )

    def prepare(self, messages: DataFrame, access_lines: DataFrame) -> DataFrame:
        bucket_start = floor_to(col("moment"), self.horizon)
        paid_orders = filter_timestamped_orders(
            observe_message_counts(self._parsed(messages, _USER_COURSE_KEYS))
        ).filter("paid")
        payments = paid_orders.select(
            *_USER_COURSE_KEYS,
            "moment",
            "partition_id",
            "msg_offset",
            "amount",
            bucket_start.alias("stretch"),
        )
        candidate_bucket = explode(
            array(bucket_start, bucket_start + self.horizon)
        ).alias("stretch")
        views = extract_course_views(access_lines).select(
            *_USER_COURSE_KEYS, "moment", "line_id", candidate_bucket
        )
        return (
            payments.unionByName(views, allowMissingColumns=True)
            .filter(is_non_empty("userid") & is_non_empty("courseid"))
            .groupBy(*_USER_COURSE_KEYS, "stretch")
            .agg(
                collect_list(
                    struct("moment", "line_id", "partition_id", "msg_offset", "amount")
                ).alias("events")
            )
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        has_payment_and_view = exists("events.line_id", isnull) & exists(
            "events.line_id", isnotnull
        )
        cumulative_window = Window.partitionBy(*_USER_COURSE_KEYS, "stretch").orderBy(
            "moment"
        )
        matches = (
            batch.filter(has_payment_and_view)
            .select(*_USER_COURSE_KEYS, "stretch", inline("events"))
            .withColumn(
                "view",
                F.max(when(isnotnull("line_id"), struct("moment", "line_id"))).over(
                    cumulative_window
                ),
            )
            .withColumns(
                {
                    "fee": col("amount"),
                    "gap_seconds": col("moment") - col("view.moment"),
                }
            )
            .filter(isnull("line_id") & (col("gap_seconds") <= self.horizon))
            .select(
                "partition_id",
                "msg_offset",
                *_USER_COURSE_KEYS,
                "fee",
                "view.line_id",
                "gap_seconds",
            )
        )
        self.matches.upsert(matches, batch_id)

    def result(self) -> DataFrame:
        return self.matches.read()


def stream_access_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full access log, log the malformed line count and return per-minute traffic metrics."""
    job = WebTraffic(spark, new_scratch_path(spark, "web-traffic")).catch_up(
        stream_table(spark, data_dir, "access_lines")
    )
    log.info("%d access-log lines were unreadable", job.unreadable_lines())
    return job.result()


def stream_view_to_order_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the full topic and return paid orders placed within 30 minutes after a view of their course page."""
    job = ViewMatches(spark, new_scratch_path(spark, "view-matches"))
    messages = stream_table(spark, data_dir, "order_messages")
    return job.catch_up(
        messages, stream_table(spark, data_dir, "access_lines")
    ).result()
