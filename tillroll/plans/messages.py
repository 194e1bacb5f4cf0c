"""Message parsing, profiling and late-arrival reports for the order topic."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    map_entries,
    map_keys,
    octet_length,
    reverse,
    size,
    struct,
    when,
    zeroifnull,
)

from tillroll.functions.json_text import parse_with_sentinel, extract_single_object
from tillroll.functions.moments import (
    DAY,
    HOUR,
    MINUTE,
    WEEK,
    arrival_timestamp,
    format_date,
    floor_to,
)
from tillroll.functions.records import JSON_NAMES, RECORD_COLUMNS
from tillroll.operators.columns import with_pushdown_barrier
from tillroll.operators.figures import (
    METRIC_COLUMNS,
    aggregate_metrics_by,
    sum_if,
    sum_columns,
)
from tillroll.operators.ordered import value_at_rank, with_running_sums
from tillroll.operators.orders import parse_messages
from tillroll.sources.shop import read_topic_orders, read_timestamped_topic_orders
from tillroll.sources.tables import read_table

CANDIDATE_GRACE_PERIODS = (0, 5, MINUTE, 10 * MINUTE, HOUR, DAY, WEEK)


def order_log_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each message into six unvalidated string fields, all null unless it is a single JSON object."""
    messages = read_table(spark, data_dir, "order_messages")
    return parse_messages(messages).select(
        "partition_id", "msg_offset", *RECORD_COLUMNS
    )


def order_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one fact row per valid message, with the additive measures behind all order metrics."""
    return read_topic_orders(spark, data_dir).select(
        "partition_id",
        "msg_offset",
        "day",
        "hour",
        "minute",
        lit(1).cast("bigint").alias("total"),
        col("paid").cast("bigint").alias("success"),
        col("paid_amount").alias("fee"),
    )


def message_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile top-level message fields by frequency and first and last arrival, to detect schema drift."""
    messages = read_table(spark, data_dir, "order_messages")
    payload = col("msg_value")
    parsed = with_pushdown_barrier(
        messages, items=parse_with_sentinel(payload, payload, "map<string,string>")
    )
    objects = parsed.withColumn("fields", extract_single_object(col("items"), payload))
    fields = objects.select(
        "arrived_at",
        inline(_deduplicate_map_entries(col("fields"))).alias("field_name", "value"),
    )
    return fields.groupBy("field_name").agg(
        col("field_name").isin(*JSON_NAMES.values()).alias("declared"),
        count("*").alias("messages"),
        count_if(isnull("value")).alias("null_values"),
        count_if(col("value") == "").alias("empty_values"),
        F.min("arrived_at").alias("first_seen"),
        F.max("arrived_at").alias("last_seen"),
    )


def _deduplicate_map_entries(map_col: Column) -> Column:
    """Return the last map entry for each key, since ``from_json`` preserves duplicate keys."""
    keys = map_keys(map_col)
    entries = map_entries(map_col)
    deduplicated = F.filter(
        entries,
        lambda entry, index: array_position(reverse(keys), entry["key"])
        == size(keys) - index,
    )
    return when(size(array_distinct(keys)) == size(keys), entries).otherwise(
        deduplicated
    )


def arrival_delay_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile message delay in seconds per arrival day, to help choose a window grace period.

    Percentiles are exact, computed from a histogram of the delays.
    """
    orders = read_timestamped_topic_orders(spark, data_dir)
    arrived_at = arrival_timestamp()
    histogram = orders.groupBy(
        format_date(arrived_at).alias("arrival_day"),
        (arrived_at - col("moment")).alias("delay"),
    )
    delay = col("delay")

    def percentile(percent: int) -> Column:
        return value_at_rank(
            "delay", "count", expr(f"(count_overall * {percent} + 99) div 100")
        )

    return (
        with_running_sums(histogram.count(), ["arrival_day"], "delay", ["count"])
        .groupBy("arrival_day")
        .agg(
            F.sum("count").alias("messages"),
            sum_if(delay < 0, "count").alias("early"),
            sum_if(delay > 5, "count").alias("over_5s"),
            sum_if(delay > 10 * MINUTE, "count").alias("over_10min"),
            sum_if(delay > DAY, "count").alias("over_1day"),
            percentile(50).alias("p50_delay"),
            percentile(99).alias("p99_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def late_day_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order day's cumulative metrics as of the end of every day on which its messages arrived."""
    arrivals = aggregate_metrics_by(
        read_topic_orders(spark, data_dir),
        "day",
        format_date(arrival_timestamp()).alias("arrival_day"),
    )
    window = Window.partitionBy("day").orderBy("arrival_day")
    return arrivals.select(
        "day",
        "arrival_day",
        col("total").alias("added"),
        *[F.sum(name).over(window).alias(name) for name in METRIC_COLUMNS],
    )


def late_loss_by_grace(
    spark: SparkSession,
    data_dir: str,
    length: int = 10 * MINUTE,
    graces: Sequence[int] = CANDIDATE_GRACE_PERIODS,
) -> DataFrame:
    """Measure the late data that tumbling windows would drop under each candidate grace period (in seconds)."""
    window_start = floor_to(col("moment"), length)

    def build_loss_metrics(grace: int) -> Column:
        is_late = arrival_timestamp() >= window_start + length + grace
        return struct(
            lit(grace).alias("grace"),
            count_if(is_late).alias("late"),
            sum_if(is_late, "paid_amount").alias("late_fee"),
        )

    losses = array(*map(build_loss_metrics, sorted(set(graces))))
    return (
        read_timestamped_topic_orders(spark, data_dir)
        .groupBy(window_start)
        .agg(count("*").alias("messages"), losses.alias("losses"))
        .select("messages", inline("losses"))
        .groupBy("grace")
        .agg(
            *sum_columns("late", "late_fee"),
            (F.sum("late") / F.sum("messages")).alias("late_share"),
            count_if(col("late") > 0).alias("incomplete_windows"),
        )
    )


def topic_peak_batches(
    spark: SparkSession, data_dir: str, batch_seconds: int = 5
) -> DataFrame:
    """Report volume and peak batch size per arrival day, including invalid messages, for consumer sizing."""
    batches = (
        read_table(spark, data_dir, "order_messages")
        .groupBy(floor_to(arrival_timestamp(), batch_seconds).alias("start"))
        .agg(
            count("*").alias("messages"),
            F.sum(zeroifnull(octet_length("msg_value"))).alias("value_bytes"),
        )
    )
    return batches.groupBy(format_date(col("start")).alias("arrival_day")).agg(
        *sum_columns("messages", "value_bytes"),
        count("*").alias("batches"),
        F.max("messages").alias("peak_messages"),
        F.max("value_bytes").alias("peak_bytes"),
    )
