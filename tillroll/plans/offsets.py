"""Consumer lag and audits of skipped or replayed messages for the order topic.

Each report reads the ``offset_commits`` table, or the table at the ``commits`` path, such as a running job's.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    map_from_entries,
    shiftleft,
    shiftright,
    struct,
    try_element_at,
    when,
)

from tillroll.operators.counters import hourly_metrics_to_hashes
from tillroll.operators.figures import METRIC_COLUMNS, aggregate_metrics_by
from tillroll.operators.lookup import LookupTable, join_lookup
from tillroll.operators.offsets import COUNTER_GROUP, get_latest_offsets
from tillroll.operators.ordered import with_running_sums
from tillroll.operators.orders import parse_messages, with_order_columns
from tillroll.sources.shop import read_topic_orders
from tillroll.sources.tables import read_path, read_table, table_path

_CONSUMER_KEYS = ["group_id", "partition_id"]

# Messages are aggregated in buckets of at most 2**_OFFSET_BUCKET_BITS offsets that never cross a range boundary.
_OFFSET_BUCKET_BITS = 8

# Bucket and partition totals can overflow 64 bits even when no reported sum does.
_WIDE_AMOUNT_TYPE = "decimal(20,0)"


def consumer_lag(
    spark: SparkSession, data_dir: str, commits: str | None = None
) -> DataFrame:
    """Report lag per consumer group and partition: the pending message count and oldest pending arrival time.

    Offsets have gaps, so lag is found by counting messages rather than subtracting offsets. Each message is
    compared with one offset per group during the scan, and only the counts are shuffled.
    """
    committed_offsets = LookupTable(
        get_latest_offsets(_read_commits(spark, data_dir, commits))
    )
    messages = read_table(spark, data_dir, "order_messages").select(
        "partition_id", "msg_offset", "arrived_at"
    )
    is_pending = col("msg_offset") >= col("committed_offset")
    lags = (
        committed_offsets.join(messages, ["partition_id"], "left")
        .groupBy(*_CONSUMER_KEYS, "committed_offset")
        .agg(
            (F.max("msg_offset") + 1).alias("end_offset"),
            count_if(is_pending).alias("lag_messages"),
            F.min(when(is_pending, col("arrived_at"))).alias("oldest_waiting"),
        )
    )
    # A group also gets a row for the partitions in which it has never committed.
    lag_entry = struct(
        "group_id", struct("committed_offset", "lag_messages", "oldest_waiting")
    )
    partitions = lags.groupBy("partition_id", "end_offset").agg(
        map_from_entries(collect_list(when(isnotnull("group_id"), lag_entry))).alias(
            "lags"
        )
    )
    return (
        partitions.withColumn(
            "groups", committed_offsets.table.select(collect_set("group_id")).scalar()
        )
        .withColumn("group_id", explode("groups"))
        .withColumn("lag", try_element_at("lags", col("group_id")))
        .select(
            *_CONSUMER_KEYS,
            "lag.committed_offset",
            "end_offset",
            "lag.lag_messages",
            "lag.oldest_waiting",
        )
    )


def offset_commit_audit(
    spark: SparkSession, data_dir: str, commits: str | None = None
) -> DataFrame:
    """Count the messages each consumer processed once, replayed or skipped, with the resulting revenue error.

    This avoids a range join between messages and commits. The number of commits covering an offset changes only
    at range boundaries, so the cumulative message count and revenue below each boundary are sufficient.
    """
    deltas = _compute_coverage_deltas(_read_commits(spark, data_dir, commits))
    coverage = with_running_sums(deltas, _CONSUMER_KEYS, "bound", ["step", "bounds"])
    prefix_sums = _aggregate_below_bounds(
        read_table(spark, data_dir, "order_messages"),
        deltas.select("partition_id", "bound"),
    )

    def weighted_sum(metric: str, weight_fn: Callable[[Column], Column]) -> Column:
        """Sum ``metric`` times ``weight_fn(commit_count)`` over the messages below the last boundary.

        An interval's total is the prefix sum at its end minus the prefix sum at its start. Each boundary
        therefore adds its prefix sum for the preceding interval and subtracts it for the following one.
        """
        prev_weight = weight_fn(col("step_so_far") - col("step")).cast("bigint")
        next_weight = weight_fn(col("step_so_far")).cast("bigint")
        is_last = col("bounds_so_far") == col("bounds_overall")
        return F.sum(
            col(f"{metric}_so_far")
            * (prev_weight - when(is_last, 0).otherwise(next_weight))
        ).cast("bigint")

    return (
        coverage.join(prefix_sums, ["partition_id", "bound"])
        .groupBy(*_CONSUMER_KEYS)
        .agg(
            weighted_sum("messages", lambda commit_count: commit_count == 1).alias(
                "covered_once"
            ),
            weighted_sum("messages", lambda commit_count: commit_count > 1).alias(
                "replayed"
            ),
            weighted_sum("messages", lambda commit_count: commit_count == 0).alias(
                "skipped"
            ),
            weighted_sum("worth", lambda commit_count: commit_count == 0).alias(
                "missed_fee"
            ),
            weighted_sum(
                "worth", lambda commit_count: greatest(commit_count - 1, lit(0))
            ).alias("extra_fee"),
        )
    )


def counter_corrections(
    spark: SparkSession,
    data_dir: str,
    group: str = COUNTER_GROUP,
    commits: str | None = None,
) -> DataFrame:
    """Compute the daily hash increments that correct for messages a consumer group skipped or replayed.

    Unlike a rebuild, this does not need the order archive and preserves the counts of expired messages.
    """
    deltas = _compute_coverage_deltas(
        _read_commits(spark, data_dir, commits).filter(col("group_id") == group)
    )
    orders = read_topic_orders(spark, data_dir).withColumn(
        "paid_amount", col("paid_amount").cast(_WIDE_AMOUNT_TYPE)
    )
    orders = _with_offset_bucket(
        orders.select(
            "partition_id", "msg_offset", "day", "hour", "paid", "paid_amount"
        ),
        deltas,
    )
    buckets = aggregate_metrics_by(
        orders, "partition_id", col("stretch").alias("bound"), "day", "hour"
    )
    combined = buckets.unionByName(
        deltas.drop("group_id"), allowMissingColumns=True
    ).fillna(0, ["step", "bounds"])
    is_below_last_bound = col("bounds_so_far") < col("bounds_overall")
    hourly_corrections = (
        with_running_sums(combined, ["partition_id"], "bound", ["step", "bounds"])
        .filter(isnotnull("day") & is_below_last_bound)
        .withColumn("owed", 1 - col("step_so_far"))
        .groupBy("day", "hour")
        .agg(
            *[
                F.sum(col("owed") * col(name)).cast("bigint").alias(name)
                for name in METRIC_COLUMNS
            ]
        )
    )
    return hourly_metrics_to_hashes(hourly_corrections).filter(
        col("counter_value") != 0
    )


def _read_commits(spark: SparkSession, data_dir: str, path: str | None) -> DataFrame:
    return read_path(
        spark, path or table_path(data_dir, "offset_commits"), "offset_commits"
    )


def _compute_coverage_deltas(commits: DataFrame) -> DataFrame:
    """Return each consumer's range boundaries (``bound``) and the change in covering commits at each (``step``).

    ``bounds`` is always 1, so its running sum identifies the last boundary.
    """
    range_start = struct(
        least("from_offset", "until_offset").alias("bound"), lit(1).alias("step")
    )
    range_end = struct(col("until_offset").alias("bound"), lit(-1).alias("step"))
    endpoints = commits.distinct().select(
        *_CONSUMER_KEYS, inline(array(range_start, range_end))
    )
    return endpoints.groupBy(*_CONSUMER_KEYS, "bound").agg(
        F.sum("step").alias("step"), lit(1).alias("bounds")
    )


def _with_offset_bucket(messages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Add ``stretch``, the start offset of the message's bucket. The same commits cover every offset in a bucket."""
    offset = col("msg_offset")
    blocks = bounds.groupBy(
        "partition_id", shiftright("bound", _OFFSET_BUCKET_BITS).alias("block")
    )
    blocks = blocks.agg(collect_set("bound").alias("inside"))
    with_block = messages.withColumn("block", shiftright(offset, _OFFSET_BUCKET_BITS))
    last_bound = array_max(F.filter("inside", lambda bound: bound <= offset))
    bucket_start = coalesce(last_bound, shiftleft("block", _OFFSET_BUCKET_BITS))
    return join_lookup(
        with_block, blocks, ["partition_id", "block"], "left"
    ).withColumn("stretch", bucket_start)


def _aggregate_below_bounds(messages: DataFrame, bounds: DataFrame) -> DataFrame:
    """Compute the cumulative message count and revenue below each boundary offset, per partition."""
    revenue = (
        when(isnull("reason"), col("paid_amount"))
        .otherwise(0)
        .cast(_WIDE_AMOUNT_TYPE)
        .alias("worth")
    )
    with_revenue = with_order_columns(parse_messages(messages, ids=())).select(
        "partition_id", "msg_offset", revenue
    )
    buckets = _with_offset_bucket(with_revenue, bounds).groupBy(
        "partition_id", (col("stretch") + 1).alias("bound")
    )
    totals = buckets.agg(count("*").alias("messages"), F.sum("worth").alias("worth"))
    boundary_rows = bounds.distinct().withColumns({"messages": lit(0), "worth": lit(0)})
    prefix_sums = with_running_sums(
        totals.unionByName(boundary_rows),
        ["partition_id"],
        "bound",
        ["messages", "worth"],
    )
    return prefix_sums.filter(col("messages") == 0)
