"""Backfill and reconciliation of the real-time pipeline against the archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_and, bool_or, col, count_if, lit, when

from tillroll.functions.records import ID_COLUMNS, RECORD_COLUMNS
from tillroll.operators.counters import COUNTER_KEYS, build_hash_counters
from tillroll.operators.figures import sum_if
from tillroll.operators.orders import with_order_columns
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import SumTable, Table
from tillroll.sources.shop import read_archive_orders, read_topic_orders
from tillroll.sources.tables import read_table

_SIDES = ("archive", "topic")


def rebuild_hashes(counters: SumTable, orders: DataFrame) -> None:
    """Overwrite the entire counter hash of each day in ``orders`` in one commit, leaving other keys unchanged."""
    rebuilt = materialize(build_hash_counters(orders))
    counters.replace(
        counters.read().join(rebuilt, "counter_key", "left_anti").unionByName(rebuilt)
    )


def reconcile(
    archive_orders: DataFrame, topic_orders: DataFrame, unmatched_table: Table
) -> DataFrame:
    """Count distinct matched and unmatched records per day, and write the unmatched ones with their ``side``.

    Uses a union and group-by instead of a join, so that nulls compare as equal and records are deduplicated
    before the shuffle.
    """
    archive_records = archive_orders.select(
        *RECORD_COLUMNS, lit(True).alias("archived")
    )
    topic_records = topic_orders.select(*RECORD_COLUMNS, lit(False).alias("archived"))
    side_label = (
        when(bool_and("archived"), "archive")
        .when(~bool_or("archived"), "topic")
        .otherwise("both")
    )
    records = materialize(
        archive_records.unionByName(topic_records)
        .groupBy(*RECORD_COLUMNS)
        .agg(side_label.alias("side"))
    )
    side = col("side")
    unmatched_table.replace(records.filter(side != "both"))
    return (
        with_order_columns(records)
        .groupBy("day")
        .agg(
            count_if(side == "both").alias("in_both"),
            *[count_if(side == name).alias(f"{name}_only") for name in _SIDES],
            *[
                sum_if(side == name, "paid_amount").alias(f"{name}_only_fee")
                for name in _SIDES
            ],
        )
    )


def counter_rebuild_from_archive(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Seed the counter table from the existing counters, recompute the archived days, and return the table."""
    counters = SumTable(
        spark, target or new_scratch_path(spark, "counters"), COUNTER_KEYS
    )
    counters.seed(read_table(spark, data_dir, "counter_store"))
    rebuild_hashes(counters, read_archive_orders(spark, data_dir))
    return counters.read()


def archive_topic_reconcile(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Report the daily count and paid amount of records found only in the archive or only in the topic."""
    unmatched_table = Table(
        spark, target or new_scratch_path(spark, "one-sided-records")
    )
    return reconcile(
        read_archive_orders(spark, data_dir),
        read_topic_orders(spark, data_dir, ID_COLUMNS),
        unmatched_table,
    )
