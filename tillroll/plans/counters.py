"""Readback and consistency checks for the counter store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from tillroll.functions.text import extract_after_prefix
from tillroll.operators.counters import PLAIN_PREFIX, parse_hash_fields
from tillroll.operators.figures import METRIC_COLUMNS, sum_if, with_paid_ratio
from tillroll.sources.tables import read_table


def counter_hash_readback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot stored hashes to dashboard rows by day and hour (``all`` for daily totals); missing fields stay null."""
    fields = parse_hash_fields(read_table(spark, data_dir, "counter_store")).replace(
        "", "all", "hour"
    )
    aggs = [
        F.max(when(col("measure") == name, col("counter_value"))).alias(name)
        for name in METRIC_COLUMNS
    ]
    return with_paid_ratio(fields.groupBy("day", "hour").agg(*aggs))


def counter_store_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each daily total with the sum of its hourly fields and, for paid orders, the plain counter.

    If the store does not apply these increments atomically, a crash can leave them inconsistent.
    """
    counters = read_table(spark, data_dir, "counter_store")
    is_day_field = col("hour") == ""
    hash_totals = (
        parse_hash_fields(counters)
        .groupBy("day", "measure")
        .agg(
            F.max(when(is_day_field, col("counter_value"))).alias("day_value"),
            sum_if(~is_day_field, "counter_value").alias("hour_sum"),
        )
    )
    plain_counters = counters.filter(col("counter_field") == "").select(
        extract_after_prefix(col("counter_key"), PLAIN_PREFIX).alias("day"),
        lit("success").alias("measure"),
        col("counter_value").alias("plain_value"),
    )
    day_value = col("day_value")
    is_consistent = day_value.eqNullSafe(col("hour_sum")) & day_value.eqNullSafe(
        coalesce("plain_value", "day_value")
    )
    return hash_totals.join(plain_counters, ["day", "measure"], "left").withColumn(
        "consistent", is_consistent
    )
