"""The counter schema read by dashboards: ``counter_key``, ``counter_field`` and ``counter_value``."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, concat, explode, lit, regexp_extract

from tillroll.functions.text import extract_after_prefix
from tillroll.operators.figures import METRIC_COLUMNS, aggregate_metrics_by, sum_columns

# Key prefixes, each followed by the day: a plain count of paid orders, and a hash of daily and hourly metrics.
PLAIN_PREFIX = "OrderCount-"
HASH_PREFIX = "OrderCount2-"

COUNTER_KEYS = ("counter_key", "counter_field")


def build_plain_counters(daily_metrics: DataFrame) -> DataFrame:
    """Convert daily metrics to one paid-order counter per day, with an empty ``counter_field``."""
    return daily_metrics.select(
        concat(lit(PLAIN_PREFIX), "day").alias("counter_key"),
        lit("").alias("counter_field"),
        col("success").alias("counter_value"),
    )


def build_hash_counters(orders: DataFrame) -> DataFrame:
    """Build one hash per day with ``total``, ``success`` and ``fee``, plus hourly fields such as ``total09``."""
    return hourly_metrics_to_hashes(aggregate_metrics_by(orders, "day", "hour"))


def hourly_metrics_to_hashes(hourly_metrics: DataFrame) -> DataFrame:
    """Convert metrics per ``day`` and ``hour`` to daily hash counters."""
    grouped = hourly_metrics.withColumn(
        "suffix", explode(array(lit(""), "hour"))
    ).groupBy("day", "suffix")
    return (
        grouped.agg(*sum_columns(*METRIC_COLUMNS))
        .unpivot(["day", "suffix"], list(METRIC_COLUMNS), "measure", "counter_value")
        .select(
            concat(lit(HASH_PREFIX), "day").alias("counter_key"),
            concat("measure", "suffix").alias("counter_field"),
            "counter_value",
        )
    )


def parse_hash_fields(counters: DataFrame) -> DataFrame:
    """Parse recognised hash fields into ``day``, ``measure``, ``hour`` (empty for daily totals) and value."""
    field_pattern = rf"(?s)\A({'|'.join(METRIC_COLUMNS)})(..)?\z"
    known_fields = counters.filter(
        col("counter_key").startswith(HASH_PREFIX)
        & col("counter_field").rlike(field_pattern)
    )
    return known_fields.select(
        extract_after_prefix(col("counter_key"), HASH_PREFIX).alias("day"),
        regexp_extract("counter_field", field_pattern, 1).alias("measure"),
        regexp_extract("counter_field", field_pattern, 2).alias("hour"),
        "counter_value",
    )
