"""Strict topic load in which each unit (one partition and arrival hour) is loaded or rejected as a whole."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, when

from tillroll.functions.moments import (
    HOUR,
    HOUR_CHARS,
    arrival_timestamp,
    floor_to,
    format_timestamp,
)
from tillroll.functions.records import RECORD_COLUMNS
from tillroll.operators.lookup import join_lookup
from tillroll.operators.orders import parse_messages
from tillroll.session import materialize, new_scratch_path
from tillroll.sinks.table import Table
from tillroll.sources.tables import read_table

_UNIT_KEYS = ["partition_id", "arrival_hour"]


def load_valid_units(messages: DataFrame, target: str) -> DataFrame:
    """Overwrite ``<target>/records`` with the records of fully valid units, and return a report on all units.

    Every unit is validated before anything is written. Only the failed units are joined back to the messages,
    so a valid topic is not shuffled regardless of its size. ``loaded`` is counted from the written table.
    """
    messages = messages.withColumn("hour", floor_to(arrival_timestamp(), HOUR))
    arrival_hour = format_timestamp(col("hour"), HOUR_CHARS)
    unit_stats = materialize(
        parse_messages(messages, ids=())
        .groupBy("partition_id", "hour")
        .agg(
            arrival_hour.alias("arrival_hour"),
            count("*").alias("messages"),
            count("reason").alias("bad"),
            F.min(when(isnotnull("reason"), col("msg_offset"))).alias(
                "first_bad_offset"
            ),
        )
    )
    failed_units = unit_stats.filter(col("bad") > 0).select("partition_id", "hour")
    accepted = join_lookup(
        messages, failed_units, failed_units.columns, "left_anti"
    ).withColumn("arrival_hour", arrival_hour)
    records_table = Table(messages.sparkSession, f"{target}/records")
    records_table.replace(
        parse_messages(accepted).select(*_UNIT_KEYS, "msg_offset", *RECORD_COLUMNS)
    )
    loaded_counts = (
        records_table.read().groupBy(*_UNIT_KEYS).agg(count("*").alias("loaded"))
    )
    return (
        unit_stats.drop("hour")
        .join(loaded_counts, _UNIT_KEYS, "left")
        .fillna(0, "loaded")
    )


def strict_order_load(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Run a strict load of the whole topic and return each unit's row counts and first invalid offset."""
    return load_valid_units(
        read_table(spark, data_dir, "order_messages"),
        target or new_scratch_path(spark, "strict-load"),
    )
