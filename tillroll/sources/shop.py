"""Readers for the validated orders and requests used by most reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillroll.functions.moments import MINUTE_CHARS
from tillroll.operators.orders import (
    filter_valid_orders,
    parse_messages,
    filter_timestamped_orders,
)
from tillroll.operators.requests import parse_valid_requests
from tillroll.sources.tables import read_table


def read_archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid orders from the archive."""
    return filter_valid_orders(read_table(spark, data_dir, "order_archive"))


def read_timestamped_archive_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid orders with a parseable timestamp from the archive."""
    return filter_timestamped_orders(read_table(spark, data_dir, "order_archive"))


def read_topic_orders(
    spark: SparkSession,
    data_dir: str,
    id_columns: Sequence[str] = (),
    time_chars: int = MINUTE_CHARS,
) -> DataFrame:
    """Read all valid orders from the topic, including the given ``id_columns``."""
    return filter_valid_orders(
        parse_messages(read_table(spark, data_dir, "order_messages"), id_columns),
        time_chars,
    )


def read_timestamped_topic_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid orders with a parseable timestamp from the topic, omitting the id columns."""
    return filter_timestamped_orders(
        parse_messages(read_table(spark, data_dir, "order_messages"), ids=())
    )


def read_web_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the valid requests from the access log."""
    return parse_valid_requests(read_table(spark, data_dir, "access_lines"))
