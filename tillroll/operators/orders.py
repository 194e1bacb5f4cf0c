"""Parse raw messages and stored records into validated orders. All operators support batch and streaming input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnotnull, substring, when

from tillroll.functions.json_text import (
    is_plain_object,
    parse_with_sentinel,
    extract_plain_field,
    extract_single_object,
    preserve_nested_json,
    quote_lossy_numbers,
)
from tillroll.functions.moments import MINUTE_CHARS, order_moment
from tillroll.functions.records import (
    ID_COLUMNS,
    JSON_NAMES,
    PAID_FLAG,
    has_valid_fee,
    has_valid_time,
    first_invalid_field,
)
from tillroll.operators.columns import with_pushdown_barrier


def parse_messages(
    messages: DataFrame,
    ids: Sequence[str] = ID_COLUMNS,
    min_time_length: int = MINUTE_CHARS,
    text_column: str = "msg_value",
) -> DataFrame:
    """Parse each message into string columns and add a rejection ``reason`` (null for valid messages).

    ``order_time``, ``fee`` and ``flag`` are always parsed, but ID fields only if listed in ``ids``, because
    Spark does not prune the JSON schema automatically. The reasons are ``null``, ``json``, ``time`` and ``fee``.
    """
    json_names = {
        column: name
        for column, name in JSON_NAMES.items()
        if column in ids or column not in ID_COLUMNS
    }
    schema = (
        "struct<" + ",".join(f"{name}:string" for name in json_names.values()) + ">"
    )
    text = col(text_column)
    plain_json = col("_plain")
    parsed = col("_parsed")
    parsed_messages = (
        messages.withColumn("_plain", when(is_plain_object(text), text))
        .withColumn(
            "_parsed",
            when(
                plain_json.isNull(),
                parse_with_sentinel(quote_lossy_numbers(text), text, schema),
            ),
        )
        .withColumn("_parsed", extract_single_object(parsed, text))
    )
    fields = {
        column: coalesce(
            extract_plain_field(plain_json, name),
            preserve_nested_json(parsed[name], text, name),
        )
        for column, name in json_names.items()
    }
    reason = (
        when(text.isNull(), "null")
        .when(col("_unread"), "json")
        .otherwise(first_invalid_field(min_time_length))
    )
    return (
        with_pushdown_barrier(
            parsed_messages, **fields, _unread=plain_json.isNull() & parsed.isNull()
        )
        .withColumn("reason", reason)
        .drop("_plain", "_parsed", "_unread")
    )


def with_order_columns(records: DataFrame) -> DataFrame:
    """Add the metric inputs: ``day``, ``hour``, ``minute``, ``amount``, ``paid`` and ``paid_amount``.

    Time buckets are fixed-position substrings of ``order_time``, so an invalid date gets its own bucket.
    """
    amount = col("fee").try_cast("bigint")
    is_paid = col("flag").eqNullSafe(PAID_FLAG)
    return records.withColumns(
        {
            "day": substring("order_time", 1, 8),
            "hour": substring("order_time", 9, 2),
            "minute": substring("order_time", 11, 2),
            "amount": amount,
            "paid": is_paid,
            "paid_amount": when(is_paid, amount).otherwise(0),
        }
    )


def filter_valid_orders(
    records: DataFrame, min_time_length: int = MINUTE_CHARS
) -> DataFrame:
    """Keep records with an integer fee and a time of at least ``min_time_length`` characters; add order columns."""
    return with_order_columns(
        records.filter(has_valid_time(min_time_length) & has_valid_fee())
    )


def with_event_time(records: DataFrame) -> DataFrame:
    """Add ``moment``: the order time in epoch seconds, or null if it is not a valid timestamp."""
    return with_pushdown_barrier(records, moment=order_moment(col("order_time")))


def validate_event_time(records: DataFrame) -> DataFrame:
    """Set ``reason`` to ``moment`` for otherwise valid records whose order time is not a valid timestamp."""
    is_invalid_time = order_moment(col("order_time")).isNull()
    return records.withColumn(
        "reason", coalesce("reason", when(is_invalid_time, "moment"))
    )


def filter_timestamped_orders(records: DataFrame) -> DataFrame:
    """Keep records with a valid fee and event time, adding ``moment`` and the order columns."""
    return with_order_columns(
        with_event_time(records.filter(has_valid_fee())).filter(isnotnull("moment"))
    )


def order_milestone_aggs() -> list[Column]:
    """Return aggregates over an order's timestamped records: ``placed_at`` and ``paid_at`` (null if unpaid)."""
    return [
        F.min("moment").alias("placed_at"),
        F.min(when(col("paid"), col("moment"))).alias("paid_at"),
    ]


def order_details(records: DataFrame) -> DataFrame:
    """Convert valid records to typed detail rows; ``fee`` is the numeric amount regardless of payment status."""
    return with_order_columns(records).select(
        "day", "order_time", *ID_COLUMNS, col("amount").alias("fee"), "paid"
    )
