"""Order record fields, JSON serialization and validation rules."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    length,
    lit,
    octet_length,
    struct,
    to_json,
    when,
)

from tillroll.functions.moments import MINUTE_CHARS

# Order record column -> JSON field name, in serialization order.
JSON_NAMES = {
    "order_time": "time",
    "userid": "userid",
    "courseid": "courseid",
    "fee": "fee",
    "flag": "flag",
    "orderid": "orderid",
}
RECORD_COLUMNS = tuple(JSON_NAMES)
ID_COLUMNS = ("userid", "courseid", "orderid")
PAID_FLAG = "1"


def record_json() -> Column:
    """Serialize the record columns as a compact JSON object, omitting null fields."""
    fields = [col(column).alias(json_name) for column, json_name in JSON_NAMES.items()]
    return to_json(struct(*fields), {"ignoreNullFields": "true"})


def record_key() -> Column:
    """Build a string key that two records share if and only if all their fields are equal (null-safe).

    Field lengths are appended to make field boundaries unambiguous. The order ID comes first so that keys sort fast.
    """
    columns = RECORD_COLUMNS[::-1]
    return concat_ws(
        ",", *columns, *[coalesce(octet_length(column), lit(-1)) for column in columns]
    )


def has_valid_time(min_time_length: int = MINUTE_CHARS) -> Column:
    """Check whether ``order_time`` is long enough to derive time buckets. Its content is not validated."""
    return length("order_time") >= min_time_length


def has_valid_fee() -> Column:
    """Check whether ``fee`` is a 64-bit integer. A cast alone would also accept whitespace-padded numbers."""
    fee = col("fee")
    return fee.rlike(r"\A[+-]?[0-9]++\z") & fee.try_cast("bigint").isNotNull()


def first_invalid_field(min_time_length: int = MINUTE_CHARS) -> Column:
    """Return the name of the first invalid field (``time`` or ``fee``), or null for a valid record."""
    return when(
        has_valid_time(min_time_length), when(has_valid_fee(), None).otherwise("fee")
    ).otherwise("time")


def is_non_empty(column: str) -> Column:
    """Return a filter predicate that matches IDs that are neither null nor empty."""
    return col(column) != ""
