"""Synthetic order records for demos and load tests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    floor,
    lit,
    md5,
    pmod,
    regexp_replace,
    xxhash64,
)

from tillroll.functions.moments import format_timestamp

# Each field is sampled uniformly from [0, limit).
FIELD_LIMITS = {"userid": 1000, "courseid": 500, "fee": 400, "flag": 2}


def made_up_orders(order_times: DataFrame, seed: int = 0) -> DataFrame:
    """Generate a synthetic order for each input row, which must have a unique ``number`` and an ``order_time``.

    Fields are hashed from those columns and the seed, so the output is deterministic across partitionings and retries.
    """

    def generate_field(name: str, limit: int) -> Column:
        field_hash = xxhash64("number", "order_time", lit(f"{seed}/{name}"))
        return pmod(field_hash, lit(limit)).cast("string").alias(name)

    digest = md5(concat_ws("/", "number", "order_time", lit(seed)))
    order_uuid = regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "$1-$2-4$3-8$4-$5"
    )
    fields = [generate_field(name, limit) for name, limit in FIELD_LIMITS.items()]
    return order_times.select(
        "number", "order_time", *fields, order_uuid.alias("orderid")
    )


def generate_orders(
    spark: SparkSession, count: int, start: int, per_second: float = 20.0, seed: int = 0
) -> DataFrame:
    """Generate ``count`` synthetic orders with a sequential ``number``, at a fixed rate from timestamp ``start``."""
    order_time = format_timestamp(floor(col("number") / per_second) + start)
    return made_up_orders(
        spark.range(count).toDF("number").withColumn("order_time", order_time), seed
    )
