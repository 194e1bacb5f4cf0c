"""Offset lookups and predicates for a partitioned topic."""

import json
import operator
from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, from_json, get, lit, pmod, struct

# The consumer group that updates the counters.
COUNTER_GROUP = "order_counters"

# Each comparison is evaluated per message, and too many make the generated method too large for the JVM to compile.
_MAX_PUSHDOWN_TERMS = 12


def get_latest_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and partition. After a rewind it is not the highest."""
    latest_commit = F.max(struct("committed_at", "until_offset"))
    return commits.groupBy("group_id", "partition_id").agg(
        latest_commit["until_offset"].alias("committed_offset")
    )


def lookup_partition_offset(offsets: Mapping[int, int]) -> Column:
    """Look up the offset for a row's ``partition_id``, returning null if there is none.

    Spark map lookups are linear scans, so this builds a hash table in which each row scans only one bucket.
    """
    offsets = {
        partition_id: offset
        for partition_id, offset in offsets.items()
        if partition_id is not None
    }
    num_buckets = max(
        range(len(offsets) + 1, len(offsets) + 9),
        key=lambda size: len({partition_id % size for partition_id in offsets}),
    )
    buckets = [{"partitions": [], "offsets": []} for _ in range(num_buckets)]
    for partition_id, offset in offsets.items():
        buckets[partition_id % num_buckets]["partitions"].append(partition_id)
        buckets[partition_id % num_buckets]["offsets"].append(offset)
    hash_table = from_json(
        lit(json.dumps(buckets)),
        "array<struct<partitions: array<bigint>, offsets: array<bigint>>>",
    )
    bucket = get(hash_table, pmod("partition_id", lit(num_buckets)).cast("int"))
    return get(
        bucket["offsets"],
        array_position(bucket["partitions"], col("partition_id")).cast("int") - 1,
    )


def is_below_offset(offsets: Mapping[int, int]) -> Column:
    """Check whether a message's partition is in ``offsets`` and the message is below that offset."""
    return _build_offset_predicate(offsets, operator.lt)


def has_reached_offset(offsets: Mapping[int, int]) -> Column:
    """Check whether a message's partition is in ``offsets`` and the message is at or above that offset."""
    return _build_offset_predicate(offsets, operator.ge)


def _build_offset_predicate(
    offsets: Mapping[int, int], compare: Callable[[Column, Column | int], Column]
) -> Column:
    """Build comparisons that push down to a Parquet scan, or a single lookup if there are too many partitions."""
    msg_offset = col("msg_offset")
    if len(offsets) > _MAX_PUSHDOWN_TERMS:
        target_offset = lookup_partition_offset(offsets)
        return target_offset.isNotNull() & compare(msg_offset, target_offset)
    predicates = [
        (col("partition_id") == partition_id) & compare(msg_offset, offset)
        for partition_id, offset in offsets.items()
    ]
    return reduce(operator.or_, predicates, lit(False))
