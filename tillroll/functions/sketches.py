"""Mergeable sketches for approximate distinct counts."""

from pyspark.sql import Column
from pyspark.sql.functions import hll_sketch_agg

# 2**14 buckets take at most 16 KB and give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch."""
    return hll_sketch_agg(value, DISTINCT_SKETCH_BITS)
