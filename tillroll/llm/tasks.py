"""Helpers for running numpy code in Spark tasks: size-bounded text blocks and exact array sums across partitions."""

from collections.abc import Callable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from tillroll.llm.corpus import plain_text
from tillroll.session import ship_library

# Arrays derived from a block of this size fit in the CPU cache.
BLOCK_BYTES = 1 << 18

# Every text counts as at least this many bytes in a block, which also bounds arrays with one row per text.
_MIN_ROW_BYTES = 2048

# Arrays are reshaped into tables with this many numeric columns for aggregation.
_SUM_COLUMNS = 32

Batches = Iterator[pa.RecordBatch]


def iter_block_slices(
    values: pa.Array, max_bytes: int = BLOCK_BYTES
) -> Iterator[slice]:
    """Yield slices of at most ``max_bytes`` over non-null strings or binaries. A larger value gets its own slice."""
    sizes = np.maximum(pc.binary_length(values).to_numpy(), _MIN_ROW_BYTES)
    byte_offsets = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    start = 0
    while start < len(values):
        max_end = (
            int(np.searchsorted(byte_offsets, byte_offsets[start] + max_bytes, "right"))
            - 1
        )
        end = max(max_end, start + 1)
        yield slice(start, end)
        start = end


def make_arrow_udf(
    func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF and ship this package to the executors so that ``func`` can use it."""
    ship_library(SparkSession.active())

    def apply(*columns: pa.Array) -> pa.Array:
        return func(*columns)

    return arrow_udf(apply, return_type)


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    text: Column | str,
    return_type: str,
    block_bytes: int = BLOCK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in blocks of whole texts. Null is treated as empty."""

    def apply_by_block(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[block]) for block in iter_block_slices(texts, block_bytes)]
        )

    return make_arrow_udf(apply_by_block, return_type)(plain_text(text))


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow`` after shipping this package to the executors."""
    ship_library(df.sparkSession)
    return df.mapInArrow(func, schema)


def sum_partition_arrays(
    df: DataFrame, func: Callable[[Batches], np.ndarray], shape: tuple[int, ...]
) -> np.ndarray:
    """Return the element-wise sum of the integer arrays that ``func`` computes for each partition of ``df``.

    The aggregation runs on the executors, so the driver collects one array regardless of the partition count.
    Integer arithmetic makes the result independent of the order in which tasks finish.
    """
    size = prod(shape)
    num_rows = ceil(size / _SUM_COLUMNS)
    names = ["line", *(f"value{index}" for index in range(_SUM_COLUMNS))]

    def aggregate_partition(batches: Batches) -> Batches:
        table = np.zeros((num_rows, _SUM_COLUMNS), np.int64)
        table.ravel()[:size] = func(batches).ravel()
        row_indices = np.flatnonzero(table.any(axis=1))
        yield pa.record_batch([row_indices, *table[row_indices].T], names=names)

    partials = map_batches(
        df, aggregate_partition, ", ".join(f"{name} bigint" for name in names)
    )
    row_indices, *sums = (
        column.to_numpy()
        for column in partials.groupBy("line").sum(*names[1:]).toArrow().columns
    )
    total = np.zeros((num_rows, _SUM_COLUMNS), np.int64)
    total[row_indices] = np.column_stack(sums)
    return total.ravel()[:size].reshape(shape)
