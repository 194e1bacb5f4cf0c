"""Order-dependent operators that, unlike a plain window function, avoid shuffling a whole group to one task."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    split,
    struct,
    when,
)

from tillroll.session import materialize

# Running sums are computed in chunks of 2**CHUNK_BITS consecutive positions.
CHUNK_BITS = 16

# Ranking collects and broadcasts one row per run of equal keys, up to this limit: about 16 MB with a path as the key.
MAX_RUNS = 1 << 16

# monotonically_increasing_id() stores the row index in this many low bits, and the partition ID in the high bits.
_ROW_INDEX_BITS = 33


def top_n_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], places: int
) -> DataFrame:
    """Return the top ``places`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the window group limit in each task before the shuffle, so a large group sends only its top rows.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= places)


def with_previous_row(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``previous``: the preceding row in the group as a struct, or null for the first row.

    Rows must be unique on ``keys`` and ``order_by``. They are range-partitioned evenly regardless of group size,
    and the last row of each partition is copied into the next. Range bounds are sampled from the input, so no
    intermediate partition is empty.
    """
    sort_columns = [*keys, *order_by]
    row_struct = struct(
        *sort_columns,
        *[column for column in rows.columns if column not in sort_columns],
    )
    partitioned = materialize(
        rows.repartitionByRange(*sort_columns).withColumn(
            "_range", spark_partition_id()
        )
    )
    boundary_rows = partitioned.groupBy("_range").agg(F.max(row_struct).alias("last"))
    boundary_rows = boundary_rows.select(
        "last.*", (col("_range") + 1).alias("_range"), lit(True).alias("_lent")
    )
    return (
        partitioned.unionByName(boundary_rows, allowMissingColumns=True)
        .withColumn(
            "previous",
            lag(row_struct).over(
                Window.partitionBy("_range", *keys).orderBy(*order_by)
            ),
        )
        .filter(isnull("_lent"))
        .drop("_range", "_lent")
    )


def with_running_sums(
    rows: DataFrame, keys: Sequence[str], position: str, value_columns: Sequence[str]
) -> DataFrame:
    """Add each group's running sum ``<column>_so_far`` (including the row's position) and total ``<column>_overall``.

    ``position`` must be an integer column with few ties per group, and keys must be non-null. Running sums are
    computed within each chunk of positions and then offset by the totals of the preceding chunks.
    """
    chunk_keys = [*keys, "_chunk"]
    chunked = materialize(rows.withColumn("_chunk", shiftright(position, CHUNK_BITS)))
    group_window = Window.partitionBy(*keys)
    preceding_chunks = group_window.orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    chunk_sums = chunked.groupBy(*chunk_keys).agg(
        *[
            coalesce(F.sum(F.sum(column)).over(preceding_chunks), lit(0)).alias(
                f"{column}_so_far"
            )
            for column in value_columns
        ],
        *[
            F.sum(F.sum(column)).over(group_window).alias(f"{column}_overall")
            for column in value_columns
        ],
    )
    chunk_window = Window.partitionBy(*chunk_keys).orderBy(position)
    running_sums = {
        f"{column}_so_far": col(f"{column}_so_far") + F.sum(column).over(chunk_window)
        for column in value_columns
    }
    return chunked.join(chunk_sums, chunk_keys).withColumns(running_sums).drop("_chunk")


def value_at_rank(position: str, count: str, rank: Column) -> Column:
    """Return an aggregate for the ``rank``-th smallest value of a histogram processed by ``with_running_sums``."""
    return F.min(
        when((col(count) > 0) & (col(f"{count}_so_far") >= rank), col(position))
    )


def with_row_numbers(materialized_df: DataFrame, id_column: str) -> DataFrame:
    """Add 0-based row numbers, in partition order, to a DataFrame read directly from files.

    No rows are shuffled, and the numbering is deterministic across task retries.
    """
    return _assign_consecutive_ids(
        materialized_df.withColumn(id_column, monotonically_increasing_id()), id_column
    )


def with_ranks(
    rows: DataFrame, order_by: Sequence[str], rank_column: str, in_runs: bool = False
) -> DataFrame:
    """Add 0-based row numbers to any DataFrame in ``order_by`` order, using a distributed sort.

    Set ``in_runs`` when rows arrive in long runs of equal sort keys, such as the lines of files. Ties then keep
    their input order and only the runs are sorted, so the rows are read once and not shuffled.
    """
    ordered_df = rows if in_runs else rows.orderBy(*order_by)
    materialized_df = materialize(
        ordered_df.withColumn(rank_column, monotonically_increasing_id())
    )
    return _assign_consecutive_ids(
        materialized_df, rank_column, order_by if in_runs else ()
    )


def _assign_consecutive_ids(
    rows: DataFrame, id_column: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Convert monotonically increasing IDs to consecutive IDs, ordered by ``order_by`` first.

    Only summaries are collected: one per partition, or per run of equal sort keys within it. Falls back to a
    full sort if there are too many runs or they are interleaved.
    """
    partition_id = shiftright(id_column, _ROW_INDEX_BITS).cast("int")
    if not order_by:
        counts = dict(rows.groupBy(partition_id).count().collect())
        partition_offsets = accumulate(
            (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
        )
        offset = split(lit(",".join(map(str, partition_offsets))), ",").cast(
            "array<bigint>"
        )[partition_id]
        return rows.withColumn(
            id_column, offset + col(id_column).bitwiseAND((1 << _ROW_INDEX_BITS) - 1)
        )

    # Wrapping the keys in a struct makes the join null-safe.
    keyed = rows.withColumn("_run", struct(*order_by, partition_id.alias("_partition")))
    run_stats = keyed.groupBy("_run").agg(
        F.min(id_column), F.max(id_column), F.count("*")
    )
    runs, *stat_columns = (
        run_stats.orderBy("_run").limit(MAX_RUNS + 1).toArrow().columns
    )
    starts, ends, sizes = (column.to_numpy() for column in stat_columns)
    if len(runs) > MAX_RUNS or any(ends - starts + 1 != sizes):
        return with_ranks(rows, [*order_by, id_column], id_column)
    run_offsets = rows.sparkSession.createDataFrame(
        pa.table({"_run": runs, "_shift": sizes.cumsum() - sizes - starts})
    )
    return (
        keyed.join(broadcast(run_offsets), "_run")
        .withColumn(id_column, col(id_column) + col("_shift"))
        .select(rows.columns)
    )
