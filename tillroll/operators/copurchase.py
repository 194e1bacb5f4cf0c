"""Course co-purchase counts, computed without enumerating the course pairs in each basket.

The counts are the product of the buyer-by-course matrix with its transpose. The matrix is partitioned into tiles
of courses and shards of buyers, and each task multiplies one block of bounded size. A user who bought the
whole catalogue is just a row of ones in each block.
"""

from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    desc,
    least,
    lit,
    pmod,
    xxhash64,
)

from tillroll.functions.records import is_non_empty
from tillroll.operators.lookup import LookupTable, join_lookup
from tillroll.operators.ordered import top_n_per_group
from tillroll.session import materialize

# Block dimensions, and the batch size in buyers for each matrix multiplication.
COURSES_PER_TILE = 512
BUYERS_PER_SHARD = 65_536
BUYERS_PER_PRODUCT = 4096


class Purchases:
    """Deduplicated user-course pairs, with buyer counts per course and the distinct buyer and course counts."""

    def __init__(self, orders: DataFrame):
        self.pairs = materialize(get_distinct_purchases(orders))
        self.courses = materialize(
            self.pairs.groupBy("courseid").agg(count("*").alias("buyers"))
        )
        self.course_counts = self.courses.withColumnRenamed("buyers", "count")
        self.buyer_count = self.pairs.select("userid").distinct().count()
        self.course_count = self.courses.count()


def get_distinct_purchases(orders: DataFrame) -> DataFrame:
    """Return the distinct (``userid``, ``courseid``) pairs of paid orders where both are non-empty."""
    paid_orders = orders.filter(
        col("paid") & is_non_empty("userid") & is_non_empty("courseid")
    )
    return paid_orders.select("userid", "courseid").distinct()


def rank_copurchased_courses(purchases: Purchases, places: int) -> DataFrame:
    """Return the top ``other_courseid`` values per ``courseid`` by ``shared_buyers``, with the rank in ``place``."""
    num_tiles = max(1, ceil(purchases.course_count / COURSES_PER_TILE))
    tile = pmod(xxhash64("courseid"), lit(num_tiles)).alias("tile")
    shard_counts = purchases.courses.groupBy(tile).agg(
        F.ceil(F.sum("buyers") / BUYERS_PER_SHARD).alias("shards")
    )
    baskets = purchases.pairs.groupBy("userid", tile).agg(
        collect_list("courseid").alias("courses")
    )
    baskets = join_lookup(baskets, shard_counts, ["tile"]).select(
        "userid", "tile", "shards", "courses"
    )
    basket_lookup = LookupTable(
        baskets.toDF("userid", "other_tile", "other_shards", "other_courses")
    )
    # The self-join is quadratic in a user's tile count, so a user who bought everything is salted across many tasks.
    tile_pair_counts = basket_lookup.table.groupBy("userid").agg(
        (count("*") * count("*")).alias("count")
    )
    blocks = (
        basket_lookup.join(
            basket_lookup.table.toDF(*baskets.columns),
            ["userid"],
            counts=tile_pair_counts,
        )
        .withColumn("shards", least("shards", "other_shards"))
        .withColumn("shard", pmod(xxhash64("userid"), "shards"))
        .drop("userid", "other_shards")
    )
    copurchase_counts = (
        blocks.groupBy("tile", "other_tile", "shard")
        .applyInArrow(
            _make_block_multiplier(places),
            "courseid string, other_courseid string, shared_buyers bigint",
        )
        .groupBy("courseid", "other_courseid")
        .agg(F.sum("shared_buyers").alias("shared_buyers"))
    )
    return top_n_per_group(
        copurchase_counts,
        ["courseid"],
        [desc("shared_buyers"), "other_courseid"],
        places,
    )


def _make_block_multiplier(places: int):
    """Build the Arrow UDF. It is nested so that it is pickled by value and executors need not import this package."""

    def to_indicator_matrix(baskets: pa.Array, courses: pa.Array) -> np.ndarray:
        matrix = np.zeros((len(baskets), len(courses)), np.float32)
        matrix[
            pc.list_parent_indices(baskets),
            pc.index_in(pc.list_flatten(baskets), courses),
        ] = 1
        return matrix

    def multiply_block(block: pa.Table) -> pa.Table:
        courses, other_courses = [
            pc.list_flatten(block[column]).unique().sort()
            for column in ("courses", "other_courses")
        ]
        counts = np.zeros((len(courses), len(other_courses)), np.int64)
        for batch in block.to_batches(BUYERS_PER_PRODUCT):
            product = to_indicator_matrix(
                batch["courses"], courses
            ).T @ to_indicator_matrix(batch["other_courses"], other_courses)
            counts += product.astype(np.int64)
        if block["tile"][0] == block["other_tile"][0]:
            np.fill_diagonal(counts, 0)
        if block["shards"][0].as_py() == 1:
            # With a single shard the counts are final, so only a row's top N can be in the course's overall top N.
            np.put_along_axis(
                counts,
                np.argsort(-counts, axis=1, kind="stable")[:, places:],
                0,
                axis=1,
            )
        row_indices, col_indices = counts.nonzero()
        arrays = [
            courses.take(row_indices),
            other_courses.take(col_indices),
            counts[row_indices, col_indices],
        ]
        return pa.table(arrays, names=["courseid", "other_courseid", "shared_buyers"])

    return multiply_block
