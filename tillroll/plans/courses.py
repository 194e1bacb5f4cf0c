"""Course sales metrics and market basket analysis."""

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    size,
    sort_array,
    try_divide,
    when,
)

from tillroll.functions.records import is_non_empty
from tillroll.operators.copurchase import Purchases, rank_copurchased_courses
from tillroll.operators.figures import order_metric_aggs, with_paid_ratio
from tillroll.operators.lookup import LookupTable, join_lookup
from tillroll.session import materialize
from tillroll.sources.shop import read_archive_orders


def course_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics per course, including distinct buyers and share of daily revenue.

    Orders without a course are grouped under an empty course id.
    """
    buyer_id = when(col("paid") & is_non_empty("userid"), col("userid"))
    metrics = materialize(
        read_archive_orders(spark, data_dir)
        .fillna("", "courseid")
        .groupBy("day", "courseid")
        .agg(*order_metric_aggs(), count_distinct(buyer_id).alias("buyers"))
    )
    with_daily_total = join_lookup(
        metrics, metrics.groupBy("day").agg(F.sum("fee").alias("day_fee")), ["day"]
    )
    return (
        with_paid_ratio(with_daily_total)
        .withColumn("fee_share", try_divide("fee", "day_fee"))
        .drop("day_fee")
    )


def course_copurchase_pairs(
    spark: SparkSession, data_dir: str, places: int = 5
) -> DataFrame:
    """Return the top co-purchased courses for each course. A ``lift`` of 1 means the purchases are independent."""
    purchases = Purchases(read_archive_orders(spark, data_dir))
    buyer_counts = LookupTable(purchases.courses)
    pairs = buyer_counts.join(rank_copurchased_courses(purchases, places), ["courseid"])
    rekeyed_pairs = pairs.withColumnsRenamed(
        {"courseid": "own", "buyers": "own_buyers", "other_courseid": "courseid"}
    )
    lift = (
        col("shared_buyers") / col("own_buyers") * purchases.buyer_count / col("buyers")
    )
    return (
        buyer_counts.join(rekeyed_pairs, ["courseid"])
        .select("own", "place", "courseid", "shared_buyers", lift)
        .toDF("courseid", "place", "other_courseid", "shared_buyers", "lift")
    )


def frequent_course_bundles(
    spark: SparkSession, data_dir: str, min_buyers: int = 5, one_in: int = 200
) -> DataFrame:
    """Mine frequent course itemsets with at least ``min_buyers`` buyers and support of at least ``1 / one_in``."""
    purchases = Purchases(read_archive_orders(spark, data_dir))
    min_count = max(min_buyers, -(-purchases.buyer_count // one_in))
    # Every course in a bundle must meet minimum support on its own. Pruning the rest also bounds basket size.
    frequent_courses = purchases.courses.filter(col("buyers") >= min_count)
    baskets = materialize(
        join_lookup(purchases.pairs, frequent_courses, ["courseid"])
        .groupBy("userid")
        .agg(collect_list("courseid").alias("items"))
        .filter(size("items") > 1)
    )
    basket_count = baskets.count()
    if basket_count < min_count:
        return spark.createDataFrame(
            [], "courses array<string>, course_count int, buyers bigint, support double"
        )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / basket_count,
        numPartitions=spark.sparkContext.defaultParallelism,
    )
    bundles = fp_growth.fit(baskets).freqItemsets.filter(size("items") > 1)
    return bundles.select(
        sort_array("items").alias("courses"),
        size("items").alias("course_count"),
        col("freq").alias("buyers"),
        (col("freq") / purchases.buyer_count).alias("support"),
    )
