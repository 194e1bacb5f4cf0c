"""Recommend courses to buyers using collaborative filtering."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    desc,
    lit,
)

from tillroll.functions.moments import format_timestamp
from tillroll.models.training import (
    DEFAULT_TEST_FROM,
    parse_utc_midnight,
    report_metrics,
    new_run_folder,
)
from tillroll.operators.copurchase import Purchases, get_distinct_purchases
from tillroll.operators.lookup import join_lookup
from tillroll.operators.ordered import top_n_per_group, with_ranks
from tillroll.session import materialize
from tillroll.sources.shop import read_timestamped_archive_orders

# Low rank and strong regularisation, because most buyers have only a few courses.
ALS_SETTINGS = {"rank": 16, "regParam": 2.0, "alpha": 10.0, "maxIter": 6, "seed": 0}

# Limits on the courses sent to tasks per catalogue block, and on the scores a task holds in memory at once.
COURSES_PER_BLOCK = 50_000
MAX_SCORES_PER_BATCH = 1 << 22

_USER_COURSE_KEYS = ["userid", "courseid"]


@dataclass(frozen=True)
class Recommender:
    """Matrix factorisation for implicit feedback (Hu, Koren and Volinsky, 2008), trained on all purchases.

    Scores are dot products of course and buyer ``factors``. ``number`` indexes course ids in code point order.
    """

    buyers: DataFrame
    courses: DataFrame

    @classmethod
    def fit(cls, purchases: Purchases) -> Self:
        if not purchases.course_count:
            return cls.best_sellers(purchases, purchases.pairs)
        buyers = with_ranks(
            purchases.pairs.select("userid").distinct(), ["userid"], "buyer"
        )
        courses = with_ranks(
            purchases.courses.select("courseid"), ["courseid"], "number"
        )
        interactions = join_lookup(
            purchases.pairs, courses, ["courseid"], counts=purchases.course_counts
        ).join(buyers, "userid")
        num_blocks = purchases.pairs.sparkSession.sparkContext.defaultParallelism
        estimator = ALS(
            userCol="buyer", itemCol="number", implicitPrefs=True, **ALS_SETTINGS
        )
        model = estimator.setNumBlocks(num_blocks).fit(
            interactions.withColumn("rating", lit(1))
        )
        return cls(
            buyers.join(model.userFactors.toDF("buyer", "factors"), "buyer").drop(
                "buyer"
            ),
            courses.join(model.itemFactors.toDF("number", "factors"), "number"),
        )

    @classmethod
    def best_sellers(cls, purchases: Purchases, buyers: DataFrame) -> Self:
        """Build a popularity baseline for ``buyers`` that scores each course by its buyer count."""
        courses = purchases.courses.select(
            "courseid", array(col("buyers").cast("double")).alias("factors")
        )
        buyer_factors = (
            buyers.select("userid").distinct().withColumn("factors", lit([1.0]))
        )
        return cls(buyer_factors, with_ranks(courses, ["courseid"], "number"))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        return cls(
            spark.read.parquet(f"{path}/buyers"), spark.read.parquet(f"{path}/courses")
        )

    def save(self, path: str) -> None:
        self.buyers.write.parquet(f"{path}/buyers")
        self.courses.write.parquet(f"{path}/courses")

    def recommend(self, owned: DataFrame, places: int) -> DataFrame:
        """Return each buyer's top ``places`` courses not in ``owned``, breaking ties by id in code point order."""
        block_candidates = []
        for offset in range(0, max(self.courses.count(), 1), COURSES_PER_BLOCK):
            block = self.courses.filter(
                col("number").between(offset, offset + COURSES_PER_BLOCK - 1)
            )
            owned_in_block = owned.join(
                broadcast(block.select("courseid", "number")), "courseid"
            )
            owned_indices = owned_in_block.groupBy("userid").agg(
                collect_list(col("number") - offset).alias("owned")
            )
            scorer = _make_top_k_scorer(block.toArrow().sort_by("number"), places)
            buyers = self.buyers.join(owned_indices, "userid", "left")
            block_candidates.append(
                buyers.mapInArrow(
                    scorer, "userid string, courseid string, score double"
                )
            )
        candidates = reduce(lambda acc, df: acc.union(df), block_candidates)
        recommendations = top_n_per_group(
            candidates, ["userid"], [desc("score"), "courseid"], places
        )
        return recommendations.select("userid", "place", "courseid", "score")


def _make_top_k_scorer(block: pa.Table, places: int) -> Callable:
    """Build the ``mapInArrow`` scorer. Closures are pickled by value, so executors need not import this package."""
    course_ids = block["courseid"].combine_chunks()
    course_factors = np.array(block["factors"].to_pylist())
    buyers_per_batch = max(1, MAX_SCORES_PER_BATCH // max(len(course_ids), 1))

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for buyers in pa.table(batch).to_batches(buyers_per_batch):
                scores = (
                    buyers["factors"].flatten().to_numpy().reshape(len(buyers), -1)
                    @ course_factors.T
                )
                owned_counts = pc.list_value_length(buyers["owned"]).fill_null(0)
                row_indices = np.arange(len(buyers))
                scores[
                    np.repeat(row_indices, owned_counts),
                    buyers["owned"].flatten().to_numpy(),
                ] = -np.inf
                for _ in range(places):
                    top_indices = scores.argmax(axis=1)
                    columns = [
                        buyers["userid"],
                        course_ids.take(top_indices),
                        scores[row_indices, top_indices],
                    ]
                    yield pa.record_batch(
                        columns, names=["userid", "courseid", "score"]
                    ).filter(columns[2] > -np.inf)
                    scores[row_indices, top_indices] = -np.inf

    return score_batches


def compute_hit_rates(
    recommendations: DataFrame, train: Purchases, test: DataFrame, places: int
) -> dict:
    """Return the fraction of returning buyers who bought a recommended course, for the model and for best sellers.

    Returning buyers are those who bought a course in the test period that could have been recommended to them.
    """
    new_purchases = join_lookup(
        test.join(train.pairs, _USER_COURSE_KEYS, "left_anti"),
        train.courses,
        ["courseid"],
        "left_semi",
    )
    new_purchases = materialize(new_purchases.join(train.pairs, "userid", "left_semi"))
    best_sellers = Recommender.best_sellers(train, new_purchases).recommend(
        train.pairs, places
    )
    predictions_by_model = {"model": recommendations, "best_sellers": best_sellers}
    for name, predictions in predictions_by_model.items():
        new_purchases = new_purchases.join(
            predictions.select(*_USER_COURSE_KEYS, lit(True).alias(name)),
            _USER_COURSE_KEYS,
            "left",
        )
    buyer_hits = new_purchases.groupBy("userid").agg(
        *[(count(name) > 0).cast("int").alias(name) for name in predictions_by_model]
    )
    hit_rates = [avg(name).alias(f"{name}_hit_rate") for name in predictions_by_model]
    return (
        buyer_hits.agg(count("*").alias("returning_buyers"), *hit_rates)
        .first()
        .asDict()
    )


def course_recommendations(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: str = DEFAULT_TEST_FROM,
    places: int = 10,
) -> DataFrame:
    """Train on purchases before ``test_from``, save each buyer's recommendations, and evaluate on later purchases."""
    run_folder = new_run_folder(spark, target, "course-recommendations")
    orders = read_timestamped_archive_orders(spark, data_dir)
    is_train = col("order_time") < format_timestamp(lit(parse_utc_midnight(test_from)))
    purchases = Purchases(orders.filter(is_train))
    Recommender.fit(purchases).save(f"{run_folder}/model")
    model = Recommender.load(spark, f"{run_folder}/model")
    recommendations = materialize(
        model.recommend(purchases.pairs, places), f"{run_folder}/recommendations"
    )
    report_metrics(
        spark,
        run_folder,
        compute_hit_rates(
            recommendations,
            purchases,
            get_distinct_purchases(orders.filter(~is_train)),
            places,
        ),
    )
    return recommendations
