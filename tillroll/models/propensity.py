"""Predict the probability that a new order will be paid."""

from dataclasses import dataclass
from math import tau
from typing import Self

from pyspark.ml.classification import LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    coalesce,
    col,
    cos,
    count,
    count_if,
    lit,
    log,
    pmod,
    sin,
    struct,
    when,
)

from tillroll.functions.moments import DAY
from tillroll.functions.records import is_non_empty
from tillroll.models.logistic import fit_logistic, with_probability
from tillroll.models.training import (
    DEFAULT_TEST_FROM,
    parse_utc_midnight,
    report_metrics,
    new_run_folder,
)
from tillroll.operators.lookup import LookupTable
from tillroll.session import materialize
from tillroll.sources.shop import read_timestamped_archive_orders

# Pseudo-counts per id column, split evenly between paid and unpaid, that smooth short payment histories.
HISTORY_PRIORS = {"userid": 4, "courseid": 20}

# Fees are scaled as fee / (|fee| + FEE_SCALE). This is monotonic but bounded, so a mistyped fee cannot skew the fit.
FEE_SCALE = 400

_FEATURE_COUNT = len(HISTORY_PRIORS) + 5


@dataclass(frozen=True)
class PropensityModel:
    """A logistic regression on the account's and the course's payment history, the fee and the time of day."""

    histories: dict[str, LookupTable]
    weights: LogisticRegressionModel

    @classmethod
    def fit(cls, orders: DataFrame) -> Self:
        """Fit on ``build_labelled_orders`` rows, using leave-one-out payment histories to avoid target leakage."""
        outcome_counts = [
            count_if("paid").alias("paid_before"),
            count_if(~col("paid")).alias("unpaid_before"),
        ]
        histories = {
            key: LookupTable(
                orders.filter(is_non_empty(key)).groupBy(key).agg(*outcome_counts)
            )
            for key in HISTORY_PRIORS
        }
        paid_flag = col("paid").cast("int")
        examples = _with_features(orders, histories, paid_flag, 1 - paid_flag)
        return cls(histories, fit_logistic(examples, col("paid"), _FEATURE_COUNT))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        histories = {
            key: LookupTable(spark.read.parquet(f"{path}/{key}_history"))
            for key in HISTORY_PRIORS
        }
        return cls(histories, LogisticRegressionModel.load(f"{path}/weights"))

    def save(self, path: str) -> None:
        self.weights.save(f"{path}/weights")
        for key, history in self.histories.items():
            history.table.write.parquet(f"{path}/{key}_history")

    def score(self, orders: DataFrame) -> DataFrame:
        """Add each order's payment ``probability``. Unseen and missing ids are treated as having no history."""
        return with_probability(
            _with_features(orders, self.histories), self.weights, "probability"
        ).drop("features")


def build_labelled_orders(records: DataFrame, test_from: int) -> DataFrame:
    """Return each order's earliest record, labelled with whether it was paid at all and paid before ``test_from``."""
    return (
        records.filter(is_non_empty("orderid"))
        .groupBy("orderid")
        .agg(
            F.min(struct("moment", "userid", "courseid", "amount")).alias("first"),
            bool_or("paid").alias("paid"),
            bool_or(col("paid") & (col("moment") < test_from)).alias("paid_in_time"),
        )
        .select("orderid", "first.*", "paid", "paid_in_time")
    )


def _with_features(
    orders: DataFrame,
    histories: dict[str, LookupTable],
    excluded_paid: Column | int = 0,
    excluded_unpaid: Column | int = 0,
) -> DataFrame:
    enriched = orders
    for key, history in histories.items():
        half_prior = HISTORY_PRIORS[key] / 2
        odds = (col("paid_before") - excluded_paid + half_prior) / (
            col("unpaid_before") - excluded_unpaid + half_prior
        )
        enriched = history.join(enriched, [key], "left").select(
            *enriched.columns, log(odds).alias(f"{key}_odds")
        )
    log_odds = [coalesce(f"{key}_odds", lit(0.0)) for key in histories]
    scaled_fee = col("amount") / (F.abs(col("amount").cast("double")) + FEE_SCALE)
    angle = pmod("moment", lit(DAY)) * (tau / DAY)
    time_of_day = [
        trig_fn(angle * harmonic) for harmonic in (1, 2) for trig_fn in (sin, cos)
    ]
    return enriched.select(
        *orders.columns, array(*log_odds, scaled_fee, *time_of_day).alias("features")
    )


def evaluate_predictions(scored: DataFrame) -> dict[str, float | None]:
    """Return the count, log loss and ROC AUC of the scored orders."""
    likelihood = when(col("paid"), col("probability")).otherwise(1 - col("probability"))
    order_count, log_loss = scored.agg(count("*"), -avg(log(likelihood))).first()
    labelled = scored.withColumn("label", col("paid").cast("double"))
    roc_auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(labelled)
        if order_count
        else None
    )
    return {"orders": order_count, "log_loss": log_loss, "roc_area": roc_auc}


def payment_propensity_model(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    test_from: str = DEFAULT_TEST_FROM,
) -> DataFrame:
    """Train on data available before ``test_from``, save the model, and score later orders with the saved copy."""
    run_folder = new_run_folder(spark, target, "payment-propensity")
    cutoff = parse_utc_midnight(test_from)
    orders = materialize(
        build_labelled_orders(read_timestamped_archive_orders(spark, data_dir), cutoff)
    )
    is_train = col("moment") < cutoff
    PropensityModel.fit(
        orders.filter(is_train).withColumn("paid", col("paid_in_time"))
    ).save(f"{run_folder}/model")
    scored = PropensityModel.load(spark, f"{run_folder}/model").score(
        orders.filter(~is_train)
    )
    scores = materialize(
        scored.select("orderid", "paid", "probability"), f"{run_folder}/scores"
    )
    report_metrics(spark, run_folder, evaluate_predictions(scores))
    return scores
