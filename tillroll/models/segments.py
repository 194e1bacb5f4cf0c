"""Segment buyers by order frequency, payment rate and total spend."""

import json
from dataclasses import asdict, dataclass
from functools import reduce
from operator import add
from typing import Self

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from tillroll.files import Folder
from tillroll.functions.records import is_non_empty
from tillroll.models.training import report_metrics, new_run_folder
from tillroll.operators.figures import aggregate_metrics_by
from tillroll.session import materialize
from tillroll.sources.shop import read_archive_orders

# k-means can converge to a poor local optimum, so try up to MAX_INITIALISATIONS seeds to meet this threshold.
MAX_UNEXPLAINED_VARIANCE = 1 / 3
MAX_INITIALISATIONS = 4


def _build_features() -> list[Column]:
    return [
        log1p("total"),
        col("success") / col("total"),
        log1p(greatest("fee", lit(0))),
    ]


def _standardise_features(means: list[float], scales: list[float]) -> list[Column]:
    return [
        (feature - mean) * scale
        for feature, mean, scale in zip(_build_features(), means, scales)
    ]


@dataclass(frozen=True)
class SegmentationModel:
    """A fitted k-means model: feature scaling parameters, cluster centres and the fraction of unexplained variance."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]
    unexplained: float

    @classmethod
    def fit(cls, buyers: DataFrame, count: int) -> Self:
        """Fit on the buyers' ``total``, ``success`` and ``fee``. Segments are numbered by ascending order count."""
        buyer_count, means, stddevs = buyers.agg(
            F.count("*"),
            array(*map(avg, _build_features())),
            array(*map(stddev_pop, _build_features())),
        ).first()
        means = [mean or 0.0 for mean in means]
        scales = [1 / stddev if stddev else 0.0 for stddev in stddevs]
        total_sum_of_squares = buyer_count * sum(scale > 0 for scale in scales)
        if not total_sum_of_squares:
            return cls(means, scales, [[0.0] * len(means)], 0.0)
        feature_vectors = buyers.select(
            array_to_vector(array(*_standardise_features(means, scales))).alias(
                "features"
            )
        )
        candidates = []
        for seed in range(MAX_INITIALISATIONS):
            model = KMeans(k=count, seed=seed, maxIter=100, tol=5e-3).fit(
                feature_vectors
            )
            centres = sorted(centre.tolist() for centre in model.clusterCenters())
            candidates.append(
                cls(
                    means,
                    scales,
                    centres,
                    model.summary.trainingCost / total_sum_of_squares,
                )
            )
            if candidates[-1].unexplained <= MAX_UNEXPLAINED_VARIANCE:
                break
        return min(candidates, key=lambda candidate: candidate.unexplained)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> Self:
        return cls(**json.loads(Folder(spark, folder).read_text("segments.json")))

    def save(self, spark: SparkSession, folder: str) -> None:
        Folder(spark, folder).create_text(
            "segments.json", json.dumps(asdict(self), indent=2)
        )

    def assign(self, buyers: DataFrame) -> DataFrame:
        """Assign each buyer the ``segment`` with the nearest centre, including buyers not seen in training."""
        features = _standardise_features(self.means, self.scales)
        distances = array(
            *[
                reduce(
                    add,
                    [
                        (feature - coord) ** 2
                        for feature, coord in zip(features, centre)
                    ],
                )
                for centre in self.centres
            ]
        )
        return buyers.withColumn(
            "segment", (array_position(distances, array_min(distances)) - 1).cast("int")
        )


def buyer_segments(
    spark: SparkSession, data_dir: str, target: str | None = None, count: int = 5
) -> DataFrame:
    """Return each buyer's metrics and segment, and save the scaling and centres for assigning new buyers."""
    run_folder = new_run_folder(spark, target, "buyer-segments")
    account_metrics = aggregate_metrics_by(
        read_archive_orders(spark, data_dir).filter(is_non_empty("userid")), "userid"
    )
    buyers = materialize(account_metrics.filter(col("success") > 0))
    model = SegmentationModel.fit(buyers, count)
    model.save(spark, run_folder)
    report_metrics(spark, run_folder, {"unexplained_variance": model.unexplained})
    return model.assign(buyers)
