"""Logistic regression on an array column called ``features``."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def fit_logistic(
    examples: DataFrame,
    label: Column,
    feature_count: int,
    weight: Column | None = None,
    penalty: float = 1e-3,
) -> LogisticRegressionModel:
    """Fit a binary classifier. One low-weight, all-zero row per class keeps the fit defined if a class is empty."""
    weight = lit(1.0) if weight is None else weight
    training_rows = examples.select(
        "features", label.cast("double").alias("label"), weight.alias("weight")
    )
    dummy_rows = examples.sparkSession.range(0, 2, numPartitions=1).select(
        lit([0.0] * feature_count), "id", lit(1e-3)
    )
    estimator = LogisticRegression(weightCol="weight", regParam=penalty, tol=1e-4)
    return estimator.fit(
        training_rows.union(dummy_rows).withColumn(
            "features", array_to_vector(col("features"))
        )
    )


def with_probability(
    df: DataFrame, model: LogisticRegressionModel, output_column: str
) -> DataFrame:
    """Add the predicted probability of the positive class as ``output_column``."""
    scored = model.transform(
        df.withColumn("features", array_to_vector(col("features")))
    )
    return scored.select(
        *df.columns, vector_to_array(col("probability"))[1].alias(output_column)
    )
