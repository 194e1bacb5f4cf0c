"""Save and load fitted models for use on later batches or on a stream."""

import pickle

from pyspark.sql import SparkSession

from tillroll.files import Folder

_MODEL_FILE = "model.pickle"


def save_model(spark: SparkSession, model: object, model_dir: str) -> None:
    """Save language profiles, a classifier, a scorer or an attention model. A directory holds only one model."""
    Folder(spark, model_dir).create(_MODEL_FILE, pickle.dumps(model))


def load_model[Model](
    spark: SparkSession, model_type: type[Model], model_dir: str
) -> Model:
    """Load a saved model. Unpickling can execute arbitrary code, so only load from trusted directories."""
    model = pickle.loads(Folder(spark, model_dir).read(_MODEL_FILE))
    if not isinstance(model, model_type):
        raise TypeError(
            f"{model_dir} holds a {type(model).__name__}, not a {model_type.__name__}"
        )
    return model
