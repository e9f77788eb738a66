"""Score rows with fitted models, and persist the models with their feature stages in Spark's native format."""

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rainlane.models.examples import FEATURES_COL

CLASS_PROBABILITIES_COL = "_class_chances"


def score(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Add the model's output as a scalar column and drop the intermediate vector columns."""
    scored = model.transform(df)
    if CLASS_PROBABILITIES_COL in scored.columns:
        scored = scored.withColumn(
            "probability", vector_to_array(CLASS_PROBABILITIES_COL)[1]
        )
    return scored.drop(FEATURES_COL, CLASS_PROBABILITIES_COL)


def save_model(model: PipelineModel | None, path: str) -> None:
    """Save a model, overwriting any existing one.

    A model that could not be fitted (None) is saved as an empty pipeline, so a stale one is not loaded in its place.
    """
    (model or PipelineModel([])).write().overwrite().save(path)


def load_model(path: str) -> PipelineModel | None:
    """Load a model written by :func:`save_model`, or return None if the pipeline is empty."""
    model = PipelineModel.load(path)
    return model if model.stages else None
