"""Score unseen quotes with a saved model."""

from pyspark.sql import DataFrame, SparkSession

from pricecast.models.ensembles import TreeModel
from pricecast.models.evaluation import residuals
from pricecast.models.linear import LinearModel
from pricecast.models.selection import Model
from pricecast.operators.features import FeatureFrame
from pricecast.sources.outputs import OutputTable, publish


def load_model(spark: SparkSession, path: str) -> Model:
    """Load the linear or tree model most recently saved at ``path``."""
    is_linear = "weight" in OutputTable(spark, path).read().columns
    return (LinearModel if is_linear else TreeModel).load(spark, path)


def publish_scores(model: Model, features: FeatureFrame, output_dir: str) -> DataFrame:
    """Overwrite the scores table with the model's prediction and residual for every hourly row."""
    return publish(residuals(model.predict(features)), f"{output_dir}/scores")
