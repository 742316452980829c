"""Logistic regression on raw feature columns, persisted to a warehouse for scoring by downstream jobs."""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.session import checkpoint
from shopwright.storage.warehouse import Warehouse

HASHED_FEATURES = 2**12
REGULARIZATION = 1e-3


def fit_classifier(
    train_df: DataFrame, feature_cols: Sequence[str], label_col: str
) -> PipelineModel:
    """Fit a binary classifier for the boolean column `label_col`.

    Features are hashed, so string columns need no indexing and null or unseen values contribute nothing.
    Duplicate examples are collapsed into one row, weighted by their count.
    """
    weighted_df = train_df.groupBy(
        *feature_cols, F.col(label_col).cast("double").alias("_label")
    ).count()
    # Add-one smoothing keeps the fit well defined when a class is missing from the training data.
    prior_df = train_df.sparkSession.range(0, 2, 1, 1).selectExpr(
        "double(id) AS _label", "1 AS count"
    )
    stages = [
        FeatureHasher(
            inputCols=list(feature_cols),
            outputCol="features",
            numFeatures=HASHED_FEATURES,
        ),
        LogisticRegression(
            labelCol="_label", weightCol="count", regParam=REGULARIZATION, tol=1e-4
        ),
    ]
    return Pipeline(stages=stages).fit(
        checkpoint(weighted_df.unionByName(prior_df, allowMissingColumns=True))
    )


def with_probability(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the predicted probability of the positive class as `output_col`."""
    return model.transform(df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(output_col)
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version, keeping earlier ones. It is marked current only after the write completes."""
    version_dir = f"_models/{name}/{uuid4().hex}"
    model.save(warehouse.folder.url(version_dir))
    warehouse.folder.write_json(f"_models/{name}.json", {"current": version_dir})


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the current version of the model saved as `name`."""
    metadata = warehouse.folder.read_json(f"_models/{name}.json")
    if metadata is None:
        raise FileNotFoundError(
            f"no model {name} has been fitted in {warehouse.folder.root}"
        )
    return PipelineModel.load(warehouse.folder.url(metadata["current"]))
