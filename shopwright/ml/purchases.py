"""Predicts from the first event of a session whether the session will end in a purchase."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import is_weekend
from shopwright.ml.classifier import fit_classifier, save_model
from shopwright.models.events import is_purchase, position, session_events
from shopwright.storage.warehouse import Warehouse

MODEL_NAME = "session_purchases"
FEATURES = (
    "traffic_source",
    "event_type",
    "signed_in",
    "on_weekend",
    "seen_from_start",
)


def build_session_features(raw_events: DataFrame) -> DataFrame:
    """Return each session's `started_at`, the FEATURES of its first event, and the `purchased` label."""
    event_features = F.struct(
        F.col("created_at").alias("started_at"),
        "traffic_source",
        "event_type",
        all_not_null("user_id").alias("signed_in"),
        is_weekend("created_at").alias("on_weekend"),
        (F.col("sequence_number") == 1).alias("seen_from_start"),
    )
    return (
        session_events(
            raw_events, "traffic_source", "event_type", "user_id", "sequence_number"
        )
        .groupBy("session_id")
        .agg(
            F.min_by(event_features, position()).alias("opening"),
            F.bool_or(is_purchase()).alias("purchased"),
        )
        .select("session_id", "opening.*", "purchased")
    )


def fit_purchase_model(
    warehouse: Warehouse, session_features: DataFrame
) -> PipelineModel:
    """Fit a classifier on `build_session_features` output for completed sessions and save it as MODEL_NAME."""
    model = fit_classifier(session_features, FEATURES, "purchased")
    save_model(warehouse, MODEL_NAME, model)
    return model
