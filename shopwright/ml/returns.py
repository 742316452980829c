"""Predicts at delivery time whether an order will be returned.

The features are shipping and transit times, order size and value, and the historical return rates
of the order's product categories and customer over the training period.
"""

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, finite_or_null, is_true
from shopwright.functions.times import DAY, elapsed
from shopwright.ml.classifier import (
    fit_classifier,
    load_model,
    save_model,
    with_probability,
)
from shopwright.models.sales import build_item_sales
from shopwright.operators.joins import lookup_join
from shopwright.quality.checks import Unique
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

MODEL_NAME = "order_returns"
CATEGORY_RISK = Table(
    "return_risk_by_category",
    "Returns above the average, among orders with each category.",
)
CUSTOMER_RISK = Table(
    "return_risk_by_customer",
    "Returns above the average, among each customer's orders.",
)

FEATURES = (
    "days_to_ship",
    "days_in_transit",
    "no_transit_time",
    "size",
    "value",
    "category_risk",
    "customer_risk",
)

# Smoothing prior for target encoding: adding this many average orders shrinks small samples toward the mean.
PRIOR_ORDERS = 5

# Durations are capped at this value; longer ones add no signal and are mostly data entry errors.
MAX_STAGE_DAYS = 30.0


def label_settled_orders(orders: DataFrame) -> DataFrame:
    """Select completed or returned orders with a unique, non-null key and add the `returned` label."""
    settled = orders.where(
        all_not_null("order_id", "created_at")
        & F.col("status").isin("Complete", "Returned")
    )
    return lookup_join(
        settled, Unique("order_id").violations(orders), "order_id", "left_anti"
    ).select(
        "order_id",
        "user_id",
        "created_at",
        "shipped_at",
        "delivered_at",
        F.expr("status = 'Returned' AS returned"),
    )


@dataclass(frozen=True)
class ReturnModel:
    """A fitted classifier and the warehouse that stores its target-encoding lookup tables."""

    classifier: PipelineModel
    warehouse: Warehouse

    @classmethod
    def fit(
        cls,
        warehouse: Warehouse,
        labeled_orders: DataFrame,
        items: DataFrame,
        products: DataFrame,
    ) -> "ReturnModel":
        """Train on the output of `label_settled_orders` and save the model to `warehouse`."""
        label = F.col("returned").cast("double")
        train_df = checkpoint(labeled_orders)
        train_df = train_df.withColumn(
            "own_excess", label - F.lit(train_df.agg(F.avg(label)).first()[0])
        )
        risk_aggs = (F.count("*").alias("orders"), F.sum("own_excess").alias("excess"))
        line_items = build_item_sales(items, products, "category").join(
            train_df, "order_id"
        )
        warehouse.replace(CATEGORY_RISK, line_items.groupBy("category").agg(*risk_aggs))
        warehouse.replace(CUSTOMER_RISK, train_df.groupBy("user_id").agg(*risk_aggs))
        classifier = fit_classifier(
            _with_features(warehouse, train_df, items, products), FEATURES, "returned"
        )
        save_model(warehouse, MODEL_NAME, classifier)
        return cls(classifier, warehouse)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "ReturnModel":
        """Load the most recently fitted model from `warehouse`."""
        return cls(load_model(warehouse, MODEL_NAME), warehouse)

    def score(
        self, orders: DataFrame, items: DataFrame, products: DataFrame
    ) -> DataFrame:
        """Add `return_probability` to orders outside the training set. Order status is not used."""
        unseen_orders = orders.withColumn("own_excess", F.lit(None).cast("double"))
        features_df = _with_features(self.warehouse, unseen_orders, items, products)
        scored = with_probability(self.classifier, features_df, "return_probability")
        return scored.select(*orders.columns, "return_probability")


def _with_features(
    warehouse: Warehouse, orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Add FEATURES. Customer risk excludes a training order's `own_excess` (leave-one-out) to avoid target leakage."""
    line_items = build_item_sales(items, products, "category").join(
        warehouse.read(CATEGORY_RISK.name), "category", "left"
    )
    basket_features = line_items.groupBy("order_id").agg(
        F.log1p(F.sum("units")).alias("size"),
        F.log1p(F.greatest(finite_or_null(F.sum("revenue")), F.lit(0.0))).alias(
            "value"
        ),
        F.avg(F.col("excess") / (F.col("orders") + PRIOR_ORDERS)).alias(
            "category_risk"
        ),
    )
    enriched = lookup_join(orders, basket_features, "order_id").join(
        warehouse.read(CUSTOMER_RISK.name), "user_id", "left"
    )
    other_order_count = F.col("orders") - all_not_null("own_excess").cast("int")

    def clipped_days_between(start_col: str, end_col: str) -> Column:
        return F.least(
            F.greatest(elapsed(start_col, end_col, DAY), F.lit(0.0)),
            F.lit(MAX_STAGE_DAYS),
        )

    return enriched.withColumns(
        {
            "days_to_ship": clipped_days_between("created_at", "shipped_at"),
            "days_in_transit": clipped_days_between("shipped_at", "delivered_at"),
            "no_transit_time": ~is_true(F.col("delivered_at") >= F.col("shipped_at")),
            "customer_risk": (F.col("excess") - F.zeroifnull("own_excess"))
            / (other_order_count + PRIOR_ORDERS),
        }
    )
