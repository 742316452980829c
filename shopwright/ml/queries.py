"""Trains each model on part of the live sources and scores the rest, including actual values where known.

Every function takes a SparkSession and the source directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import utc
from shopwright.ml.classifier import with_probability
from shopwright.ml.costs import with_cost_estimates
from shopwright.ml.forecast import forecast_revenue
from shopwright.ml.purchases import fit_purchase_model, build_session_features
from shopwright.ml.returns import ReturnModel, label_settled_orders
from shopwright.ml.segments import segment_customers
from shopwright.session import checkpoint
from shopwright.sources.shop import SALES_SOURCES, Sources, read_sources
from shopwright.storage.warehouse import Warehouse

ORDERS_TRAIN_BEFORE = utc("2025-01-01")
SESSIONS_TRAIN_BEFORE = utc("2025-03-22")
FORECAST_START = utc("2025-03-04")

# Every fifth product id is held out of training to evaluate the cost model's accuracy.
COST_HOLDOUT = 5


def order_return_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict the return probability of each settled order since ORDERS_TRAIN_BEFORE, alongside its label."""
    orders, items, products = read_sources(spark, source_dir, *SALES_SOURCES)
    labeled = label_settled_orders(orders)
    is_train = F.col("created_at") < ORDERS_TRAIN_BEFORE
    model = ReturnModel.fit(
        Warehouse.scratch(spark, "return_model"),
        labeled.where(is_train),
        items,
        products,
    )
    return model.score(labeled.where(~is_train), items, products).select(
        "order_id", "returned", "return_probability"
    )


def session_purchase_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score each session since SESSIONS_TRAIN_BEFORE from its first event, alongside its `purchased` label."""
    session_features = checkpoint(
        build_session_features(Sources(spark, source_dir)["web_events"])
    )
    is_train = F.col("started_at") < SESSIONS_TRAIN_BEFORE
    model = fit_purchase_model(
        Warehouse.scratch(spark, "purchase_model"), session_features.where(is_train)
    )
    scored = with_probability(
        model, session_features.where(~is_train), "purchase_probability"
    )
    return scored.select("session_id", "purchased", "purchase_probability")


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each customer to one of five segments by recency, frequency and monetary value (RFM)."""
    return segment_customers(
        *read_sources(spark, source_dir, "shop_orders", "order_items")
    )


def daily_revenue_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each department's forecast and actual revenue for the four weeks from FORECAST_START."""
    return forecast_revenue(
        *read_sources(spark, source_dir, *SALES_SOURCES), FORECAST_START
    )


def missing_cost_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate costs for products with a null cost and for the holdout set, alongside any actual cost."""
    products = Sources(spark, source_dir)["products"].where(
        all_not_null("id", "retail_price")
    )
    is_train = all_not_null("cost") & (F.col("id") % COST_HOLDOUT != 0)
    estimated = with_cost_estimates(products.where(~is_train), products.where(is_train))
    return estimated.select(
        F.col("id").alias("product_id"), "retail_price", "cost", "estimated_cost"
    )
