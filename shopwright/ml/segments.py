"""Segments customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.analytics.customers import compute_customer_totals
from shopwright.functions.columns import finite_or_null
from shopwright.functions.times import elapsed_days, get_time_range
from shopwright.session import checkpoint

RFM_FEATURES = ("recency_days", "order_count", "revenue")


def segment_customers(
    orders: DataFrame, items: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Return each customer's RFM_FEATURES and k-means `segment`, numbered from 0.

    The features are long-tailed, so they are log-transformed and standardized before clustering. Recency is
    relative to the latest order across all customers.
    """
    totals = checkpoint(compute_customer_totals(orders, items))
    time_range = get_time_range(totals, "last_order_at")
    as_of = F.lit(time_range[1] if time_range else None).cast("timestamp")
    customers = totals.withColumn(
        "recency_days", elapsed_days("last_order_at", as_of)
    ).select("user_id", *RFM_FEATURES)
    if time_range is None:
        return customers.withColumn("segment", F.lit(0).cast("long"))
    log_features = [
        F.log1p(F.greatest(finite_or_null(F.col(feature)), F.lit(0)))
        for feature in RFM_FEATURES
    ]
    unscaled = customers.withColumn(
        "logarithms", array_to_vector(F.array(*log_features))
    )
    scaled = (
        StandardScaler(inputCol="logarithms", outputCol="features", withMean=True)
        .fit(unscaled)
        .transform(unscaled)
    )
    model = KMeans(k=num_segments, seed=seed, maxIter=60, tol=5e-3, solver="row").fit(
        scaled
    )
    return model.transform(scaled).select(
        *customers.columns, F.col("prediction").cast("long").alias("segment")
    )
