"""Customer retention and value metrics. Includes orders of any status with a non-null user and timestamp."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, sum_or_zero, to_cents
from shopwright.functions.times import month_start
from shopwright.models.mart import get_first_orders, with_first_order
from shopwright.models.sales import with_revenue
from shopwright.operators.ordered import exact_quantiles
from shopwright.session import checkpoint

PERIOD_DAYS = 30
SCORE_LEVELS = 5


def compute_customer_totals(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute each customer's first and last order timestamps, order count and revenue."""
    return (
        with_revenue(orders.where(all_not_null("user_id", "created_at")), items)
        .groupBy("user_id")
        .agg(
            F.min("created_at").alias("first_order_at"),
            F.max("created_at").alias("last_order_at"),
            F.count("*").alias("order_count"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )


def compute_cohort_retention(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per user by first-order month and 30-day period since that order."""
    valid_orders = orders.where(all_not_null("user_id", "created_at"))
    periods = (
        with_revenue(
            with_first_order(valid_orders, get_first_orders(valid_orders)), items
        )
        .groupBy(
            month_start("first_order_created_at").alias("cohort_month"),
            F.floor(F.col("days_since_first_order") / PERIOD_DAYS).alias(
                "period_number"
            ),
        )
        .agg(
            F.count_distinct("user_id").alias("active_users"),
            sum_or_zero("revenue").alias("revenue"),
        )
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("period_number")
    # Every user in a cohort is active in its first period, so that count is the cohort size.
    cohort_users = F.first("active_users").over(cumulative_window)
    return periods.select(
        "cohort_month",
        "period_number",
        "active_users",
        cohort_users.alias("cohort_users"),
        (F.col("active_users") / cohort_users).alias("retention"),
        "revenue",
        (F.sum("revenue").over(cumulative_window) / cohort_users).alias(
            "cumulative_revenue_per_user"
        ),
    )


def compute_rfm_scores(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add recency, frequency and spend quintile scores (1-5) to `compute_customer_totals`. Ties get the same score."""
    customers = checkpoint(
        compute_customer_totals(orders, items).withColumn(
            "revenue", to_cents(F.col("revenue"))
        )
    )
    measures = {
        "recency_score": F.unix_micros("last_order_at").cast("double"),
        "frequency_score": F.col("order_count").cast("double"),
        "spend_score": F.col("revenue"),
    }
    values = customers.withColumns(measures).unpivot(
        [], list(measures), "score", "value"
    )
    quintiles = {
        f"border_{level}": Fraction(level, SCORE_LEVELS)
        for level in range(1, SCORE_LEVELS)
    }
    cutoffs_by_score = {
        score: cutoffs
        for score, *cutoffs in exact_quantiles(
            values, ["score"], "value", quintiles
        ).collect()
    }
    min_score = F.lit(1).cast("long")
    return customers.withColumns(
        {
            score: sum(
                (
                    (value > cutoff).cast("long")
                    for cutoff in cutoffs_by_score.get(score, ())
                ),
                min_score,
            )
            for score, value in measures.items()
        }
    )
