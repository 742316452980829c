"""Forecasts each department's daily revenue as a linear trend with multiplicative day-of-week seasonality."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import finite_or_null, sum_or_zero
from shopwright.functions.times import get_time_range
from shopwright.models.sales import build_item_sales, join_sales_to_orders
from shopwright.models.tables import DEPARTMENTS

HORIZON = timedelta(weeks=4)


def forecast_revenue(
    orders: DataFrame, items: DataFrame, products: DataFrame, start: datetime
) -> DataFrame:
    """Return forecast and actual revenue for the four weeks from `start` (a midnight), fitted on all earlier days.

    The fit runs on one row per department and day, so window partition size is bounded by the number of days.
    """
    history_start = min([start, *(get_time_range(orders, "created_at") or ())])
    daily_revenue = _compute_daily_revenue(
        orders, items, products, history_start, start + HORIZON
    )
    dept_window = Window.partitionBy("department")
    weekday_window = Window.partitionBy("department", F.dayofweek("day"))
    offset = F.datediff("day", F.lit(start.date()))
    first_sale_date = F.min(F.when(F.col("revenue") != 0, F.col("day"))).over(
        dept_window
    )
    training_revenue = F.when(
        (offset < 0) & (F.col("day") >= first_sale_date),
        finite_or_null(F.col("revenue")),
    )
    trend = (
        F.regr_intercept("known", offset).over(dept_window)
        + F.regr_slope("known", offset).over(dept_window) * offset
    )
    fitted = daily_revenue.withColumn("known", training_revenue).withColumn(
        "trend", F.greatest(trend, F.lit(0.0))
    )
    trend_total = F.sum(F.when(F.col("known").isNotNull(), F.col("trend"))).over(
        weekday_window
    )
    weekday_factor = F.coalesce(
        F.try_divide(F.sum("known").over(weekday_window), trend_total), F.lit(1.0)
    )
    forecasts = fitted.select(
        "department",
        F.col("day").alias("forecast_date"),
        F.col("revenue").alias("actual_revenue"),
        F.greatest(F.col("trend") * weekday_factor, F.lit(0.0)).alias(
            "forecast_revenue"
        ),
    )
    return forecasts.where(F.col("forecast_date") >= start.date())


def _compute_daily_revenue(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    start: datetime,
    end: datetime,
) -> DataFrame:
    """Return revenue per department and day in [start, end), filling days without sales with 0."""
    period_orders = orders.where(
        (F.col("created_at") >= start) & (F.col("created_at") < end)
    )
    sales = join_sales_to_orders(
        build_item_sales(items, products, "department"),
        period_orders,
        F.to_date("created_at").alias("day"),
    )
    date_spine = orders.sparkSession.range(1).select(
        F.explode(F.lit(list(DEPARTMENTS))).alias("department"),
        F.explode(
            F.sequence(F.lit(start.date()), F.date_sub(F.lit(end.date()), 1))
        ).alias("day"),
    )
    return (
        sales.where(F.col("department").isin(*DEPARTMENTS))
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy("department", "day")
        .agg(sum_or_zero("revenue").alias("revenue"))
    )
