"""Shared definitions of order count, revenue, profit, average order value and margin at any grain."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, sum_or_zero
from shopwright.functions.times import is_weekend, month_start
from shopwright.models.sales import build_item_sales
from shopwright.operators.calendar import fill_missing_days, trailing_window

TRAILING_DAYS = 28


def compute_daily_metrics(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute order metrics and trailing 28-day revenue for every day from the first order to the last."""
    dated_orders = orders.where(all_not_null("created_at"))
    order_totals = _aggregate_orders_by_dimensions(
        dated_orders, items, products, {"order_date": F.to_date("created_at")}
    )
    daily_totals = order_totals.groupBy("order_date").agg(
        F.count("order_id").alias("order_count"), *_revenue_and_profit_aggs()
    )
    trailing_revenue = F.sum("revenue").over(
        trailing_window("order_date", TRAILING_DAYS)
    )
    return _with_ratios(fill_missing_days(daily_totals, "order_date")).withColumn(
        "revenue_28d", trailing_revenue
    )


def build_metrics_cube(
    orders: DataFrame, items: DataFrame, products: DataFrame
) -> DataFrame:
    """Build a metrics cube over month, status and weekend. The `by_` flags identify each row's grouping set."""
    dimensions = {
        "order_month": month_start("created_at"),
        "order_status": F.col("status"),
        "on_weekend": is_weekend("created_at"),
    }
    flags = dict(zip(("by_month", "by_status", "by_weekend"), dimensions, strict=True))
    # Counts are additive for orders in a single cube cell. Only order ids that span multiple cells need
    # a distinct count, so only those ids go through the cube's eightfold expansion.
    in_multiple_cells = F.count("*").over(Window.partitionBy("order_id")) > 1
    pre_aggregated = (
        _aggregate_orders_by_dimensions(orders, items, products, dimensions)
        .withColumn("shared_id", F.when(in_multiple_cells, F.col("order_id")))
        .groupBy(*dimensions, "shared_id")
        .agg(
            (F.count("order_id") - F.count("shared_id")).alias("own_orders"),
            *_revenue_and_profit_aggs(),
        )
    )
    cube = pre_aggregated.cube(*dimensions).agg(
        *(
            (F.grouping(dimension) == 0).alias(flag)
            for flag, dimension in flags.items()
        ),
        (F.sum("own_orders") + F.count_distinct("shared_id")).alias("order_count"),
        *_revenue_and_profit_aggs(),
    )
    return _with_ratios(
        cube.select(*flags, *dimensions, "order_count", "revenue", "profit")
    )


def _aggregate_orders_by_dimensions(
    orders: DataFrame,
    items: DataFrame,
    products: DataFrame,
    dimensions: Mapping[str, Column],
) -> DataFrame:
    """Aggregate revenue and profit by `order_id` and `dimensions`, counting every duplicate order row."""
    row_counts = orders.groupBy(
        "order_id", *(column.alias(name) for name, column in dimensions.items())
    ).count()
    totals = (
        build_item_sales(items, products)
        .groupBy("order_id")
        .agg(*_revenue_and_profit_aggs())
    )
    weighted_amounts = {
        amount: F.col(amount) * F.col("count") for amount in ("revenue", "profit")
    }
    return row_counts.join(totals, "order_id", "left").withColumns(weighted_amounts)


def _revenue_and_profit_aggs() -> list[Column]:
    return [
        sum_or_zero("revenue").alias("revenue"),
        sum_or_zero("profit").alias("profit"),
    ]


def _with_ratios(totals: DataFrame) -> DataFrame:
    """Add average order value and margin from each group's totals, never by averaging finer-grained ratios."""
    return totals.withColumns(
        {
            "average_order_value": F.try_divide("revenue", "order_count"),
            "margin": F.try_divide("profit", "revenue"),
        }
    )
