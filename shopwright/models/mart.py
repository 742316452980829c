"""Builds the order mart from staged orders, items and products."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.times import elapsed_days, is_weekend
from shopwright.models.sales import build_item_sales
from shopwright.operators.joins import lookup_join
from shopwright.operators.reshape import conditional_sums, get_pivot_values

# Maps each order total to the item column it sums. Each sum skips nulls independently, so total profit
# may differ from total sales minus total cost.
ORDER_TOTALS = {
    "total_sale_price": "item_sale_price",
    "total_product_cost": "product_cost",
    "total_profit": "item_profit",
    "total_discount": "item_discount",
}

# Maps staged order columns to their names in the mart.
MART_NAMES = {
    column: f"order_{column}"
    for column in ("created_at", "shipped_at", "delivered_at", "returned_at", "status")
}


def with_margins(items: DataFrame) -> DataFrame:
    """Add each item's profit and discount amounts. Each may be negative, and is null if either input is null."""
    sale_price = F.col("item_sale_price")
    return items.withColumns(
        {
            "item_profit": sale_price - F.col("product_cost"),
            "item_discount": F.col("product_retail_price") - sale_price,
        }
    )


def select_product_attributes(products: DataFrame) -> DataFrame:
    """Select the join key and the staged product attributes used by items, prefixed with `product_`."""
    renames = {
        column: f"product_{column}" for column in ("department", "cost", "retail_price")
    }
    return products.select("product_id", *renames).withColumnsRenamed(renames)


def price_items(items: DataFrame, products: DataFrame) -> DataFrame:
    """Enrich staged items with product attributes and margins.

    Unmatched items are kept with nulls; duplicate product ids fan out their items. The catalog
    grows over time, so broadcasting is left to Spark's auto-broadcast threshold.
    """
    catalog = select_product_attributes(products)
    return with_margins(
        items.join(catalog, "product_id", "left").select(
            *items.columns, *catalog.columns[1:]
        )
    )


def summable_items(raw_items: DataFrame, raw_products: DataFrame) -> DataFrame:
    """Build an alternative to `price_items` for callers that only sum the amounts.

    Duplicate product rows do not fan out an item; its single row holds the amounts for all its `units`.
    """
    renames = {
        "department": "product_department",
        "revenue": "item_sale_price",
        "cost": "product_cost",
        "profit": "item_profit",
        "discount": "item_discount",
    }
    return build_item_sales(raw_items, raw_products, "department").withColumnsRenamed(
        renames
    )


def department_column(department: str) -> str:
    """Return the mart column name for a department's sales, e.g. `total_sold_menswear` for Men."""
    return f"total_sold_{department.lower()}swear"


def get_departments_with_sales(
    sales: DataFrame, weight: str | None = None
) -> list[str]:
    """Return the departments with sales, in descending order of row count or, if given, total `weight`."""
    return get_pivot_values(sales, "product_department", weight)


def order_total_aggs() -> list[Column]:
    """Return the aggregate expressions for ORDER_TOTALS over priced items."""
    return [F.sum(column).alias(total) for total, column in ORDER_TOTALS.items()]


def department_sales_aggs(departments: Sequence[str]) -> list[Column]:
    """Return one sales aggregate expression per department over priced items."""
    return conditional_sums(
        "product_department", "item_sale_price", departments, department_column
    )


def order_totals(priced_items: DataFrame, departments: Sequence[str]) -> DataFrame:
    """Aggregate to one row per `order_id` with its ORDER_TOTALS and its sales in each of `departments`."""
    return priced_items.groupBy("order_id").agg(
        *order_total_aggs(), *department_sales_aggs(departments)
    )


def get_first_orders(orders: DataFrame) -> DataFrame:
    """Return the first order timestamp for each `user_id`, regardless of order status."""
    return orders.groupBy("user_id").agg(
        F.min("created_at").alias("first_order_created_at")
    )


def with_first_order(orders: DataFrame, first_orders: DataFrame) -> DataFrame:
    """Add `first_order_created_at` and `days_since_first_order`; both are null when `user_id` is null."""
    joined = lookup_join(orders, first_orders, "user_id")
    return joined.withColumn(
        "days_since_first_order", elapsed_days("first_order_created_at", "created_at")
    )


def assemble_mart(
    orders: DataFrame, totals: DataFrame, first_orders: DataFrame
) -> DataFrame:
    """Join staged orders to `totals` and `first_orders` and apply the mart's column names, keeping `user_id`."""
    weekend_flag = is_weekend("created_at").alias("order_was_created_on_weekend")
    timestamp_columns = ("shipped_at", "delivered_at", "returned_at")
    projected = orders.select(
        "order_id",
        "user_id",
        "created_at",
        weekend_flag,
        *timestamp_columns,
        "status",
        "num_items_ordered",
    )
    # Join the totals last to keep them out of the shuffle on user_id.
    enriched = with_first_order(projected, first_orders).withColumnRenamed(
        "days_since_first_order", "_days"
    )
    joined = lookup_join(enriched, totals, "order_id").withColumn(
        "days_since_first_order", F.col("_days")
    )
    return joined.drop("first_order_created_at", "_days").withColumnsRenamed(MART_NAMES)


def order_mart(
    orders: DataFrame, priced_items: DataFrame, departments: Sequence[str] | None = None
) -> DataFrame:
    """Build the mart with one row per staged order of any status. Orders without items have null totals, not zeros.

    There is one sales column for each of `departments`, which defaults to all departments with sales.
    """
    if departments is None:
        departments = get_departments_with_sales(priced_items)
    return assemble_mart(
        orders, order_totals(priced_items, departments), get_first_orders(orders)
    ).drop("user_id")
