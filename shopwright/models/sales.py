"""Item-level and order-level measures that all sales aggregations build on.

The sources do not enforce unique keys, so items count once per duplicate product or order row. Joining duplicates
directly would cause quadratic fan-out on a hot key, so they are pre-aggregated and applied as weights.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join

MEASURES = ("units", "revenue", "cost", "profit", "discount", "units_with_profit")


def build_item_sales(
    items: DataFrame, products: DataFrame, *attributes: str
) -> DataFrame:
    """Return each raw item's order id, product id, load time, product `attributes` and additive MEASURES."""
    return join_items_to_catalog(
        items, aggregate_catalog(products, *attributes), *attributes
    )


def aggregate_catalog(products: DataFrame, *attributes: str) -> DataFrame:
    """Aggregate products by `product_id` and `attributes`, with row counts and cost and price sums."""
    return products.groupBy(F.col("id").alias("product_id"), *attributes).agg(
        F.count("*").alias("copies"),
        F.count("cost").alias("copies_with_cost"),
        F.sum("cost").alias("cost"),
        F.count("retail_price").alias("copies_with_list_price"),
        F.sum("retail_price").alias("list_price"),
    )


def join_items_to_catalog(
    items: DataFrame, catalog: DataFrame, *attributes: str
) -> DataFrame:
    """Return the same rows as `build_item_sales`, using a precomputed `aggregate_catalog` result."""
    sale_price = F.col("sale_price")
    units = F.coalesce("copies", F.lit(1))
    return lookup_join(items, catalog, "product_id").select(
        "order_id",
        "product_id",
        "loaded_at",
        *attributes,
        units.alias("units"),
        (sale_price * units).alias("revenue"),
        "cost",
        (sale_price * F.col("copies_with_cost") - F.col("cost")).alias("profit"),
        (F.col("list_price") - sale_price * F.col("copies_with_list_price")).alias(
            "discount"
        ),
        F.zeroifnull(F.when(sale_price.isNotNull(), F.col("copies_with_cost"))).alias(
            "units_with_profit"
        ),
    )


def join_sales_to_orders(
    sales: DataFrame, orders: DataFrame, *attributes: Column
) -> DataFrame:
    """Inner join `build_item_sales` output to `orders`, adding each order's `attributes`."""
    order_counts = orders.groupBy("order_id", *attributes).agg(
        F.count("*").alias("copies")
    )
    weighted_measures = {
        measure: F.col(measure) * F.col("copies") for measure in MEASURES
    }
    return (
        lookup_join(sales, order_counts, "order_id", "inner")
        .withColumns(weighted_measures)
        .drop("copies")
    )


def with_revenue(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Add each order's `revenue`: the sum of its items' sale prices, or null if no item has a price."""
    return lookup_join(
        orders,
        items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue")),
        "order_id",
    )
