"""Staging renames source columns for downstream models. It does not clean or filter rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.links import brand_name
from shopwright.models.events import ARRIVAL_ORDER

# Non-key columns in each schema version of the staged products.
PRODUCT_VERSIONS = {
    1: ("cost", "retail_price", "department"),
    2: ("cost", "retail_price", "department", "brand"),
}


def stage_orders(orders: DataFrame) -> DataFrame:
    """Stage orders with their user id, lifecycle timestamps, status and declared item count."""
    timestamp_columns = ("created_at", "returned_at", "delivered_at", "shipped_at")
    return orders.select(
        "order_id",
        "user_id",
        *timestamp_columns,
        "status",
        F.col("num_of_item").alias("num_items_ordered")
    )


def stage_order_items(items: DataFrame) -> DataFrame:
    """Stage order items with their order, user and product ids and sale price."""
    renamed = items.withColumnsRenamed(
        {"id": "order_item_id", "sale_price": "item_sale_price"}
    )
    return renamed.select(
        "order_item_id", "order_id", "user_id", "product_id", "item_sale_price"
    )


def stage_products(products: DataFrame, version: int = 2) -> DataFrame:
    """Stage products using the given schema version from PRODUCT_VERSIONS."""
    return products.select(F.col("id").alias("product_id"), *PRODUCT_VERSIONS[version])


def stage_events(events: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stage events with the brand extracted from their link, dropping ingestion metadata columns not in `keep`."""
    renamed = events.withColumnsRenamed({"id": "event_id", "uri": "web_link"})
    enriched = renamed.withColumn("brand_name", brand_name("web_link"))
    return enriched.select(
        *(
            column
            for column in enriched.columns
            if column in keep or column not in ARRIVAL_ORDER
        )
    )
