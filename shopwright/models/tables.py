"""Definitions of the published tables: names, stored descriptions, partitioning and schema contracts."""

from shopwright.operators.history import CLOSED_BY
from shopwright.sources.seeds import CENTER_SCHEMA
from shopwright.storage.contract import Contract
from shopwright.storage.table import Table

# Accepted values for order status and product department.
ORDER_STATUSES = ("Processing", "Cancelled", "Shipped", "Complete", "Returned")
DEPARTMENTS = ("Men", "Women")

# Columns tracked in the SCD Type 2 history tables for centers and products.
CENTER_TRACKED_COLUMNS = ("name", "latitude", "longitude")
PRODUCT_TRACKED_COLUMNS = ("cost", "retail_price", "department", "brand")

_STATUS_DOC = f"How far the order has come: one of {', '.join(ORDER_STATUSES)}."

_VERSION_DOCS = {
    "version_number": "Position of this version among those of its id, from 1.",
    "scd_id": "Identifies the version, and stays the same when a run is repeated.",
    "valid_from": "Start of the period in which these values held.",
    "valid_to": "End of that period; null while the version is current.",
}

STG_ORDERS = Table(
    "stg_orders",
    "Orders as delivered, one row per source row.",
    {
        "order_id": "Key of the order.",
        "user_id": "The customer who placed it.",
        "created_at": "Time of placing the order.",
        "returned_at": "Time of its return; null unless it came back.",
        "delivered_at": "Time of delivery; null until then.",
        "shipped_at": "Time of shipment; null until then.",
        "status": _STATUS_DOC,
        "num_items_ordered": "Item count that the order itself declares.",
    },
)

STG_ORDER_ITEMS = Table(
    "stg_order_items",
    "Order items as delivered, one row per unit sold.",
    {
        "order_item_id": "Key of the item.",
        "order_id": "The order that it belongs to.",
        "user_id": "The customer who bought it.",
        "product_id": "The product sold.",
        "item_sale_price": "Price that the customer paid.",
    },
    contract=Contract(
        "order_item_id BIGINT NOT NULL, order_id BIGINT, user_id BIGINT, product_id BIGINT, item_sale_price DOUBLE"
    ),
)

STG_PRODUCTS = Table(
    "stg_products",
    "Today's catalog, one row per source row.",
    {
        "product_id": "Key of the product.",
        "cost": "What the shop pays for one unit.",
        "retail_price": "List price of one unit.",
        "department": f"Where it is sold: {' or '.join(DEPARTMENTS)}.",
        "brand": "Its brand; added in version 2.",
    },
)

STG_EVENTS = Table(
    "stg_events",
    "Click events, each as last delivered, stored by UTC day.",
    {
        "event_id": "Key of the event, on which loads are merged.",
        "user_id": "The visitor's account; null before sign-in.",
        "session_id": "The browsing session.",
        "created_at": "Time of the event by the device's clock.",
        "web_link": "The link that was opened.",
        "brand_name": "The brand named in the link, if any.",
        "event_date": "UTC date of created_at. Filter on it to read only those days.",
    },
    partition_by="event_date",
    ids_per_range=16_384,
)

ORDER_ITEMS_PRODUCTS = Table(
    "order_items_products",
    "Order items with their product's values and their margins.",
    {
        **STG_ORDER_ITEMS.column_docs,
        "product_department": STG_PRODUCTS.column_docs["department"],
        "product_cost": STG_PRODUCTS.column_docs["cost"],
        "product_retail_price": STG_PRODUCTS.column_docs["retail_price"],
        "item_profit": "Price paid less cost.",
        "item_discount": "List price less price paid, as an amount.",
    },
)

DIM_ORDERS = Table(
    "dim_orders",
    "The order mart: one row per order of any status, with its totals.",
    {
        "order_id": STG_ORDERS.column_docs["order_id"],
        "order_created_at": STG_ORDERS.column_docs["created_at"],
        "order_was_created_on_weekend": "True if it was placed on a Saturday or Sunday, UTC.",
        "order_shipped_at": STG_ORDERS.column_docs["shipped_at"],
        "order_delivered_at": STG_ORDERS.column_docs["delivered_at"],
        "order_returned_at": STG_ORDERS.column_docs["returned_at"],
        "order_status": _STATUS_DOC,
        "num_items_ordered": STG_ORDERS.column_docs["num_items_ordered"],
        "total_sale_price": "What was paid for its items; null without items.",
        "total_product_cost": "What its items cost the shop.",
        "total_profit": "Profit of those items that have both a price and a cost.",
        "total_discount": "How far below list price its items were sold.",
        "total_sold_menswear": "What was paid for its items from the Men department.",
        "total_sold_womenswear": "What was paid for its items from the Women department.",
        "days_since_first_order": "Whole 24-hour periods since the customer first ordered.",
    },
    contract=Contract(
        "order_id BIGINT, order_created_at TIMESTAMP, order_was_created_on_weekend BOOLEAN, "
        "order_shipped_at TIMESTAMP, order_delivered_at TIMESTAMP, order_returned_at TIMESTAMP, "
        "order_status STRING, num_items_ordered BIGINT, total_sale_price DOUBLE, total_product_cost DOUBLE, "
        "total_profit DOUBLE, total_discount DOUBLE, total_sold_menswear DOUBLE, total_sold_womenswear DOUBLE, "
        "days_since_first_order BIGINT"
    ),
)

CENTER_SEED = Table(
    "center_seed",
    "Hand-kept distribution centers that the source system does not have yet.",
    {
        "id": "Key of the center.",
        "name": "What the center is called.",
        "latitude": "Degrees north.",
        "longitude": "Degrees east.",
    },
    contract=Contract(CENTER_SCHEMA),
)

CENTER_HISTORY = Table(
    "center_history",
    "Every name and place that each distribution center has had.",
    {
        **CENTER_SEED.column_docs,
        **_VERSION_DOCS,
        "updated_at": "The run that first saw these values.",
    },
    partition_by=CLOSED_BY,
)

PRODUCT_HISTORY = Table(
    "product_history",
    "Every edit of each product, dated by the catalog's own update time.",
    _VERSION_DOCS,
    partition_by=CLOSED_BY,
)
