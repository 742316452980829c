"""Streaming jobs that maintain running order totals and match purchase events to orders."""

from datetime import timedelta
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import get_time_range
from shopwright.models.events import is_purchase
from shopwright.models.mart import ORDER_TOTALS
from shopwright.models.sales import join_items_to_catalog, aggregate_catalog
from shopwright.operators.merge import MergeRule, added, merge_into
from shopwright.operators.temporal import forward_interval_join
from shopwright.session import materialize
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse
from shopwright.streaming.first_delivery import (
    DELIVERY_COLUMNS,
    is_within_allowed_lateness,
    deduplicate_deliveries,
    timely_events,
)
from shopwright.streaming.job import StreamJob

ORDER_DELAY = timedelta(minutes=10)

# The partition is derived from order_id, so a batch reads and rewrites only the ID ranges containing its orders.
RUNNING_TOTALS = Table(
    "order_running_totals",
    "Each order's totals over its items so far.",
    partition_by="order_range",
)
CHECKOUT_LOG = Table(
    "checkout_log",
    "Purchase events and orders, by the day they were made.",
    partition_by="day",
)
PURCHASE_MATCHES = Table(
    "purchase_matches",
    "Each purchase event with its orders.",
    partition_by="purchase_date",
)


def order_totals_job(products: DataFrame) -> StreamJob:
    """Build a job that joins streamed items to the static `products` catalog and updates running order totals."""
    get_catalog = cache(lambda: materialize(aggregate_catalog(products)))
    measures = dict(
        zip(
            ("item_count", *ORDER_TOTALS),
            ("units", "revenue", "cost", "profit", "discount"),
            strict=True,
        )
    )

    def upsert_totals(warehouse: Warehouse, items: DataFrame, batch: Batch) -> None:
        items_by_order = join_items_to_catalog(
            items.where(all_not_null("order_id")), get_catalog()
        ).groupBy("order_id")
        totals = items_by_order.agg(
            *(
                F.sum(measure).alias(total_col)
                for total_col, measure in measures.items()
            )
        )
        totals = totals.withColumn(
            "order_range", warehouse.id_range(RUNNING_TOTALS, "order_id")
        )
        merge_rule = MergeRule(
            ["order_id", "order_range"],
            assign={total_col: added(total_col) for total_col in measures},
        )
        merge_into(warehouse, RUNNING_TOTALS, totals, merge_rule, batch)

    item_columns = ("order_id", "product_id", "sale_price", "loaded_at")
    return StreamJob(
        "order_totals", reads={"order_items": item_columns}, store=upsert_totals
    )


def _union_events_and_orders(events: DataFrame, orders: DataFrame) -> DataFrame:
    on_time_orders = orders.where(is_within_allowed_lateness()).select(
        "order_id", "user_id", "created_at", F.lit(True).alias("is_order")
    )
    return timely_events(events).unionByName(on_time_orders, allowMissingColumns=True)


def _match_purchases(warehouse: Warehouse, arrivals: DataFrame, batch: Batch) -> None:
    """Append purchases and orders to the checkout log, then recompute matches from the earliest affected day.

    The log lets either side of the join arrive first. A purchase stays unmatched until its order arrives.
    """
    if warehouse.has_applied(PURCHASE_MATCHES.name, batch):
        return
    new_purchases = deduplicate_deliveries(warehouse, arrivals, batch).where(
        is_purchase()
    )
    new_records = new_purchases.unionByName(
        arrivals.where("is_order"), allowMissingColumns=True
    )
    log_entries = new_records.select(
        "is_order",
        "id",
        "order_id",
        "user_id",
        "created_at",
        F.to_date("created_at").alias("day"),
    )
    warehouse.add_rows(CHECKOUT_LOG, log_entries, batch)
    checkout_log = warehouse.read(CHECKOUT_LOG.name)
    time_range = get_time_range(log_entries, "created_at")
    recent_entries = (
        checkout_log.where(F.col("day") >= (time_range[0] - ORDER_DELAY).date())
        if time_range
        else checkout_log.limit(0)
    )
    purchases = recent_entries.where(all_not_null("id")).select(
        F.col("id").alias("event_id"),
        "user_id",
        F.col("created_at").alias("purchased_at"),
    )
    orders = recent_entries.where("is_order").select(
        "user_id", "order_id", F.col("created_at").alias("order_created_at")
    )
    matches = forward_interval_join(
        purchases, orders, "user_id", "purchased_at", "order_created_at", ORDER_DELAY
    ).select(
        *purchases.columns,
        all_not_null("order_created_at").alias("has_order"),
        "order_id",
        "order_created_at",
        F.to_date("purchased_at").alias("purchase_date"),
    )
    warehouse.replace_partitions(PURCHASE_MATCHES, matches, batch=batch)


PURCHASE_ORDER_MATCH_JOB = StreamJob(
    "purchase_order_match",
    reads={
        "web_events": (*DELIVERY_COLUMNS, "user_id", "event_type"),
        "shop_orders": ("order_id", "user_id", "created_at", "loaded_at"),
    },
    prepare=_union_events_and_orders,
    store=_match_purchases,
)
