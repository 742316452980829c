"""Quarantines orders that fail a blocking check, so that one bad batch does not block the valid orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.models.tables import STG_ORDERS
from shopwright.operators.joins import lookup_join
from shopwright.quality.checks import Unique
from shopwright.quality.runner import raise_on_error, run_checks
from shopwright.quality.suite import BLOCKING_ORDER_CHECKS
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

_COLUMN_DOCS = {
    **STG_ORDERS.column_docs,
    "copies": "How often this very row came.",
    "reason": "Why it was set aside.",
}
PUBLISHED_ORDERS = Table(
    "orders_published", "Staged orders that pass the blocking checks.", _COLUMN_DOCS
)
QUARANTINED_ORDERS = Table(
    "orders_quarantined", "Staged orders that break a blocking check.", _COLUMN_DOCS
)


def classify_orders(orders: DataFrame) -> DataFrame:
    """Deduplicate staged orders, adding a `copies` count and the first matching quarantine `reason`, if any.

    Exact duplicates are harmless and collapse into one row. Conflicting rows with the same key are all
    quarantined, since there is no way to tell which is correct.
    """
    deduplicated = orders.groupBy(*orders.columns).agg(F.count("*").alias("copies"))
    reason = (
        F.when(F.col("order_id").isNull(), "null_order_id")
        .when(F.col("occurrences").isNotNull(), "conflicting_order_id")
        .when(F.col("user_id").isNull(), "null_user_id")
        .when(F.col("created_at").isNull(), "null_created_at")
    )
    conflicts = Unique("order_id").violations(deduplicated)
    return lookup_join(deduplicated, conflicts, "order_id").select(
        *deduplicated.columns, reason.alias("reason")
    )


def quarantine_orders(warehouse: Warehouse, orders: DataFrame) -> None:
    """Split staged orders into published and quarantined tables. Raise if the published one fails a blocking check."""
    classified = checkpoint(classify_orders(orders))
    warehouse.replace(QUARANTINED_ORDERS, classified.where(F.col("reason").isNotNull()))
    warehouse.replace(
        PUBLISHED_ORDERS, classified.where(F.col("reason").isNull()).drop("reason")
    )
    raise_on_error(
        run_checks(warehouse, {PUBLISHED_ORDERS.name: BLOCKING_ORDER_CHECKS})
    )
