"""The shop's 68 data quality checks.

A check has error severity only if a failure would corrupt downstream tables: join keys, and the
department list that determines the mart's columns. Business rules only warn.
"""

from shopwright.models.mart import ORDER_TOTALS, department_column
from shopwright.models.tables import DEPARTMENTS, ORDER_STATUSES
from shopwright.quality.checks import (
    AcceptedValues,
    Between,
    Check,
    MatchesDeclaredCount,
    NotNull,
    PrimaryKey,
    Relationship,
    RowCount,
    Satisfies,
    Severity,
    Unique,
)
from shopwright.quality.runner import Suite

# Tolerance for floating-point sums that fall slightly below zero when their terms cancel out.
SUMMATION_TOLERANCE = 1e-6


def _key_checks(column: str, severity: Severity = "error") -> tuple[Check, Check]:
    return NotNull(column, severity=severity), Unique(column, severity=severity)


def _non_negative_checks(column: str) -> tuple[Check, Check]:
    return NotNull(column), Between(column, minimum=0)


# Maps each order stage timestamp to that of the previous stage, which must not be later.
PREVIOUS_STAGE = {
    "shipped_at": "created_at",
    "delivered_at": "shipped_at",
    "returned_at": "delivered_at",
}

STAGE_SEQUENCE_CHECKS = tuple(
    Satisfies(stage, f"{stage} >= {previous}", name=f"{stage}_order")
    for stage, previous in PREVIOUS_STAGE.items()
)
REQUIRED_STAGE_CHECKS = (
    NotNull("shipped_at", where="status = 'Shipped' OR delivered_at IS NOT NULL"),
    NotNull("delivered_at", where="status = 'Complete' OR returned_at IS NOT NULL"),
    NotNull("returned_at", where="status = 'Returned'"),
)
ACCEPTED_STATUS_CHECK = AcceptedValues(
    "status", ORDER_STATUSES, name="unexpected_order_status"
)
BLOCKING_ORDER_CHECKS = (
    PrimaryKey("order_id", severity="error"),
    NotNull("user_id", severity="error"),
    NotNull("created_at", severity="error"),
)
ORDER_CHECKS = (
    *BLOCKING_ORDER_CHECKS,
    *REQUIRED_STAGE_CHECKS,
    *STAGE_SEQUENCE_CHECKS,
    NotNull("status"),
    ACCEPTED_STATUS_CHECK,
    *_non_negative_checks("num_items_ordered"),
)

ITEM_RELATIONSHIP_CHECKS = (
    Relationship("order_id", "stg_orders"),
    Relationship("product_id", "stg_products"),
)
ITEM_ROW_WARNINGS = (
    *map(NotNull, ("order_id", "user_id", "product_id")),
    *_non_negative_checks("item_sale_price"),
    *ITEM_RELATIONSHIP_CHECKS,
)
ITEM_COUNT_CHECK = MatchesDeclaredCount(
    "order_id", "stg_orders", "num_items_ordered", name="order_details_match_order"
)
ITEM_CHECKS = (*_key_checks("order_item_id"), *ITEM_ROW_WARNINGS, ITEM_COUNT_CHECK)

ACCEPTED_DEPARTMENT_CHECK = AcceptedValues("department", DEPARTMENTS, severity="error")
PRICE_COVERS_COST_CHECK = Satisfies(
    "retail_price", "retail_price >= cost", name="retail_price_covers_cost"
)
PRODUCT_CHECKS = (
    *_key_checks("product_id"),
    *_non_negative_checks("cost"),
    *_non_negative_checks("retail_price"),
    PRICE_COVERS_COST_CHECK,
    NotNull("department"),
    ACCEPTED_DEPARTMENT_CHECK,
)

MARGIN_CHECKS = (
    *_key_checks("order_item_id"),
    *map(
        NotNull,
        (
            "order_id",
            "user_id",
            "product_id",
            "item_sale_price",
            "item_profit",
            "item_discount",
        ),
    ),
    *map(NotNull, ("product_department", "product_cost", "product_retail_price")),
    Satisfies(
        "item_profit",
        "item_profit = item_sale_price - product_cost",
        name="item_profit_identity",
    ),
    Satisfies(
        "item_discount",
        "item_discount = product_retail_price - item_sale_price",
        name="item_discount_identity",
    ),
)

_MART_MEASURES = (
    *ORDER_TOTALS,
    *map(department_column, DEPARTMENTS),
    "days_since_first_order",
)
MART_CHECKS = (
    PrimaryKey("order_id", severity="error"),
    Relationship("order_id", "stg_orders", severity="error"),
    NotNull("order_was_created_on_weekend"),
    *map(NotNull, _MART_MEASURES),
    *(
        Satisfies(
            measure, f"{measure} >= -{SUMMATION_TOLERANCE}", name=f"{measure}_min_0"
        )
        for measure in _MART_MEASURES
    ),
)

EVENT_CHECKS = _key_checks("event_id")

# The row count catches a seed file that was overwritten or truncated during editing.
SEED_CHECKS = (*_key_checks("id", severity="warn"), RowCount(2))

SUITE: Suite = {
    "stg_events": EVENT_CHECKS,
    "stg_orders": ORDER_CHECKS,
    "stg_order_items": ITEM_CHECKS,
    "stg_products": PRODUCT_CHECKS,
    "order_items_products": MARGIN_CHECKS,
    "first_order_created": (NotNull("user_id"),),
    "dim_orders": MART_CHECKS,
    "center_seed": SEED_CHECKS,
}


def get_table_checks(*table_names: str) -> Suite:
    """Return the checks for the given tables, or the full suite if none are given."""
    return {name: SUITE[name] for name in table_names or SUITE}


def get_referencing_checks(*table_names: str) -> Suite:
    """Return the referential integrity and reconciliation checks on other tables that read the given tables."""
    referencing_checks = {
        name: [check for check in checks if set(check.other_tables) & set(table_names)]
        for name, checks in SUITE.items()
        if name not in table_names
    }
    return {name: checks for name, checks in referencing_checks.items() if checks}
