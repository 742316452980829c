"""Incrementally maintains the order mart so it matches a full rebuild despite late and out-of-order data.

Each run first appends its aggregates to two narrow ledger tables: item totals per order, whether or not the
order has arrived, and each user's earliest order time per order id range. The mart and the ledgers are partitioned
by id range, so a run reads only the partitions for its ids and rewrites only those in which a stored order changes.
"""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, null_safe_isin
from shopwright.models import mart
from shopwright.models.tables import DEPARTMENTS, DIM_ORDERS
from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint
from shopwright.storage.contract import Contract
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse, get_partition_values

TOTALS_LEDGER = Table(
    "order_totals_by_run",
    "What each run's items add to their orders.",
    partition_by="order_range",
)
USERS_LEDGER = Table(
    "user_orders_by_run",
    "Each user's earliest order per run and range of order ids.",
    partition_by="user_range",
)
INCREMENTAL_MART = replace(
    DIM_ORDERS,
    name="dim_orders_incremental",
    column_docs={
        **DIM_ORDERS.column_docs,
        "refreshed_run": "The last run whose rows affected this order.",
    },
    partition_by="order_range",
    contract=Contract(
        f"{DIM_ORDERS.contract.ddl}, user_id BIGINT, refreshed_run BIGINT, order_range BIGINT"
    ),
)


def update_mart(
    warehouse: Warehouse,
    new_orders: DataFrame,
    new_priced_items: DataFrame,
    run_id: int,
) -> None:
    """Apply a run's new staged orders and priced items to the mart. Idempotent for a given `run_id`."""
    batch = Batch("incremental_mart", run_id)
    if warehouse.has_applied(INCREMENTAL_MART.name, batch):
        return
    order_range = warehouse.id_range(INCREMENTAL_MART, "order_id").alias("order_range")
    totals = checkpoint(
        mart.order_totals(new_priced_items.where(all_not_null("order_id")), DEPARTMENTS)
    )
    user_orders = new_orders.where(all_not_null("user_id")).groupBy(
        "user_id", order_range
    )
    user_orders = checkpoint(user_orders.agg(F.min("created_at").alias("earliest")))
    for ledger, key, entries in (
        (TOTALS_LEDGER, "order_id", totals),
        (USERS_LEDGER, "user_id", user_orders),
    ):
        id_range = warehouse.id_range(ledger, key).alias(ledger.partition_by)
        warehouse.add_rows(
            ledger, entries.select("*", batch.column("run"), id_range), batch
        )
    if not warehouse.exists(INCREMENTAL_MART.name):
        warehouse.replace(
            INCREMENTAL_MART, _build_mart_rows(warehouse, new_orders, run_id), batch
        )
        return

    changed_users = checkpoint(
        _find_users_with_earlier_first_order(warehouse, user_orders, run_id)
    )
    ranges = totals.select(order_range).union(
        changed_users.select(F.inline("order_ranges"))
    )
    candidates = warehouse.read(INCREMENTAL_MART.name).where(
        null_safe_isin("order_range", get_partition_values(ranges, "order_range"))
    )
    flagged = lookup_join(
        candidates, totals.selectExpr("order_id", "true AS new_items"), "order_id"
    )
    flagged = lookup_join(
        flagged, changed_users.selectExpr("user_id", "true AS new_first"), "user_id"
    )
    flagged = checkpoint(
        flagged.selectExpr(
            *candidates.columns, "coalesce(new_items, new_first, false) AS affected"
        )
    )

    stale_partitions = get_partition_values(flagged.where("affected"), "order_range")
    staged_names = {mart_name: name for name, mart_name in mart.MART_NAMES.items()}
    affected_orders = (
        flagged.where("affected")
        .withColumnsRenamed(staged_names)
        .select(*new_orders.columns)
    )
    unchanged = flagged.where(
        null_safe_isin("order_range", stale_partitions) & ~F.col("affected")
    ).drop("affected")
    mart_rows = unchanged.unionByName(
        _build_mart_rows(warehouse, affected_orders.unionByName(new_orders), run_id)
    )
    warehouse.add_rows(INCREMENTAL_MART, mart_rows, batch, stale_partitions)


def _find_users_with_earlier_first_order(
    warehouse: Warehouse, user_orders: DataFrame, run_id: int
) -> DataFrame:
    """Return existing users whose first order time moved earlier in this run, with their prior `order_ranges`."""
    is_prior_run = F.col("run") < run_id
    users = (
        _read_ledger_entries(warehouse, USERS_LEDGER, user_orders, "user_id")
        .groupBy("user_id")
        .agg(
            (
                ~F.min("earliest").eqNullSafe(
                    F.min(F.when(is_prior_run, F.col("earliest")))
                )
            ).alias("moved"),
            # Wrap in a struct so collect_set keeps the null range of orders without an id.
            F.collect_set(F.when(is_prior_run, F.struct("order_range"))).alias(
                "order_ranges"
            ),
        )
    )
    return users.where("moved AND size(order_ranges) > 0")


def _read_ledger_entries(
    warehouse: Warehouse, ledger: Table, df: DataFrame, key: str
) -> DataFrame:
    return warehouse.read_beside(ledger, df, key).join(
        df.select(key).distinct(), key, "left_semi"
    )


def _build_mart_rows(warehouse: Warehouse, orders: DataFrame, run_id: int) -> DataFrame:
    """Build the mart rows for `orders` from their matching ledger entries."""
    deltas = _read_ledger_entries(warehouse, TOTALS_LEDGER, orders, "order_id").drop(
        "run", "order_range"
    )
    totals = deltas.groupBy("order_id").agg(
        *(F.sum(name).alias(name) for name in deltas.drop("order_id").columns)
    )
    by_user = _read_ledger_entries(warehouse, USERS_LEDGER, orders, "user_id").groupBy(
        "user_id"
    )
    first_orders = by_user.agg(F.min("earliest").alias("first_order_created_at"))
    return mart.assemble_mart(orders, totals, first_orders).withColumns(
        {
            "refreshed_run": F.lit(run_id).cast("long"),
            "order_range": warehouse.id_range(INCREMENTAL_MART, "order_id"),
        }
    )
