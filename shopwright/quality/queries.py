"""Data quality reports. Each takes a SparkSession and the source directory.

Reports that include the backfill show what would fail if the legacy system's data were loaded.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.times import SECOND, elapsed, utc
from shopwright.models.live import CountedModels, LiveModels
from shopwright.operators.reshape import union_with_label, union_all
from shopwright.quality import suite
from shopwright.quality.checks import (
    Between,
    Check,
    NotNull,
    PrimaryKey,
    RowCount,
    Unique,
)
from shopwright.quality.failures import compare_runs, store_failures
from shopwright.quality.freshness import (
    evaluate_hourly_freshness,
    get_latest_timestamp_by_hour,
    find_stale_periods,
)
from shopwright.quality.history import find_history_violations
from shopwright.quality.profile import profile_columns
from shopwright.quality.quarantine import (
    PUBLISHED_ORDERS,
    QUARANTINED_ORDERS,
    quarantine_orders,
)
from shopwright.quality.runner import build_check_report, get_failing_rows
from shopwright.sources.shop import ARRIVAL_COLUMNS, SCHEMAS, Sources
from shopwright.storage.warehouse import Warehouse

FRESHNESS_PERIOD = (utc("2025-03-01"), utc("2025-04-01"))
PROFILED_SOURCES = ("web_events", "shop_orders", "order_items", "products")

# A stale `loaded_at` indicates an outage; if only `created_at` is stale, there is no new business activity.
FRESHNESS_COLUMNS = {
    "web_events": ("created_at", "loaded_at"),
    "shop_orders": ("created_at", "loaded_at"),
    "order_items": ("loaded_at",),
}

# Maps each joined model to the parent whose grain it must preserve: no fan-out and no dropped rows.
SAME_GRAIN_PARENTS = {
    "order_items_products": "stg_order_items",
    "dim_orders": "stg_orders",
}


def check_suite_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the severity, failure count and status of all 68 checks on the tables built from the live sources."""
    return build_check_report(CountedModels(Sources(spark, source_dir)), suite.SUITE)


def orders_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 13 checks on staged orders, backfill included: key, required fields, statuses and stage timestamps."""
    return _build_table_report(spark, source_dir, "stg_orders")


def order_items_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the nine checks on staged items and their reconciliation with orders, backfill included."""
    return _build_table_report(spark, source_dir, "stg_order_items")


def products_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the nine checks on staged products, backfill included, such as accepted department values."""
    return _build_table_report(spark, source_dir, "stg_products")


def item_margins_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 13 checks on items joined to products, backfill included: join fan-out and missing margins."""
    return _build_table_report(spark, source_dir, "order_items_products")


def order_mart_check_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report the 17 checks on the order mart, backfill included: its key and non-null, non-negative measures."""
    return _build_table_report(spark, source_dir, "dim_orders")


def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return staged items with nulls, backfill included, once per null column."""
    items = _get_backfilled_models(spark, source_dir).read("stg_order_items")
    return get_failing_rows(
        items, _index_checks_by_column(map(NotNull, items.columns)), "column_name"
    )


def check_unique(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return duplicate event ids in the raw log, whether from exact duplicates, resends or corrections."""
    duplicates = Unique("id").violations(Sources(spark, source_dir)["web_events"])
    return duplicates.withColumnRenamed("id", "event_id")


def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return null or duplicate order keys, backfill included."""
    violations = PrimaryKey("order_id").violations(
        _get_backfilled_models(spark, source_dir).read("stg_orders")
    )
    return violations.withColumnRenamed("order_id", "primary_key")


def check_accepted_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order statuses and product departments that are not accepted values, backfill included."""
    models = _get_backfilled_models(spark, source_dir)
    checks_by_table = {
        "stg_orders": suite.ACCEPTED_STATUS_CHECK,
        "stg_products": suite.ACCEPTED_DEPARTMENT_CHECK,
    }
    violations_by_column = {
        check.column: check.violations(models.read(table)).withColumnRenamed(
            check.column, "bad_value"
        )
        for table, check in checks_by_table.items()
    }
    return union_with_label("column_name", violations_by_column)


def check_relationships(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orphaned items, backfill included, once per foreign key with no matching order or product."""
    models = _get_backfilled_models(spark, source_dir)
    return get_failing_rows(
        models.read("stg_order_items"),
        _index_checks_by_column(suite.ITEM_RELATIONSHIP_CHECKS),
        "column_name",
        models,
    )


def check_expression(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return out-of-order stage timestamps and retail prices below cost, with the shortfall in seconds or currency."""
    models = _get_live_models(spark, source_dir)
    checks = {check.label: check for check in suite.STAGE_SEQUENCE_CHECKS}
    seconds_early = F.coalesce(
        *(
            F.when(
                F.col("rule_name") == name,
                elapsed(check.column, suite.PREVIOUS_STAGE[check.column], SECOND),
            )
            for name, check in checks.items()
        )
    )
    order_violations = get_failing_rows(
        models.read("stg_orders"), checks, "rule_name"
    ).select(
        "rule_name", F.col("order_id").alias("row_id"), seconds_early.alias("shortfall")
    )
    product_violations = suite.PRICE_COVERS_COST_CHECK.violations(
        models.read("stg_products")
    ).select(
        F.lit(suite.PRICE_COVERS_COST_CHECK.label).alias("rule_name"),
        F.col("product_id").alias("row_id"),
        (F.col("cost") - F.col("retail_price")).alias("shortfall"),
    )
    return order_violations.unionByName(product_violations)


def check_between(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return prices, costs and item counts that are negative or NaN."""
    models = _get_live_models(spark, source_dir)

    def find_out_of_range(table: str, key: str, *columns: str) -> DataFrame:
        checks = {column: Between(column, minimum=0) for column in columns}
        bad_value = F.coalesce(
            *(
                F.when(F.col("column_name") == column, F.col(column))
                for column in columns
            )
        )
        return get_failing_rows(models.read(table), checks, "column_name").select(
            "column_name",
            F.col(key).alias("row_id"),
            bad_value.cast("double").alias("bad_value"),
        )

    return union_all(
        [
            find_out_of_range("stg_order_items", "order_item_id", "item_sale_price"),
            find_out_of_range("stg_products", "product_id", "cost", "retail_price"),
            find_out_of_range("stg_orders", "order_id", "num_items_ordered"),
        ]
    )


def check_scoped(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders once per missing stage timestamp that their status or a later stage requires."""
    orders = _get_live_models(spark, source_dir).read("stg_orders")
    return get_failing_rows(
        orders, _index_checks_by_column(suite.REQUIRED_STAGE_CHECKS), "column_name"
    )


def check_order_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report orders without items, items without an order, and mismatches between declared and actual item counts."""
    models = _get_live_models(spark, source_dir)
    problem = (
        F.when(~F.col("has_parent"), "no_order")
        .when(F.col("counted").isNull(), "no_items")
        .otherwise("count_mismatch")
    )
    return suite.ITEM_COUNT_CHECK.violations(
        models.read("stg_order_items"), models
    ).select(
        "order_id",
        "user_id",
        "status",
        "num_items_ordered",
        F.col("counted").alias("num_of_items_in_order"),
        problem.alias("problem"),
    )


def check_row_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the joined models whose row count differs from their parent table's, backfill included."""
    models = CountedModels(Sources(spark, source_dir).with_backfill())

    def find_count_mismatch(table: str, parent: str) -> DataFrame:
        check = RowCount(models.read(parent).count())
        return check.violations(models.read(table)).withColumn(
            "expected_rows", F.lit(check.expected).cast("long")
        )

    return union_with_label(
        "table_name",
        {
            table: find_count_mismatch(table, parent)
            for table, parent in SAME_GRAIN_PARENTS.items()
        },
    )


def check_failures_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the items that fail warning checks, without and then with the backfill, and compare the two runs."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "item_failures")
    for run_id, run_sources in enumerate((sources, sources.with_backfill()), start=1):
        store_failures(
            warehouse,
            LiveModels(run_sources),
            "stg_order_items",
            suite.ITEM_ROW_WARNINGS,
            run_id,
        )
    return compare_runs(
        warehouse, "stg_order_items", "order_item_id", first_run=1, second_run=2
    )


def orders_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split orders, backfill included, into published and quarantined, and return each with its `destination`."""
    warehouse = Warehouse.scratch(spark, "orders_quarantine")
    quarantine_orders(
        warehouse, _get_backfilled_models(spark, source_dir).read("stg_orders")
    )
    quarantined = warehouse.read(QUARANTINED_ORDERS.name).withColumn(
        "destination", F.lit("quarantine")
    )
    published = warehouse.read(PUBLISHED_ORDERS.name).withColumn(
        "destination", F.lit("published")
    )
    return quarantined.unionByName(published, allowMissingColumns=True)


def source_freshness(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report freshness for each hour of FRESHNESS_PERIOD, based on the events loaded by that hour."""
    return evaluate_hourly_freshness(
        get_latest_timestamp_by_hour(Sources(spark, source_dir)["web_events"]),
        *FRESHNESS_PERIOD
    )


def source_stale_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the periods in which each source was over 12 hours old (an error over 24), per freshness column."""
    sources = Sources(spark, source_dir)
    end = FRESHNESS_PERIOD[1]
    periods = {
        name: union_with_label(
            "time_column",
            {
                column: find_stale_periods(sources[name], column, end)
                for column in columns
            },
        )
        for name, columns in FRESHNESS_COLUMNS.items()
    }
    return union_with_label("source_name", periods)


def center_history_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return invalid rows, gaps, overlaps and open-version violations in the legacy system's center history."""
    return find_history_violations(Sources(spark, source_dir)["center_history_archive"])


def source_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each raw table's row count, and its first and last arrival time if it has an arrival column."""
    sources = Sources(spark, source_dir)

    def summarize_source(name: str) -> DataFrame:
        arrival = (
            F.col(ARRIVAL_COLUMNS[name])
            if name in ARRIVAL_COLUMNS
            else F.lit(None).cast("timestamp")
        )
        return sources[name].agg(
            F.count("*").alias("row_count"),
            F.min(arrival).alias("first_arrival"),
            F.max(arrival).alias("last_arrival"),
        )

    return union_with_label(
        "table_name", {name: summarize_source(name) for name in SCHEMAS}
    )


def source_column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile nulls, distinct values, skew and length for every column of the four main sources."""
    sources = Sources(spark, source_dir)
    return union_with_label(
        "table_name",
        {name: profile_columns(sources[name]) for name in PROFILED_SOURCES},
    )


def _get_live_models(spark: SparkSession, source_dir: str) -> LiveModels:
    return LiveModels(Sources(spark, source_dir))


def _get_backfilled_models(spark: SparkSession, source_dir: str) -> LiveModels:
    return LiveModels(Sources(spark, source_dir).with_backfill())


def _build_table_report(
    spark: SparkSession, source_dir: str, table_name: str
) -> DataFrame:
    models = CountedModels(Sources(spark, source_dir).with_backfill())
    return build_check_report(models, suite.get_table_checks(table_name)).drop(
        "table_name"
    )


def _index_checks_by_column(checks: Iterable[Check]) -> dict[str, Check]:
    return {check.column: check for check in checks}
