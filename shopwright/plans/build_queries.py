"""End-to-end build and publish scenarios, each run in a scratch warehouse in the cluster's shared directory.

Each scenario takes a Spark session and the source directory, and returns the data it wrote or the run's
status. Use them to test a source delivery or a failure mode without touching production tables.
"""

import logging
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.functions.times import epoch_micros, utc
from shopwright.models import mart, staging
from shopwright.models.live import LiveModels
from shopwright.models.tables import (
    DEPARTMENTS,
    DIM_ORDERS,
    ORDER_ITEMS_PRODUCTS,
    STG_ORDER_ITEMS,
    STG_ORDERS,
    STG_PRODUCTS,
)
from shopwright.operators.reshape import union_with_label, union_all
from shopwright.plans.build import (
    build,
    build_mart,
    check_tables,
    rebuild_from,
    retry,
    run_production,
)
from shopwright.plans.onboarding import onboard
from shopwright.plans.seeds import load_seeds
from shopwright.plans.steps import BuildOptions
from shopwright.quality.failures import get_audit_table, count_failures_by_key
from shopwright.quality.suite import SUITE
from shopwright.session import checkpoint, create_local_dataframe, run_concurrently
from shopwright.sources.shop import Sources, get_latest_extract
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

EARLIER_RUN_TIME = utc("2025-03-29")
PRODUCTION_RUN_TIME = utc("2025-04-01")

# Key column of each built table.
TABLE_KEYS = {
    "stg_events": "event_id",
    "stg_orders": "order_id",
    "stg_order_items": "order_item_id",
    "stg_products_v1": "product_id",
    "stg_products": "product_id",
    "center_history": "id",
    "center_seed": "id",
    "order_items_products": "order_item_id",
    "dim_orders": "order_id",
}

# Maps each source without a model to its raw table name.
UNMODELLED_SOURCES = {
    "users": "customer",
    "distribution_centers": "center_extracts",
    "product_extracts": "product_extracts",
}

# Differences up to this tolerance are floating-point noise caused by summation order.
RESTATEMENT_THRESHOLD = 1e-5

DEPARTMENT_SALES = Table(
    "order_department_sales", "Each order's sales, in one column per department sold."
)


def production_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the scheduled build (freshness check, seed, history, events, staging, mart, checks) and report per table."""
    warehouse = Warehouse.scratch(spark, "production", in_catalog=True)
    outcomes = run_production(
        Sources(spark, source_dir), warehouse, PRODUCTION_RUN_TIME
    ).outcomes
    row_counts = _get_row_counts(warehouse, outcomes)
    rows = [
        (name, outcome.status, row_counts.get(name))
        for name, outcome in outcomes.items()
    ]
    return create_local_dataframe(
        spark, rows, "table_name STRING, status STRING, row_count BIGINT"
    )


def production_second_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run the scheduled build twice in one warehouse and summarize every table after each run.

    The second run merges events, extends the center history and overwrites the other tables.
    """
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "production_twice", in_catalog=True)

    def summarize_table(name: str) -> DataFrame:
        sales = (
            F.sum("total_sale_price")
            if name == DIM_ORDERS.name
            else F.lit(None).cast("double")
        )
        metrics_df = warehouse.read(name).agg(
            F.lit(name), F.count("*"), F.count_distinct(TABLE_KEYS[name]), sales
        )
        return metrics_df.toDF("name", "rows", "keys", "sales")

    rows = []
    for run_number, run_time in enumerate(
        (EARLIER_RUN_TIME, PRODUCTION_RUN_TIME), start=1
    ):
        outcomes = run_production(sources.as_of(run_time), warehouse, run_time).outcomes
        summaries = [
            summarize_table(name) for name in outcomes if warehouse.exists(name)
        ]
        table_metrics = (
            {row.name: row[1:] for row in union_all(summaries).collect()}
            if summaries
            else {}
        )
        rows += [
            (run_number, name, outcome.status, *table_metrics.get(name, [None] * 3))
            for name, outcome in outcomes.items()
        ]
    schema = "run BIGINT, table_name STRING, status STRING, row_count BIGINT, key_count BIGINT, sales_total DOUBLE"
    return create_local_dataframe(spark, rows, schema)


def order_mart_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart, validating every table. Return no rows on a blocking check failure or contract violation."""
    warehouse = Warehouse.scratch(spark, "order_mart")
    if build_mart(Sources(spark, source_dir), warehouse).succeeded:
        return warehouse.read(DIM_ORDERS.name)
    return create_local_dataframe(spark, [], DIM_ORDERS.contract.ddl)


def order_mart_build_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the mart, store check failures in audit tables, and return failure counts by row key."""
    warehouse = Warehouse.scratch(spark, "order_mart_failures")
    options = BuildOptions(PRODUCTION_RUN_TIME, DEPARTMENTS, store_failures=True)
    failures = {
        name: count_failures_by_key(
            warehouse,
            name,
            TABLE_KEYS[name],
            SUITE[name],
            epoch_micros(options.run_time),
        )
        for name in build_mart(Sources(spark, source_dir), warehouse, options).outcomes
        if warehouse.exists(get_audit_table(name).name)
    }
    return union_with_label("table_name", failures)


def orders_restage_and_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build with the order backfill, restage orders without it, and run every check that involves them."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "orders_restaged")
    unchecked_options = BuildOptions(departments=DEPARTMENTS, checked=False)
    build_mart(sources.with_backfill("shop_orders"), warehouse, unchecked_options)
    build(sources, warehouse, [STG_ORDERS.name], unchecked_options)
    schema = "table_name STRING, check_name STRING, severity STRING, failures BIGINT, status STRING"
    return create_local_dataframe(
        spark, check_tables(sources, warehouse, [STG_ORDERS.name]), schema
    )


def order_mart_run_unchecked(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the mart with the faulty backfill and no checks, to show the effect of invalid keys."""
    warehouse = Warehouse.scratch(spark, "order_mart_unchecked")
    warehouse.replace(
        DIM_ORDERS,
        LiveModels(Sources(spark, source_dir).with_backfill()).read(DIM_ORDERS.name),
    )
    return warehouse.read(DIM_ORDERS.name)


def order_mart_blocked_build(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build twice, the second time with invalid product data, which must leave downstream tables unchanged."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "order_mart_blocked")
    rows = []
    for build_number, run_sources in enumerate(
        (sources, sources.with_backfill("products")), start=1
    ):
        outcomes = build_mart(
            run_sources, warehouse, BuildOptions(departments=DEPARTMENTS)
        ).outcomes
        row_counts = _get_row_counts(warehouse, outcomes)
        rows += [
            (build_number, name, outcome.status, row_counts.get(name))
            for name, outcome in outcomes.items()
        ]
    return create_local_dataframe(
        spark, rows, "build BIGINT, table_name STRING, status STRING, row_count BIGINT"
    )


def order_mart_retry(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build with the faulty order backfill, retry without it, and show which attempt wrote each table."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "order_mart_retry")
    first_result = build_mart(
        sources.with_backfill("shop_orders"),
        warehouse,
        BuildOptions(departments=DEPARTMENTS),
    )
    final_result = retry(sources, warehouse)
    row_counts = _get_row_counts(warehouse, final_result.outcomes)
    rows = [
        (
            name,
            first_result.outcomes[name].status,
            outcome.status,
            outcome.written_by,
            row_counts.get(name),
        )
        for name, outcome in final_result.outcomes.items()
    ]
    schema = "table_name STRING, first_status STRING, final_status STRING, written_by BIGINT, row_count BIGINT"
    return create_local_dataframe(spark, rows, schema)


def order_mart_downstream_rebuild(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return orders whose cost or profit is restated when the current product catalog replaces its latest extract."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "order_mart_rebuild")
    options = BuildOptions(departments=DEPARTMENTS, checked=False)

    def read_cost_and_profit(prefix: str) -> DataFrame:
        return (
            warehouse.read(DIM_ORDERS.name)
            .groupBy("order_id")
            .agg(
                F.max("total_product_cost").alias(f"{prefix}_cost"),
                F.max("total_profit").alias(f"{prefix}_profit"),
            )
        )

    build_mart(
        sources.replacing(products=get_latest_extract(sources["product_extracts"])),
        warehouse,
        options,
    )
    baseline_df = checkpoint(read_cost_and_profit("old"))
    rebuild_from(sources, warehouse, STG_PRODUCTS.name, options)
    cost_changed, profit_changed = (
        (old.isNull() != new.isNull()) | (F.abs(new - old) > RESTATEMENT_THRESHOLD)
        for old, new in (
            (F.col("old_cost"), F.col("new_cost")),
            (F.col("old_profit"), F.col("new_profit")),
        )
    )
    restated_df = baseline_df.join(read_cost_and_profit("new"), "order_id").where(
        cost_changed | profit_changed
    )
    return restated_df.select(
        "order_id", "old_cost", "new_cost", "old_profit", "new_profit"
    )


def order_mart_contract_check(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validate the mart's schema (backfill included) against its contract, and publish only if they match."""
    models = LiveModels(Sources(spark, source_dir).with_backfill())
    departments = mart.get_departments_with_sales(models.units_sold(), weight="units")
    mart_df = mart.order_mart(
        models.read("stg_orders"), models.summable_items(), departments
    )
    column_results = DIM_ORDERS.contract.compare(mart_df.schema)
    _try_to_publish(
        Warehouse.scratch(spark, "order_mart_contract"), DIM_ORDERS, mart_df
    )
    schema = "column_name STRING, contract_position BIGINT, expected_type STRING, actual_type STRING, verdict STRING"
    return create_local_dataframe(spark, column_results, schema)


def stg_orders_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish staged orders as a documented table, and read it back by its catalog name."""
    warehouse = Warehouse.scratch(spark, "staged_orders", in_catalog=True)
    warehouse.replace(
        STG_ORDERS, staging.stage_orders(Sources(spark, source_dir)["shop_orders"])
    )
    return spark.table(warehouse.database.qualified(STG_ORDERS.name))


def stg_order_items_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish staged items, then republish with the backfill. Writes with null keys leave the table unchanged."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "staged_items")
    for run_sources in (sources, sources.with_backfill("order_items")):
        _try_to_publish(
            warehouse,
            STG_ORDER_ITEMS,
            staging.stage_order_items(run_sources["order_items"]),
        )
    if warehouse.exists(STG_ORDER_ITEMS.name):
        return warehouse.read(STG_ORDER_ITEMS.name)
    return create_local_dataframe(spark, [], STG_ORDER_ITEMS.contract.ddl)


def product_versions_publish(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish both versions of the staged products, and read them back by pinned version and by unversioned name."""
    products = Sources(spark, source_dir)["products"]
    warehouse = Warehouse.scratch(spark, "product_versions", in_catalog=True)
    versions = {
        version: staging.stage_products(products, version)
        for version in staging.PRODUCT_VERSIONS
    }
    warehouse.publish_versions(STG_PRODUCTS, versions)
    latest_df = warehouse.read(STG_PRODUCTS.name)
    pinned_dfs = {
        f"v{version}": latest_df.limit(0).unionByName(
            warehouse.read(STG_PRODUCTS.version(version).name), allowMissingColumns=True
        )
        for version in versions
    }
    return union_with_label("read_as", {**pinned_dfs, "latest": latest_df})


def order_items_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish order items enriched with product department, cost and list price, plus item profit and discount."""
    warehouse = Warehouse.scratch(spark, "priced_items")
    models = LiveModels(Sources(spark, source_dir))
    warehouse.publish_versions(STG_PRODUCTS, {2: models.read("stg_products")})
    products_v2_df = warehouse.read(STG_PRODUCTS.version(2).name)
    warehouse.replace(
        ORDER_ITEMS_PRODUCTS,
        mart.price_items(models.read("stg_order_items"), products_v2_df),
    )
    return warehouse.read(ORDER_ITEMS_PRODUCTS.name)


def department_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish order sales (backfill included) pivoted by department, and return them unpivoted.

    Nothing is written if department names differ only in case, because their column names would collide.
    """
    models = LiveModels(Sources(spark, source_dir).with_backfill())
    departments = mart.get_departments_with_sales(models.units_sold(), weight="units")
    warehouse = Warehouse.scratch(spark, "department_sales")
    if departments:
        pivoted_df = (
            models.summable_items()
            .groupBy("order_id")
            .agg(*mart.department_sales_aggs(departments))
        )
        _try_to_publish(warehouse, DEPARTMENT_SALES, pivoted_df)
    if not warehouse.exists(DEPARTMENT_SALES.name):
        return create_local_dataframe(
            spark, [], "order_id BIGINT, column_name STRING, amount DOUBLE"
        )
    columns = [quoted(mart.department_column(department)) for department in departments]
    return warehouse.read(DEPARTMENT_SALES.name).unpivot(
        "order_id", columns, "column_name", "amount"
    )


def seed_csv_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the manually maintained center CSVs into tables, and return their records and any rejected files."""
    return load_seeds(
        Warehouse.scratch(spark, "seeds"),
        Sources(spark, source_dir)["center_csv_files"],
    )


def source_onboarding(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage and publish the sources that have no model yet, and report their columns, nulls and key violations."""
    warehouse = Warehouse.scratch(spark, "onboarding", in_catalog=True)
    paths = {
        name: f"{source_dir}/{table}.parquet"
        for name, table in UNMODELLED_SOURCES.items()
    }
    return union_all(
        run_concurrently(
            spark, lambda name: onboard(warehouse, name, paths[name]), paths
        )
    )


def _try_to_publish(warehouse: Warehouse, table: Table, df: DataFrame) -> None:
    try:
        warehouse.replace(table, df)
    except RejectedWrite as exc:
        log.error("%s was not published: %s", table.name, exc)


def _get_row_counts(warehouse: Warehouse, table_names: Iterable[str]) -> dict[str, int]:
    """Return row counts for the given tables, skipping any that do not exist."""
    count_dfs = [
        warehouse.read(name).agg(
            F.lit(name).alias("table_name"), F.count("*").alias("row_count")
        )
        for name in table_names
        if warehouse.exists(name)
    ]
    return dict(union_all(count_dfs).collect()) if count_dfs else {}
