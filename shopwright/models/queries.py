"""Read-only views of the data model. Each takes a SparkSession and the source directory."""

from pyspark.sql import DataFrame, SparkSession

from shopwright.functions.links import register_brand_function
from shopwright.functions.times import utc
from shopwright.models.live import LiveModels
from shopwright.models.mart import order_totals, with_first_order
from shopwright.models.tables import CENTER_TRACKED_COLUMNS
from shopwright.operators.history import history_as_of
from shopwright.operators.reshape import (
    select_columns_by_prefix,
    rename_id_column,
    rank_by_frequency,
    union_with_label,
    value_counts,
)
from shopwright.sources.shop import Sources, read_with_inferred_schema

REPORTED_QUARTERS = (
    "2023-10",
    "2024-01",
    "2024-04",
    "2024-07",
    "2024-10",
    "2025-01",
    "2025-04",
)


def dim_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Preview the order mart as a single query plan over the live sources, without materializing any table."""
    return LiveModels(Sources(spark, source_dir)).read("dim_orders")


def stg_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest delivery of each event with its brand, matching a full refresh of the event table."""
    return LiveModels(Sources(spark, source_dir)).read("stg_events")


def order_item_measures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sum item sales, cost, profit and discount per `order_id`, including orders missing from the mart."""
    return order_totals(
        LiveModels(Sources(spark, source_dir)).summable_items(), departments=()
    )


def orders_with_first_order(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order with its customer's first order timestamp, to distinguish new from repeat business."""
    models = LiveModels(Sources(spark, source_dir))
    orders = with_first_order(
        models.read("stg_orders"), models.read("first_order_created")
    )
    return orders.select(
        "order_id",
        "user_id",
        "created_at",
        "first_order_created_at",
        "days_since_first_order",
    )


def first_order_created(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's first order timestamp, including backfill. Null user ids are grouped into one row."""
    return LiveModels(Sources(spark, source_dir).with_backfill("shop_orders")).read(
        "first_order_created"
    )


def center_history_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return distribution center snapshots as of each quarter start, from the legacy system's history."""
    quarter_starts = (utc(f"{month}-01") for month in REPORTED_QUARTERS)
    return history_as_of(
        Sources(spark, source_dir)["center_history_archive"],
        "id",
        CENTER_TRACKED_COLUMNS,
        *quarter_starts,
    )


def auto_stage(
    spark: SparkSession, source_dir: str, table_name: str = "order_items"
) -> DataFrame:
    """Stage any source using its inferred schema, keeping all columns and renaming `id` after the table."""
    return rename_id_column(
        read_with_inferred_schema(spark, f"{source_dir}/{table_name}.parquet"),
        table_name,
    )


def select_by_prefix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the mart's key and its `total`-prefixed columns, upper-casing the latter for export."""
    return select_columns_by_prefix(
        dim_orders(spark, source_dir), "total", keep=["order_id"]
    )


def column_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank order statuses and the departments of sold items by frequency, including nulls."""
    models = LiveModels(Sources(spark, source_dir))
    counts = {
        "order_status": value_counts(models.read("stg_orders"), "status"),
        "product_department": value_counts(
            models.units_sold(), "product_department", weight="units"
        ),
    }
    unioned = union_with_label(
        "column_name",
        {name: df.toDF("column_value", "occurrences") for name, df in counts.items()},
    )
    return rank_by_frequency(unioned, "column_value", within=["column_name"])


def brand_name_sql_function(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each distinct link with its brand and delivery count, using the `get_brand_name` SQL function."""
    register_brand_function(spark)
    return spark.sql(
        """
        SELECT web_link, get_brand_name(web_link) AS brand_name, deliveries
        FROM (SELECT uri AS web_link, count(*) AS deliveries FROM {web_events} GROUP BY uri)
        """,
        web_events=Sources(spark, source_dir)["web_events"],
    )
