"""Queries that replay a streaming job over all of its source data and return its output table.

Every query takes a SparkSession and the source directory. The replay writes to a new
warehouse in several micro-batches, stopping and restarting the stream between them.
"""

from pyspark.sql import DataFrame, SparkSession

from shopwright.models.events import ARRIVAL_ORDER
from shopwright.models.tables import STG_EVENTS
from shopwright.sources.shop import Sources
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse
from shopwright.streaming import activity, ingest, monitors, orders
from shopwright.streaming.job import StreamJob


def streaming_event_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the upserted event staging table, which matches a full refresh however late events arrive."""
    return _replay(spark, source_dir, ingest.EVENT_UPSERT, STG_EVENTS).drop(
        *ARRIVAL_ORDER
    )


def streaming_late_event_routing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deliveries routed to the late-events table because the three-day lookback would have missed them."""
    late_events = _replay(
        spark, source_dir, ingest.LATE_EVENT_ROUTING, ingest.LATE_EVENTS
    )
    return late_events.selectExpr(
        "delivery_id", "id AS event_id", "created_at", "loaded_at", "cutoff", "reason"
    )


def streaming_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of product costs and list prices, built from streamed catalog extracts."""
    history = _replay(spark, source_dir, ingest.PRICE_HISTORY_JOB, ingest.PRICE_HISTORY)
    return history.select(
        "id", "version_number", *ingest.PRICE_COLUMNS, "valid_from", "valid_to"
    )


def streaming_brand_traffic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return page views per brand and hour, updated as late events arrive."""
    return _replay(spark, source_dir, activity.BRAND_TRAFFIC, activity.BRAND_VIEWS)


def streaming_user_visits(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sessionize signed-in users' events with a 30-minute inactivity gap. A late event may merge two visits."""
    return _replay(spark, source_dir, activity.USER_VISITS, activity.VISITS)


def streaming_abandoned_carts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return sessions with cart activity but no purchase within an hour of their last cart event."""
    carts = _replay(spark, source_dir, activity.ABANDONED_CARTS, activity.CARTS)
    return carts.where("abandoned").select(
        "session_id", "user_id", "last_cart_at", "cart_events"
    )


def streaming_order_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each order's sales, cost, profit and discount, updated incrementally as its items arrive."""
    job = orders.order_totals_job(Sources(spark, source_dir)["products"])
    return _replay(spark, source_dir, job, orders.RUNNING_TOTALS)


def streaming_purchase_order_match(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each purchase event left-joined to the orders its user placed in the next ten minutes."""
    return _replay(
        spark, source_dir, orders.PURCHASE_ORDER_MATCH_JOB, orders.PURCHASE_MATCHES
    )


def streaming_check_monitor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return data quality results per arrival hour for null or duplicate IDs and null or future timestamps."""
    return _replay(
        spark, source_dir, monitors.CHECK_MONITOR_JOB, monitors.HOURLY_CHECK_RESULTS
    )


def streaming_freshness_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the stream's hourly freshness warnings (latest event over 12 hours old) and errors (over 24)."""
    hourly_checks = _replay(
        spark,
        source_dir,
        monitors.freshness_job(wall_clock=False),
        monitors.FRESHNESS_LOG,
    )
    return hourly_checks.where("due AND status <> 'pass'").select(
        "checked_at", "max_created_at", "age_hours", "status"
    )


def _replay(
    spark: SparkSession, source_dir: str, job: StreamJob, table: Table
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, job.name)
    job.replay(Sources(spark, source_dir), warehouse)
    df = warehouse.read(table.name)
    return df.drop(table.partition_by) if table.partition_by else df
