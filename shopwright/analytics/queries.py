"""Business reports over the live sources. Each takes a Spark session and the source directory."""

from pyspark.sql import DataFrame, SparkSession

from shopwright.analytics import (
    attribution,
    centers,
    customers,
    fulfilment,
    metrics,
    products,
    sessions,
    sketches,
    traffic,
)
from shopwright.sources.seeds import center_seed
from shopwright.sources.shop import SALES_SOURCES, Sources, read_sources
from shopwright.storage.warehouse import Warehouse


def daily_order_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return order count, revenue, average order value, margin and trailing revenue for every calendar day."""
    return metrics.compute_daily_metrics(
        *read_sources(spark, source_dir, *SALES_SOURCES)
    )


def order_metrics_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return a cube of order metrics over month, status and weekend for dashboards."""
    return metrics.build_metrics_cube(*read_sources(spark, source_dir, *SALES_SOURCES))


def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return retention and cumulative revenue per user for each monthly cohort of new customers."""
    return customers.compute_cohort_retention(
        *read_sources(spark, source_dir, "shop_orders", "order_items")
    )


def customer_value_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each customer's order count, revenue, and recency, frequency and spend (RFM) quintiles."""
    return customers.compute_rfm_scores(
        *read_sources(spark, source_dir, "shop_orders", "order_items")
    )


def top_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten products by revenue per month and department."""
    return products.rank_best_sellers(*read_sources(spark, source_dir, *SALES_SOURCES))


def brand_profitability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return profit after discounts and returns per brand and department, excluding cancelled orders."""
    return products.compute_brand_earnings(
        *read_sources(spark, source_dir, *SALES_SOURCES)
    )


def brand_views_and_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly page views and sales per brand."""
    return products.compute_brand_interest(
        *read_sources(spark, source_dir, "web_events", *SALES_SOURCES)
    )


def basket_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return product pairs bought together in at least three orders, with confidence and lift."""
    return products.find_frequent_product_pairs(
        *read_sources(spark, source_dir, "order_items")
    )


def item_margins_at_order_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each item's profit and discount using the catalog as of the order time instead of the current one."""
    return products.compute_margins_at_order_time(
        *read_sources(
            spark, source_dir, "order_items", "shop_orders", "product_extracts"
        )
    )


def fulfilment_lead_times(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return lead times for shipping, delivery and returns by order month."""
    return fulfilment.compute_lead_times(
        *read_sources(spark, source_dir, "shop_orders")
    )


def open_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the orders awaiting shipment, in transit and overdue at the end of each day."""
    return fulfilment.compute_daily_backlog(
        *read_sources(spark, source_dir, "shop_orders")
    )


def centers_with_seed(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current distribution centers combined with the manually maintained seed data."""
    sources = Sources(spark, source_dir)
    return centers.get_current_centers(sources["center_extracts"], center_seed(sources))


def center_change_log(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return changes between consecutive center extracts, including removals, whose history records stay open."""
    return centers.detect_center_changes(
        *read_sources(spark, source_dir, "center_extracts")
    )


def session_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each session's user, time range, landing and exit URLs, purchase flag and missing event count."""
    return sessions.summarize_sessions(*read_sources(spark, source_dir, "web_events"))


def session_conversion(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the session conversion rate per day and traffic source."""
    return sessions.compute_conversion_by_source(
        *read_sources(spark, source_dir, "web_events")
    )


def session_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the sessions that reach each step of the ordered funnel: product page, cart, purchase."""
    return sessions.compute_funnel_by_source(
        *read_sources(spark, source_dir, "web_events")
    )


def order_last_touch(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute each order and its revenue to the traffic source of the buyer's last preceding event."""
    return attribution.attribute_last_touch(
        *read_sources(spark, source_dir, "shop_orders", "order_items", "web_events")
    )


def channel_removal_attribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Attribute purchases to traffic sources in proportion to their Markov chain removal effects."""
    return attribution.compute_removal_effects(
        *read_sources(spark, source_dir, "web_events")
    )


def event_lateness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the delay distribution of first deliveries and redeliveries, used to size the load's lookback window."""
    return traffic.compute_lateness_profile(
        *read_sources(spark, source_dir, "web_events")
    )


def incremental_lookback(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the deliveries a daily event load would miss for each lookback window from 1 to 14 days."""
    return traffic.compute_lookback_losses(
        *read_sources(spark, source_dir, "web_events")
    )


def event_volume_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly event counts per traffic source, flagging anomalously high or low volumes."""
    return traffic.detect_volume_anomalies(
        *read_sources(spark, source_dir, "web_events")
    )


def page_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each page's PageRank score based on the shop's browsing traffic."""
    return traffic.compute_page_rank_scores(
        *read_sources(spark, source_dir, "web_events")
    )


def visitor_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve anonymous and signed-in sessions into identity groups by shared accounts and addresses."""
    return traffic.resolve_visitor_identities(
        *read_sources(spark, source_dir, "web_events")
    )


def approx_active_users(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate daily, weekly and 28-day active users from one stored sketch per day."""
    warehouse = Warehouse.scratch(spark, "user_sketches")
    sketches.store_user_sketches(
        warehouse, *read_sources(spark, source_dir, "web_events")
    )
    return sketches.estimate_active_users(warehouse)


def approx_order_value_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the median and the 90th and 99th percentiles of order value per month."""
    return sketches.estimate_order_value_quantiles(
        *read_sources(spark, source_dir, "shop_orders", "order_items")
    )


def approx_frequent_links(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find heavy-hitter URLs (at least 0.1% of raw log rows) without counting every URL."""
    return sketches.estimate_frequent_links(
        *read_sources(spark, source_dir, "web_events")
    )


def approx_channel_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic sources."""
    return sketches.estimate_audience_overlap(
        *read_sources(spark, source_dir, "web_events")
    )
