"""Tests that each deterministic query returns the same rows as its equivalent SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress

import pytest

from shopwright.analytics import equivalent_sql as report_sql
from shopwright.analytics import queries as report_queries
from shopwright.models import equivalent_sql as model_sql
from shopwright.models import queries as model_queries
from shopwright.plans import build_queries, load_queries
from shopwright.plans import equivalent_sql as plan_sql
from shopwright.quality import equivalent_sql as quality_sql
from shopwright.quality import queries as quality_queries
from shopwright.sources import equivalent_sql as source_sql
from shopwright.streaming import equivalent_sql as stream_sql
from shopwright.streaming import queries as stream_queries
from tests.support.compare import assert_matches_sql

SQL_BY_QUERY = {
    build_queries.production_run: plan_sql.PRODUCTION_OUTCOMES,
    build_queries.production_second_run: plan_sql.TWO_PRODUCTION_RUNS,
    build_queries.order_mart_build: plan_sql.CHECKED_MART,
    build_queries.order_mart_build_failures: quality_sql.BUILD_FAILURES,
    build_queries.orders_restage_and_check: quality_sql.CHECKS_ON_RESTAGED_ORDERS,
    build_queries.order_mart_run_unchecked: plan_sql.UNCHECKED_MART,
    build_queries.order_mart_blocked_build: plan_sql.BLOCKED_BUILD_OUTCOMES,
    build_queries.order_mart_retry: plan_sql.RETRY_OUTCOMES,
    build_queries.order_mart_downstream_rebuild: plan_sql.RESTATED_ORDERS,
    build_queries.order_mart_contract_check: plan_sql.MART_CONTRACT_RESULTS,
    build_queries.stg_orders_publish: plan_sql.PUBLISHED_ORDERS,
    build_queries.stg_order_items_publish: plan_sql.PUBLISHED_ITEMS,
    build_queries.product_versions_publish: plan_sql.PRODUCT_VERSION_READS,
    build_queries.order_items_products: plan_sql.PRICED_ITEMS,
    build_queries.department_pivot: plan_sql.ORDER_DEPARTMENT_SALES,
    build_queries.seed_csv_load: source_sql.CSV_RECORDS,
    load_queries.events_full_refresh: model_sql.STAGED_EVENTS,
    load_queries.events_incremental_load: plan_sql.INCREMENTALLY_LOADED_EVENTS,
    load_queries.events_load_audit: plan_sql.MISSED_EVENTS,
    load_queries.events_load_after_outage: plan_sql.OUTAGE_DUPLICATES_BY_DAY,
    load_queries.events_load_restart: plan_sql.EVENTS_AFTER_TWO_LOADS,
    load_queries.events_schema_append: plan_sql.EVENTS_AFTER_COLUMN_CHANGE,
    load_queries.events_merge_by_arrival: plan_sql.EVENTS_MERGED_BY_ARRIVAL,
    load_queries.center_snapshot: plan_sql.CENTER_VERSIONS,
    load_queries.center_history_migration: plan_sql.MIGRATED_CENTER_VERSIONS,
    load_queries.product_snapshot_by_timestamp: plan_sql.PRODUCT_VERSIONS_BY_UPDATE,
    load_queries.order_mart_incremental: plan_sql.INCREMENTAL_MART_ROWS,
    model_queries.dim_orders: model_sql.ORDER_MART,
    model_queries.stg_events: model_sql.STAGED_EVENTS,
    model_queries.order_item_measures: model_sql.ORDER_TOTALS,
    model_queries.orders_with_first_order: model_sql.ORDERS_WITH_FIRST_ORDER,
    model_queries.first_order_created: model_sql.FIRST_ORDERS,
    model_queries.center_history_as_of: model_sql.CENTERS_BY_QUARTER,
    model_queries.auto_stage: model_sql.AUTO_STAGED_ITEMS,
    model_queries.select_by_prefix: model_sql.UPPER_CASE_TOTALS,
    model_queries.column_values: model_sql.RANKED_COLUMN_VALUES,
    model_queries.brand_name_sql_function: model_sql.LINK_BRANDS,
    quality_queries.check_suite_report: quality_sql.SUITE_REPORT,
    quality_queries.orders_check_report: quality_sql.ORDERS_REPORT,
    quality_queries.order_items_check_report: quality_sql.ITEMS_REPORT,
    quality_queries.products_check_report: quality_sql.PRODUCTS_REPORT,
    quality_queries.item_margins_check_report: quality_sql.MARGINS_REPORT,
    quality_queries.order_mart_check_report: quality_sql.MART_REPORT,
    quality_queries.check_not_null: quality_sql.ITEMS_WITH_NULLS,
    quality_queries.check_unique: quality_sql.DUPLICATE_EVENT_IDS,
    quality_queries.check_primary_key: quality_sql.ORDER_KEY_VIOLATIONS,
    quality_queries.check_accepted_values: quality_sql.UNKNOWN_VALUES,
    quality_queries.check_relationships: quality_sql.ORPHANED_ITEMS,
    quality_queries.check_expression: quality_sql.RULE_VIOLATIONS,
    quality_queries.check_between: quality_sql.VALUES_OUT_OF_RANGE,
    quality_queries.check_scoped: quality_sql.MISSING_STAGE_TIMES,
    quality_queries.check_order_reconciliation: quality_sql.ORDER_RECONCILIATION,
    quality_queries.check_row_count: quality_sql.ROW_COUNT_MISMATCHES,
    quality_queries.check_failures_store: quality_sql.ITEM_FAILURES_BY_RUN,
    quality_queries.orders_quarantine: quality_sql.CLASSIFIED_ORDERS,
    quality_queries.source_freshness: quality_sql.HOURLY_FRESHNESS,
    quality_queries.source_stale_periods: quality_sql.STALE_PERIODS,
    quality_queries.center_history_check: quality_sql.HISTORY_VIOLATIONS,
    quality_queries.source_scan: quality_sql.SOURCE_INVENTORY,
    quality_queries.source_column_profile: quality_sql.COLUMN_PROFILES,
    report_queries.daily_order_metrics: report_sql.DAILY_METRICS,
    report_queries.order_metrics_cube: report_sql.METRICS_CUBE,
    report_queries.cohort_retention: report_sql.COHORT_RETENTION,
    report_queries.customer_value_scores: report_sql.CUSTOMER_SCORES,
    report_queries.top_products: report_sql.BEST_SELLERS,
    report_queries.brand_profitability: report_sql.BRAND_EARNINGS,
    report_queries.brand_views_and_sales: report_sql.BRAND_INTEREST,
    report_queries.basket_pairs: report_sql.PRODUCT_PAIRS,
    report_queries.item_margins_at_order_time: report_sql.MARGINS_AT_ORDER_TIME,
    report_queries.fulfilment_lead_times: report_sql.LEAD_TIMES,
    report_queries.open_order_backlog: report_sql.DAILY_BACKLOG,
    report_queries.centers_with_seed: report_sql.CURRENT_CENTERS,
    report_queries.center_change_log: report_sql.CENTER_CHANGES,
    report_queries.session_summary: report_sql.SESSION_SUMMARIES,
    report_queries.session_conversion: report_sql.DAILY_CONVERSION,
    report_queries.session_funnel: report_sql.FUNNEL_COUNTS,
    report_queries.order_last_touch: report_sql.LAST_TOUCHES,
    report_queries.event_lateness_profile: report_sql.LATENESS_PROFILE,
    report_queries.incremental_lookback: report_sql.LOOKBACK_LOSSES,
    report_queries.event_volume_anomalies: report_sql.VOLUME_ANOMALIES,
    stream_queries.streaming_event_upsert: model_sql.STAGED_EVENTS,
    stream_queries.streaming_late_event_routing: stream_sql.ROUTED_DELIVERIES,
    stream_queries.streaming_price_history: stream_sql.PRICE_VERSIONS,
    stream_queries.streaming_brand_traffic: stream_sql.HOURLY_BRAND_VIEWS,
    stream_queries.streaming_user_visits: stream_sql.VISITS,
    stream_queries.streaming_abandoned_carts: stream_sql.ABANDONED_SESSIONS,
    stream_queries.streaming_order_totals: stream_sql.RUNNING_ORDER_TOTALS,
    stream_queries.streaming_purchase_order_match: stream_sql.PURCHASES_WITH_ORDERS,
    stream_queries.streaming_check_monitor: stream_sql.HOURLY_KEY_CHECK_RESULTS,
    stream_queries.streaming_freshness_alerts: stream_sql.STALE_HOURS,
}

# The edge-case dataset fails the blocking checks, so also compare the builds on data that passes them.
BUILD_QUERIES = (
    build_queries.production_run,
    build_queries.production_second_run,
    build_queries.order_mart_build,
    build_queries.order_mart_build_failures,
    build_queries.order_mart_blocked_build,
    build_queries.order_mart_retry,
    build_queries.stg_order_items_publish,
    build_queries.seed_csv_load,
)

CASES = [("odd", query) for query in SQL_BY_QUERY] + [
    ("sample", query) for query in BUILD_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, odd_shop):
    """Run the selected cases concurrently, since Spark's scheduling overhead dominates on small data."""
    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    source_dirs = {"odd": odd_shop}
    if any(dataset == "sample" for dataset, _ in selected_cases):
        with suppress(pytest.skip.Exception):
            source_dirs["sample"] = str(
                request.getfixturevalue("data_root") / "sf0.001"
            )

    def compare(dataset, query):
        assert_matches_sql(
            query(spark, source_dirs[dataset]),
            source_dirs[dataset],
            SQL_BY_QUERY[query],
        )

    pool = ThreadPoolExecutor(6)
    yield {
        case: pool.submit(compare, *case)
        for case in selected_cases
        if case[0] in source_dirs
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "case", CASES, ids=lambda case: f"{case[1].__name__}-{case[0]}"
)
def test_query_matches_equivalent_sql(comparisons, case):
    if case not in comparisons:
        pytest.skip("needs the sample data")
    comparisons[case].result()
