"""Query tests on small synthetic datasets, with expected results calculated by hand from each query's rules."""

from datetime import date, timedelta
from itertools import count

import pytest

from shopwright.analytics import queries as reports
from shopwright.functions.times import HOUR, MICROSECOND, utc
from shopwright.models import queries as models
from shopwright.plans import load_queries as loads
from shopwright.quality import queries as quality
from tests.support.inspect import multiset, collect_rows
from tests.support.shop import HEADER, write_shop

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
CATALOG = [
    {
        "id": 1,
        "cost": 4.0,
        "retail_price": 12.0,
        "department": "Men",
        "brand": "Elm Tree",
    },
    {"id": 2, "department": "Women", "brand": " "},
]


def day(day_number):
    """Return midnight UTC on the given day, where day 1 is Saturday, 1 March 2025."""
    return utc("2025-03-01") + timedelta(days=day_number - 1)


def table(columns, *rows):
    return [dict(zip(columns.split(), row, strict=True)) for row in rows]


def make_events(columns, *rows):
    """Build event deliveries in arrival order. Each defaults to a new event in session "s" on day 1."""
    defaults = {"session_id": "s", "created_at": day(1), "loaded_at": day(1)}
    return [
        {"id": n, "delivery_id": n, **defaults, **row}
        for n, row in enumerate(table(columns, *rows))
    ]


def items(*rows):
    return [
        {"id": n, **row}
        for n, row in enumerate(table("order_id product_id sale_price", *rows))
    ]


@pytest.fixture
def run(spark, tmp_path):
    run_ids = count()
    return lambda query, **tables: query(
        spark, write_shop(tmp_path / str(next(run_ids)), **tables)
    )


def test_cube_computes_ratios_per_group_and_distinguishes_null_status_from_total(run):
    orders = table(
        "order_id created_at status",
        (1, day(1), None),
        (2, day(3), "Complete"),
        (3, day(3), "Complete"),
    )
    order_items = items((1, 1, 10.0), (2, 1, 8.0), (2, 99, 12.0))
    cube_df = run(
        reports.order_metrics_cube,
        shop_orders=orders,
        order_items=order_items,
        products=CATALOG,
    )
    assert cube_df.count() == 14
    assert collect_rows(
        cube_df.where("NOT by_month AND NOT by_weekend"),
        "by_status",
        "order_status",
        *cube_df.columns[-5:],
    ) == multiset(
        (False, None, 3, 30, 10, 10, 1 / 3),
        (True, None, 1, 10, 6, 10, 0.6),
        (True, "Complete", 2, 20, 4, 10, 0.2),
    )


def test_cohort_period_is_thirty_full_days_from_first_order(run):
    order_rows = [
        (1, 7, day(1)),
        (2, 7, day(31) - MICROSECOND),
        (3, 7, day(31)),
        (4, 8, day(31)),
        (5, None, day(1)),
    ]
    order_items = items((1, 1, 10.0), (2, 1, 2.0), (3, 1, 8.0), (5, 1, 99.0))
    result_df = run(
        reports.cohort_retention,
        shop_orders=table("order_id user_id created_at", *order_rows),
        order_items=order_items,
    )
    assert collect_rows(result_df) == multiset(
        (MARCH, 0, 2, 2, 1, 12, 6), (MARCH, 1, 1, 2, 0.5, 8, 10)
    )


def test_customers_tied_after_rounding_get_same_score(run):
    orders = table(
        "order_id user_id created_at",
        (1, 7, day(1)),
        (1, 7, day(1)),
        (2, 8, day(2)),
        (3, 9, day(3)),
    )
    result_df = run(
        reports.customer_value_scores,
        shop_orders=orders,
        order_items=items((1, 1, 5.0), (2, 1, 10.001)),
    )
    assert collect_rows(result_df.drop("first_order_at", "last_order_at")) == multiset(
        (7, 2, 10, 1, 4, 2), (8, 1, 10, 2, 1, 2), (9, 1, 0, 4, 1, 1)
    )


def test_top_products_returns_ten_and_breaks_ties_by_lowest_id(run):
    result_df = run(
        reports.top_products,
        shop_orders=table("order_id created_at", (1, day(1))),
        order_items=items(
            *((1, n, 5.001 if n == 10 else 5.0) for n in range(12)),
            (1, 11, None),
            (1, 11, 1.0),
        ),
        products=[{"id": n, "department": "Men", "cost": 1.0} for n in range(12)],
    )
    assert collect_rows(result_df, *result_df.columns[2:]) == multiset(
        (1, 11, 3, 6, 4), *((n + 2, n, 1, 5, 4) for n in range(9))
    )


def test_views_and_sales_join_on_brand_key_ignoring_case_and_spaces(run):
    uris = [
        "/d/brand/ELMtree?page=2",
        "/d/brand/elmtree/sale",
        "/d/brand/?",
        "/brand/elmtree",
    ]
    result_df = run(
        reports.brand_views_and_sales,
        web_events=make_events(
            "uri created_at",
            *((uri, day(1)) for uri in uris),
            ("/d/brand/oak", day(32)),
        ),
        shop_orders=table("order_id created_at", (1, day(31))),
        order_items=items((1, 1, 9.0), (1, 1, None), (1, 2, 5.0)),
        products=CATALOG,
    )
    assert collect_rows(result_df) == multiset(
        (MARCH, "elmtree", 2, 1, 2, 9), (APRIL, "oak", 1, 1, 0, 0)
    )


def test_item_cost_uses_latest_extract_as_of_order_time(run):
    result_df = run(
        reports.item_margins_at_order_time,
        shop_orders=table(
            "order_id created_at", (1, day(1)), (2, day(2)), (2, day(9)), (3, day(9))
        ),
        order_items=items((1, 1, 10.0), (2, 1, 10.0), (3, 1, 10.0)),
        product_extracts=table(
            "id cost extracted_at",
            (1, 3.0, day(2)),
            (1, 4.0, day(2)),
            (1, None, day(5)),
        ),
    )
    assert collect_rows(
        result_df, "order_item_id", "version_at", "item_profit"
    ) == multiset((0, None, None), (1, day(2), 6), (2, day(5), None))


def test_lead_times_exclude_negative_durations_and_do_not_interpolate_percentiles(run):
    orders = [
        {"created_at": day(1), "shipped_at": day(1) + hours * HOUR}
        for hours in (-1, 0, 1, 2, 9)
    ]
    orders[-1]["delivered_at"] = day(1)
    assert collect_rows(
        run(reports.fulfilment_lead_times, shop_orders=orders)
    ) == multiset(
        (MARCH, "ship", 4, 1, 3, 1, 9), (MARCH, "deliver", 0, 1, None, None, None)
    )


def test_backlog_uses_midnight_cutoff_and_marks_orders_overdue_after_seven_days(run):
    orders = table(
        "created_at shipped_at delivered_at status",
        *(
            (day(1), None, None, None),
            (day(1), day(2), day(4) - MICROSECOND, "Complete"),
        ),
        *((day(8), None, day(1), "Complete"), (day(20), None, None, "Cancelled")),
    )
    expected_counts = [(2, 0, 0), (1, 1, 0), *[(1, 0, 0)] * 5, (1, 0, 1)]
    assert collect_rows(
        run(reports.open_order_backlog, shop_orders=orders)
    ) == multiset(
        *(
            (day(day_number).date(), *daily_counts)
            for day_number, daily_counts in enumerate(expected_counts, 1)
        )
    )


def test_seed_is_unioned_with_latest_extract_and_null_ids_do_not_conflict(run):
    result_df = run(
        reports.centers_with_seed,
        center_extracts=table(
            "id extracted_at", (2, day(1)), (1, day(2)), (None, day(2))
        ),
        center_csv_files=table(
            "file_name csv_text", ("centers_new.csv", f"{HEADER}\n1,a,,\n2,b,,\n,c,,")
        ),
    )
    assert collect_rows(result_df, "id", "origin", "id_clash") == multiset(
        (1, "source", True),
        (None, "source", False),
        (1, "seed", True),
        (2, "seed", False),
        (None, "seed", False),
    )


def test_change_log_marks_reappearing_center_as_added(run):
    center_rows = [
        (1, "a", 1),
        (2, "b", 1),
        (1, "A", 2),
        (1, "A", 3),
        (1, None, 3),
        (2, "b", 3),
    ]
    extracts = [
        {"id": center_id, "name": name, "extracted_at": day(day_number)}
        for center_id, name, day_number in center_rows
    ]
    result_df = run(reports.center_change_log, center_extracts=extracts)
    assert collect_rows(result_df, *result_df.columns[:5]) == multiset(
        (1, day(2), "changed", "a", "A"),
        (2, day(2), "removed", "b", None),
        (2, day(3), "added", None, "b"),
    )


def test_missing_events_are_counted_across_64_bit_bitmap_words(run):
    events = make_events(
        "sequence_number user_id uri",
        *(
            (63, 7, None),
            (64, 8, "/a"),
            (64, None, "/b"),
            (65, None, "/c"),
            (0, None, "/d"),
            (200, None, "/e"),
        ),
    )
    assert collect_rows(run(reports.session_summary, web_events=events)) == multiset(
        ("s", 8, day(1), day(1), 6, None, None, "/e", False, 196)
    )


def test_conversion_uses_session_start_date_and_deduplicates_redelivered_events(run):
    events = make_events(
        "id session_id created_at traffic_source event_type",
        *((1, "a", day(1), None, "home"), (2, "a", day(2), "Email", "purchase")),
        *((3, "b", day(1), None, "purchase"), (3, "b", day(1), None, "Purchase")),
    )
    assert collect_rows(run(reports.session_conversion, web_events=events)) == multiset(
        (MARCH, None, 2, 1, 1, 0.5)
    )


def test_funnel_counts_steps_only_in_order(run):
    session_paths = {
        "a": "cart product purchase cart product purchase",
        "b": "product purchase",
        "c": "cart purchase",
    }
    steps = [
        (session_id, step, day(1) + n * HOUR)
        for session_id, path in session_paths.items()
        for n, step in enumerate(path.split())
    ]
    result_df = run(
        reports.session_funnel,
        web_events=make_events("session_id event_type created_at", *steps),
    )
    assert collect_rows(result_df) == multiset((None, 3, 2, 1, 1, 4 * 3600))


def test_lateness_counts_full_days_and_identifies_first_delivery_despite_null_event_time(
    run,
):
    events = make_events(
        "id created_at loaded_at",
        *((1, day(5), day(1)), (2, day(1), day(2) - MICROSECOND), (3, day(1), day(2))),
        *((4, None, day(1)), (4, day(1), day(4))),
    )
    assert collect_rows(
        run(reports.event_lateness_profile, web_events=events + events[:1])
    ) == multiset(("first", 0, 2, 2 / 3), ("first", 1, 1, 1), ("repeat", 3, 1, 1))


def test_event_exactly_on_lookback_boundary_is_missed(run):
    events = make_events("created_at loaded_at", (day(5), day(5)), (day(2), day(6)))
    assert collect_rows(
        run(reports.incremental_lookback, web_events=events)
    ) == multiset(
        *((days, 1, 0.5) if days <= 3 else (days, 0, 0) for days in range(1, 15))
    )


def test_score_of_exactly_four_is_not_an_anomaly(run):
    baseline_rows = [
        (source, day(day_number)) for source in "ab" for day_number in range(1, 8)
    ]
    events = make_events(
        "traffic_source created_at",
        *baseline_rows,
        *[("a", day(8))] * 5,
        *[("b", day(8))] * 6,
    )
    assert collect_rows(
        run(reports.event_volume_anomalies, web_events=events)
    ) == multiset(("a", day(8), 5, 1, 0, 4, False), ("b", day(8), 6, 1, 0, 5, True))


def test_load_audit_finds_lost_stale_and_duplicated_events(run):
    events = make_events(
        "id created_at loaded_at city",
        *(
            (1, day(10), day(10), "a"),
            (1, day(10), day(24), "b"),
            (2, day(11), day(24), "a"),
        ),
        *(
            (3, day(18), day(18), "a"),
            (4, day(25), day(25), "a"),
            (5, day(28), day(28), "a"),
        ),
    )
    result_df = run(loads.events_load_audit, web_events=events)
    assert collect_rows(result_df, "event_id", "problem") == multiset(
        (1, "stale"), (2, "lost"), (3, "duplicated")
    )


def test_exact_duplicates_are_published_once_and_conflicting_rows_are_quarantined(run):
    columns = "order_id user_id created_at"
    live_orders = table(
        columns,
        (1, 7, day(1)),
        (2, 7, day(1)),
        (3, None, None),
        (4, 7, None),
        (None, None, None),
    )
    result_df = run(
        quality.orders_quarantine,
        shop_orders=live_orders,
        order_backfill=[live_orders[0], live_orders[1] | {"user_id": None}],
    )
    assert collect_rows(
        result_df.where("destination = 'published'"), "order_id", "copies"
    ) == multiset((1, 2))
    assert collect_rows(
        result_df.where("destination = 'quarantine'"), "order_id", "reason"
    ) == multiset(
        *[(2, "conflicting_order_id")] * 2,
        (3, "null_user_id"),
        (4, "null_created_at"),
        (None, "null_order_id"),
    )


def test_stored_failures_are_new_resolved_or_ongoing(run):
    columns = "id order_id user_id product_id sale_price"
    result_df = run(
        quality.check_failures_store,
        order_items=table(columns, (1, 5, 7, 1, -1.0)),
        order_item_backfill=table(columns, (1, 5, 7, 1, -1.0), (None, 5, None, 1, 1.0)),
        order_backfill=table("order_id", (5,), (5,)),
        products=CATALOG,
    )
    assert collect_rows(result_df) == multiset(
        ("order_id_relationship", 1, 1, 0, "resolved"),
        ("item_sale_price_min_0", 1, 1, 2, "ongoing"),
        ("user_id_not_null", None, 0, 1, "new"),
    )


def test_column_profile_counts_code_points_and_treats_signed_zeros_as_equal(run):
    result_df = run(
        quality.source_column_profile,
        products=table("cost name", (0.0, "🧦🧦"), (-0.0, ""), (None, None)),
    )
    result_df = result_df.where(
        "table_name = 'products' AND column_name IN ('id', 'cost', 'name')"
    )
    assert collect_rows(result_df.drop("table_name")) == multiset(
        ("id", 3, 3, 0, 0, None), ("cost", 3, 1, 1, 2, None), ("name", 3, 1, 2, 1, 2)
    )


def test_source_scan_reports_load_times_when_available(run):
    result_df = run(
        quality.source_scan,
        products=CATALOG,
        order_items=table("loaded_at", (day(3),), (day(1),)),
    )
    assert collect_rows(result_df.where("row_count > 0")) == multiset(
        ("products", 2, None, None), ("order_items", 2, day(1), day(3))
    )


def test_measure_columns_are_exported_with_uppercase_names(run):
    orders = table("order_id", (1,), (2,))
    result_df = run(
        models.select_by_prefix,
        shop_orders=orders,
        order_items=items((1, 1, 10.0)),
        products=CATALOG,
    )
    assert result_df.columns[:2] == ["order_id", "TOTAL_SALE_PRICE"]
    assert collect_rows(result_df) == multiset(
        (1, 10, 4, 6, 2, 10, 0), (2, *[None] * 6)
    )


def test_tied_values_are_ranked_by_code_point_with_nulls_last(run):
    orders = table("status", ("b",), ("b",), (None,), ("a",), ("Z",))
    order_items = items((1, 1, 1.0), (1, 9, 1.0))
    result_df = run(
        models.column_values,
        shop_orders=orders,
        order_items=order_items,
        products=CATALOG * 2,
    )
    assert collect_rows(result_df.drop("column_name")) == multiset(
        ("b", 2, 1), ("Z", 1, 2), ("a", 1, 3), (None, 1, 4), ("Men", 2, 1), (None, 1, 2)
    )


def test_adjacent_versions_are_valid_and_nested_overlaps_merge_into_one_interval(run):
    intervals = [
        (1, 1, 2),
        (1, 2, 3),
        (1, 5, None),
        (1, 6, 9),
        (1, 7, 8),
        (1, 9, None),
        (2, 1, 2),
        (2, 4, 4),
    ]
    archive = [
        {"id": center_id, "valid_from": day(start), "valid_to": end and day(end)}
        for center_id, start, end in intervals
    ]
    assert collect_rows(
        run(quality.center_history_check, center_history_archive=archive)
    ) == multiset(
        *(
            (1, "gap", day(3), day(5), 0),
            (1, "overlap", day(6), None, 3),
            (1, "several_open_versions", None, None, 2),
        ),
        *((2, "no_open_version", None, None, 0), (2, "invalid", day(4), day(4), 1)),
    )


def test_as_of_query_returns_only_new_version_at_change_timestamp(run):
    archive = table(
        "id name valid_from valid_to",
        (1, "old", day(1), day(32)),
        (1, "new", day(32), None),
    )
    result_df = run(models.center_history_as_of, center_history_archive=archive)
    assert collect_rows(result_df, "as_of", "name", "versions") == multiset(
        (day(32), "new", 1)
    )


def test_history_migration_drops_unchanged_versions_and_continues_from_extracts(run):
    archived_versions = [
        (1, "a", day(1)),
        (1, "a", day(2)),
        (1, None, day(3)),
        (1, "late", day(10)),
        (2, "b", day(1)),
    ]
    result_df = run(
        loads.center_history_migration,
        center_history_archive=table("id name valid_from", *archived_versions),
        center_extracts=table(
            "id name extracted_at", (1, "a", day(10)), (2, "b", day(10))
        ),
    )
    assert collect_rows(result_df.drop("latitude", "longitude")) == multiset(
        (1, "a", day(1), day(3)),
        (1, None, day(3), day(10)),
        (1, "a", day(10), None),
        (2, "b", day(1), None),
    )


def test_source_can_be_stale_by_creation_time_and_fresh_by_load_time(run):
    result_df = run(
        quality.source_stale_periods,
        shop_orders=table("created_at loaded_at", (day(30.75), day(31.5))),
    )
    assert collect_rows(result_df) == multiset(
        ("shop_orders", "created_at", day(31.5) + HOUR, day(32), 6, 30, "error")
    )
