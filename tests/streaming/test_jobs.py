"""Tests for streaming jobs covering micro-batch boundaries, late data and failure recovery."""

import os
from dataclasses import replace
from datetime import UTC, datetime, timedelta
from itertools import count
from threading import Event

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from shopwright.functions.times import utc
from shopwright.sources.shop import Sources
from shopwright.storage.contract import RejectedWrite
from shopwright.streaming import activity, ingest, monitors, orders
from tests.support.inspect import multiset, data_files, collect_rows, untouchable
from tests.support.shop import make_arrow_table

START = utc("2025-03-10 23:40")


def at_minute(offset):
    return START + timedelta(minutes=offset)


def make_event(id, created_minute, loaded_minute, **columns):
    timestamps = {
        "created_at": at_minute(created_minute),
        "loaded_at": at_minute(loaded_minute),
    }
    return {
        "id": id,
        "delivery_id": 1000 * (id or 0) + loaded_minute,
        "user_id": 7,
        "session_id": "s",
        **timestamps,
        **columns,
    }


@pytest.fixture
def land(tmp_path):
    """Return a function that writes one new Parquet file to each given source's landing directory."""
    file_counter = count()

    def write_files(**tables):
        for name, new_rows in tables.items():
            source_dir = tmp_path / "landing" / f"{name}.parquet"
            source_dir.mkdir(parents=True, exist_ok=True)
            # Write, then rename atomically, so a running job never sees a partial file.
            temp_file = tmp_path / f"{next(file_counter)}.parquet"
            pq.write_table(make_arrow_table(name, new_rows), temp_file)
            temp_file.rename(source_dir / temp_file.name)
        return str(tmp_path / "landing")

    return write_files


@pytest.fixture
def feed(land, warehouse):
    """Run a job on one new micro-batch. With `crash`, fail after the write so Spark replays the batch on restart."""

    def run_batch(job, crash=False, **tables):
        def store_then_fail(*args):
            job.store(*args)
            raise InterruptedError

        landing_dir = land(**tables)
        if crash:
            with pytest.raises(StreamingQueryException, match="InterruptedError"):
                replace(job, store=store_then_fail).start(
                    landing_dir, warehouse
                ).awaitTermination()
        job.start(landing_dir, warehouse).awaitTermination()

    return run_batch


def test_upsert_moves_events_across_partitions_and_ignores_older_deliveries(
    feed, warehouse
):
    feed(
        ingest.EVENT_UPSERT,
        web_events=[make_event(1, 0, 5), make_event(2, 30, 50, city="newer")],
    )
    second_batch = [
        make_event(1, 30, 60),
        make_event(2, 30, 40, city="older"),
        make_event(None, 30, 60),
    ]
    feed(ingest.EVENT_UPSERT, crash=True, web_events=second_batch)
    assert collect_rows(
        warehouse.read("stg_events"), "event_id", "created_at", "city"
    ) == multiset(
        (1, at_minute(30), None),
        (2, at_minute(30), "newer"),
        (None, at_minute(30), None),
    )


def test_brand_traffic_counts_only_first_on_time_delivery(feed, warehouse):
    oak = {"uri": "/d/brand/oak"}
    elm = {"uri": "/d/brand/elm"}
    feed(
        activity.BRAND_TRAFFIC,
        web_events=[
            make_event(1, 0, 2, **elm),
            make_event(1, 0, 1, **oak),
            make_event(3, -9000, 1, **elm),
        ],
    )
    feed(
        activity.BRAND_TRAFFIC,
        crash=True,
        web_events=[
            make_event(1, 0, 9, **oak),
            make_event(3, 1, 9, user_id=None, **oak),
        ],
    )
    assert collect_rows(
        warehouse.read("brand_views_hourly"), "brand_name", "views", "signed_in_views"
    ) == multiset(("oak", 2, 1))


def test_stream_loads_file_with_old_mtime_and_is_stateless(land, warehouse, tmp_path):
    for id in (1, 2, 3):
        landing_dir = land(web_events=[make_event(id, 0, 0)])
        if id == 2:
            year_ago = (datetime.now(UTC) - timedelta(days=365)).timestamp()
            os.utime(
                tmp_path / "landing/web_events.parquet/1.parquet", (year_ago, year_ago)
            )
        query = monitors.CHECK_MONITOR_JOB.start(landing_dir, warehouse)
        query.awaitTermination()
    assert collect_rows(warehouse.read("event_checks_hourly"), "row_count") == multiset(
        (3,)
    )
    assert not query.lastProgress["stateOperators"]


def test_streaming_after_replay_does_not_double_count(
    spark, land, feed, warehouse, source
):
    item = {"order_id": 5, "sale_price": 10.0, "loaded_at": START}
    historical_sources = Sources(
        spark, land(order_items=[item], web_events=[make_event(None, 0, 0)])
    )
    jobs = (orders.order_totals_job(source("products", [])), ingest.EVENT_UPSERT)
    for job in jobs:
        job.replay(historical_sources, warehouse, batches=1)
    feed(jobs[0], order_items=[item | {"sale_price": 1.0}])
    feed(jobs[1], web_events=[make_event(2, 0, -5)])
    assert collect_rows(
        warehouse.read("order_running_totals"), "item_count", "total_sale_price"
    ) == multiset((2, 11.0))
    assert collect_rows(warehouse.read("stg_events"), "event_id") == multiset(
        (None,), (2,)
    )
    with pytest.raises(RejectedWrite, match="already run"):
        jobs[0].replay(historical_sources, warehouse)


def test_upsert_prunes_date_partitions_between_old_and_new_events(feed, warehouse):
    feed(
        ingest.EVENT_UPSERT,
        web_events=[
            make_event(10**6 * day, 1440 * day, 1440 * day) for day in (0, 1, 2)
        ],
    )
    with untouchable(warehouse, "stg_events/event_date=2025-03-11"):
        feed(
            ingest.EVENT_UPSERT,
            web_events=[
                make_event(0, 2880, 5000),
                make_event(2 * 10**6 + 1, 2880, 5000),
            ],
        )
    assert collect_rows(warehouse.read("stg_events"), "created_at") == multiset(
        (at_minute(1440),), *[(at_minute(2880),)] * 3
    )


def test_order_totals_prune_unaffected_order_range_partitions(feed, warehouse, source):
    job = orders.order_totals_job(source("products", []))
    feed(job, order_items=[{"order_id": 1}, {"order_id": 10**6}])
    with untouchable(warehouse, "order_running_totals/order_range=0"):
        feed(job, order_items=[{"order_id": 10**6}])
    assert collect_rows(
        warehouse.read("order_running_totals"), "order_id", "item_count"
    ) == multiset((1, 1), (10**6, 2))


def test_abandoned_carts_prune_unaffected_session_and_id_partitions(feed, warehouse):
    cart_fields = {"event_type": "cart", "session_id": "t"}
    feed(
        activity.ABANDONED_CARTS,
        web_events=[make_event(1, 0, 0), make_event(10**6, 2000, 2000, **cart_fields)],
    )
    with untouchable(
        warehouse,
        "session_carts/first_seen=2025-03-10",
        "abandoned_carts_seen_ids/id_range=0",
    ):
        feed(
            activity.ABANDONED_CARTS,
            web_events=[make_event(10**6 + 1, 4000, 4000, **cart_fields)],
        )
    assert collect_rows(
        warehouse.read("session_carts"), "session_id", "cart_events"
    ) == multiset(("s", 0), ("t", 2))


def test_late_event_for_new_user_does_not_rewrite_existing_visits(feed, warehouse):
    feed(
        activity.USER_VISITS,
        web_events=[make_event(day, 1440 * day, 1440 * day) for day in range(4)],
    )
    files_before = data_files(warehouse, "user_visits")
    with untouchable(warehouse, "user_visits/end_date=2025-03-10"):
        feed(activity.USER_VISITS, web_events=[make_event(9, 1440, 4400, user_id=8)])
    assert files_before < data_files(warehouse, "user_visits")
    assert collect_rows(warehouse.read("user_visits"), "user_id") == multiset(
        *[(7,)] * 4, (8,)
    )


def test_late_event_merges_two_visits_across_midnight(feed, warehouse):
    feed(activity.USER_VISITS, web_events=[make_event(1, 0, 0), make_event(2, 60, 60)])
    assert warehouse.read("user_visits").count() == 2
    feed(
        activity.USER_VISITS,
        crash=True,
        web_events=[make_event(3, 30, 90, event_type="purchase")],
    )
    assert collect_rows(warehouse.read("user_visits").drop("end_date")) == multiset(
        (7, at_minute(0), at_minute(60), 3, 1)
    )


def test_late_purchase_clears_abandoned_flag(feed, warehouse):
    feed(activity.ABANDONED_CARTS, web_events=[make_event(1, 0, 0, event_type="cart")])
    assert collect_rows(
        warehouse.read("session_carts"), "cart_events", "abandoned"
    ) == multiset((1, True))
    late_events = [
        make_event(2, 65, 900, event_type="purchase"),
        make_event(3, 5, 900, event_type="cart"),
    ]
    feed(activity.ABANDONED_CARTS, crash=True, web_events=late_events)
    assert collect_rows(
        warehouse.read("session_carts"), "cart_events", "abandoned"
    ) == multiset((2, False))


def test_purchases_match_orders_regardless_of_arrival_order(feed, warehouse):
    def make_order(order_id, minute):
        return {
            "order_id": order_id,
            "user_id": 7,
            "created_at": at_minute(minute),
            "loaded_at": at_minute(minute),
        }

    job = orders.PURCHASE_ORDER_MATCH_JOB
    purchase_fields = {"event_type": "purchase"}
    feed(
        job,
        web_events=[make_event(1, 15, 15, **purchase_fields)],
        shop_orders=[make_order(20, 100)],
    )
    assert collect_rows(
        warehouse.read("purchase_matches"), "event_id", "has_order"
    ) == multiset((1, False))
    feed(
        job,
        crash=True,
        web_events=[make_event(2, 100, 200, **purchase_fields)],
        shop_orders=[make_order(10, 25), make_order(11, 26)],
    )
    assert collect_rows(
        warehouse.read("purchase_matches"), "event_id", "order_id"
    ) == multiset((1, 10), (2, 20))


def test_order_totals_accumulate_across_batches_and_stay_null_for_all_null_inputs(
    feed, warehouse, source
):
    job = orders.order_totals_job(source("products", [{"id": 1, "cost": 4.0}]))
    item = {"order_id": 5, "product_id": 1, "loaded_at": START}
    feed(job, order_items=[item])
    feed(
        job,
        crash=True,
        order_items=[
            item | {"sale_price": 10.0, "loaded_at": START + timedelta(days=40)}
        ],
    )
    assert collect_rows(
        warehouse.read("order_running_totals").drop("order_range")
    ) == multiset((5, 2, 10.0, 8.0, 6.0, None))


def test_late_event_routing_deduplicates_deliveries_across_batches(feed, warehouse):
    three_days = 3 * 24 * 60
    on_time_event = make_event(2, 30, 30)
    late_event = make_event(3, -three_days, 30)
    feed(
        ingest.LATE_EVENT_ROUTING,
        web_events=[make_event(1, 0, 0), on_time_event, late_event, late_event],
    )
    feed(
        ingest.LATE_EVENT_ROUTING,
        crash=True,
        web_events=[on_time_event, late_event, make_event(4, 1 - three_days, 31)],
    )
    assert collect_rows(warehouse.read("events_on_time"), "id") == multiset(
        (1,), (2,), (4,)
    )
    assert collect_rows(
        warehouse.read("events_routed"), "id", "cutoff", "reason"
    ) == multiset((3, at_minute(-three_days), "too_late"))


def test_price_history_handles_multiple_extracts_per_batch(feed, warehouse):
    def make_extracts(cost_by_minute):
        return [
            {"id": 1, "cost": cost, "extracted_at": at_minute(minute)}
            for minute, cost in cost_by_minute.items()
        ]

    feed(ingest.PRICE_HISTORY_JOB, product_extracts=make_extracts({0: 5.0}))
    feed(
        ingest.PRICE_HISTORY_JOB,
        crash=True,
        product_extracts=make_extracts({1: 5.0, 2: None, 3: 5.0}),
    )
    assert collect_rows(
        warehouse.read("price_history"), "version_number", "cost", "valid_to"
    ) == multiset((1, 5.0, at_minute(2)), (2, None, at_minute(3)), (3, 5.0, None))


def test_check_monitor_keeps_one_result_per_hour_across_batches(feed, warehouse):
    feed(monitors.CHECK_MONITOR_JOB, web_events=[make_event(1, 0, 0)])
    assert collect_rows(warehouse.read("event_checks_hourly"), "status") == multiset(
        ("pass",)
    )
    feed(monitors.CHECK_MONITOR_JOB, crash=True, web_events=[make_event(1, 0, 5)])
    assert collect_rows(
        warehouse.read("event_checks_hourly"), "row_count", "repeated_rows", "status"
    ) == multiset((2, 1, "warn"))


def test_running_job_processes_files_on_arrival(land, warehouse):
    landing_dir = land(web_events=[make_event(1, 0, 0, uri="/cart")])
    query = activity.BRAND_TRAFFIC.start(
        landing_dir, warehouse, every=timedelta(seconds=0.5)
    )
    try:
        query.processAllAvailable()
        assert warehouse.read("brand_views_hourly").isEmpty()
        land(web_events=[make_event(id, 0, 5, uri="/d/brand/oak") for id in (1, 2)])
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_rows(
        warehouse.read("brand_views_hourly"), "brand_name", "views"
    ) == multiset(("oak", 1))


def test_freshness_job_alerts_once_per_stale_hour(feed):
    alerts = []
    job = monitors.freshness_job(lambda *alert: alerts.append(alert), wall_clock=False)
    feed(job, web_events=[make_event(1, 0, 0), make_event(2, 0, 14 * 60)])
    feed(job, web_events=[make_event(3, 26 * 60, 26 * 60)])
    assert alerts == [
        (at_minute(20 + 60 * hours), "warn" if hours < 24 else "error")
        for hours in range(12, 26)
    ]


def test_idle_source_triggers_error_alert_while_stream_runs(land, warehouse):
    last_event_time = datetime.now(UTC) - timedelta(hours=30)
    landing_dir = land(
        web_events=[{"created_at": last_event_time, "loaded_at": last_event_time}]
    )
    error_alerted = Event()
    job = monitors.freshness_job(
        lambda _, status: status == "error" and error_alerted.set()
    )
    query = job.start(landing_dir, warehouse, every=timedelta(seconds=1))
    try:
        assert error_alerted.wait(timeout=120)
    finally:
        query.stop()
