"""Tests that loads shuffle full event rows only when needed. The synthetic log has 300 events, one delivered twice."""

from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from shopwright.functions.times import utc
from shopwright.models import events as event_models
from shopwright.operators import joins, merge
from shopwright.plans import events
from shopwright.plans.build import build
from shopwright.plans.steps import BuildOptions
from shopwright.sources.shop import Sources
from shopwright.storage import warehouse as storage
from shopwright.streaming.ingest import EVENT_UPSERT
from tests.support.inspect import multiset, collect_rows

START = utc("2024-01-10")
EXPECTED_CURRENT_EVENTS = multiset((0, "new"), *((id, "old") for id in range(1, 300)))


@pytest.fixture
def log(source):
    def make_delivery(delivery_id, id, city):
        timestamps = {
            "created_at": START + timedelta(minutes=10 * delivery_id),
            "loaded_at": START + timedelta(hours=delivery_id),
        }
        return {"id": id, "delivery_id": delivery_id, "city": city, **timestamps}

    return source(
        "web_events",
        [
            *(make_delivery(id, id, "old") for id in range(300)),
            make_delivery(300, 0, "new"),
        ],
    )


@pytest.fixture
def calls(monkeypatch):
    """Return a helper that spies on a module's function and records the arguments of each call."""

    def spy(module, name):
        call_args, original = [], getattr(module, name)
        monkeypatch.setattr(
            module, name, lambda *args: call_args.append(args) or original(*args)
        )
        return call_args

    return spy


@pytest.fixture
def shuffled(calls):
    """Return a function that lists the input row count of each deduplication call.

    The patched name must match the name under which ``event_models`` imports ``greatest_per_key``.
    """
    dedup_calls = calls(event_models, "greatest_per_key")
    return lambda: [deliveries_df.count() for deliveries_df, *_ in dedup_calls]


def read_staged_events(warehouse):
    return collect_rows(warehouse.read("stg_events"), "event_id", "city")


@pytest.mark.parametrize("rows_per_file", [1, 1000])
def test_merge_joins_only_matching_rows(
    warehouse, log, calls, monkeypatch, rows_per_file
):
    monkeypatch.setattr(storage, "ROWS_PER_FILE", rows_per_file)
    upsert_calls = calls(merge, "upsert")
    for batch_id, predicate in enumerate(
        ("delivery_id < 200", "delivery_id >= 200"), start=1
    ):
        events.merge_arrivals(warehouse, log.where(predicate), batch_id)
    assert [incoming_df.count() for _, incoming_df, _ in upsert_calls] == [1]
    assert read_staged_events(warehouse) == EXPECTED_CURRENT_EVENTS
    assert collect_rows(warehouse.read("stg_events"), "first_batch", "last_batch") == {
        (1, 2): 1,
        (1, 1): 199,
        (2, 2): 100,
    }


def test_bitmap_collisions_do_not_drop_rows(frame, monkeypatch):
    monkeypatch.setattr(joins, "BITMAP_WORDS", 1)
    ids = [(id,) for id in (None, -(2**63), 2**63 - 1, *range(-100, 100))]
    candidates_df, unmatched_df = joins.split_by_ids(
        frame("id BIGINT", *ids), frame("id BIGINT", *ids[:20]), "id"
    )
    assert collect_rows(candidates_df) + collect_rows(unmatched_df) == multiset(*ids)
    assert collect_rows(unmatched_df) & multiset(*ids[:20]) == multiset((None,))


def test_micro_batch_shuffles_only_duplicate_events(warehouse, log, shuffled):
    EVENT_UPSERT.store(warehouse, log, storage.Batch("stream", 0))
    assert (read_staged_events(warehouse), shuffled()) == (EXPECTED_CURRENT_EVENTS, [2])


def test_audit_detects_swapped_column_values_without_shuffling_strings(log, calls):
    staged_df = events.stage_events(log.where("delivery_id > 0"))
    swapped_df = staged_df.where("event_id = 5").withColumns(
        {"city": staged_df.state, "state": staged_df.city}
    )
    dedup_calls = calls(event_models, "greatest_per_key")
    problems_df = events.audit_events(
        staged_df.where("event_id <> 5").union(swapped_df), log
    )
    assert collect_rows(problems_df, "event_id", "problem") == multiset((5, "stale"))
    assert "string" not in dict(dedup_calls[0][0].dtypes).values()


def test_full_refresh_after_load_gap_shuffles_only_duplicate_events(
    warehouse, log, shuffled
):
    events.write_events(warehouse, log, START)
    events.write_events(warehouse, log, START + timedelta(days=30))
    assert (
        read_staged_events(warehouse)
        == EXPECTED_CURRENT_EVENTS + EXPECTED_CURRENT_EVENTS
    )
    events.write_events(warehouse, log, START + timedelta(days=30), events.FULL_REFRESH)
    assert (read_staged_events(warehouse), shuffled()) == (
        EXPECTED_CURRENT_EVENTS,
        [2, 2, 2],
    )


def test_second_build_shuffles_only_duplicate_events(spark, warehouse, log, shuffled):
    for day, deliveries_df in enumerate((log.where("delivery_id < 200"), log)):
        sources = Sources(spark, "unused").replacing(web_events=deliveries_df)
        assert build(
            sources,
            warehouse,
            ["stg_events"],
            BuildOptions(START + timedelta(days=day)),
        ).succeeded
    assert (read_staged_events(warehouse), shuffled()) == (
        EXPECTED_CURRENT_EVENTS,
        [0, 2],
    )


def test_incremental_load_excludes_new_events_from_merge_join(warehouse, log, calls):
    upsert_calls = calls(merge, "upsert")
    events.write_events(warehouse, log.where("delivery_id < 200"), START)
    events.write_events(warehouse, log, START + timedelta(days=3))
    assert [incoming_df.count() for _, incoming_df, _ in upsert_calls] == [1]
    assert read_staged_events(warehouse) == EXPECTED_CURRENT_EVENTS


@pytest.mark.parametrize(("rows_per_file", "shuffles"), [(1, 0), (1000, 1)])
def test_full_refresh_repartitions_by_day_only_to_avoid_small_files(
    warehouse, log, calls, monkeypatch, rows_per_file, shuffles
):
    monkeypatch.setattr(storage, "ROWS_PER_FILE", rows_per_file)
    arrange_calls = calls(storage, "arrange")
    events.write_events(warehouse, log, START, events.FULL_REFRESH)
    assert (read_staged_events(warehouse), len(arrange_calls)) == (
        EXPECTED_CURRENT_EVENTS,
        shuffles,
    )


def test_full_refresh_repartitions_only_late_and_duplicate_events_by_day(
    warehouse, source, calls
):
    on_time_rows = [
        {"id": id, "created_at": START, "city": "old"} for id in (None, *range(12_000))
    ]
    late_rows = [
        {"id": -days, "created_at": START - timedelta(days), "city": "late"}
        for days in range(1, 6)
    ]
    edge_case_rows = [
        {"id": None, "city": "undated"},
        {"id": 0, "created_at": START, "city": "new"},
    ]
    deliveries = [
        {**row, "delivery_id": n, "loaded_at": START}
        for n, row in enumerate(on_time_rows + late_rows + edge_case_rows)
    ]
    full_shuffle_calls = calls(storage, "arrange")
    partial_shuffle_calls = calls(events, "arrange")
    events.write_events(
        warehouse,
        source("web_events", deliveries).coalesce(1),
        START,
        events.FULL_REFRESH,
    )
    assert [df.count() for df, _ in full_shuffle_calls + partial_shuffle_calls] == [
        len(late_rows + edge_case_rows)
    ]
    assert read_staged_events(warehouse) == multiset(
        *((row["id"], row["city"]) for row in deliveries)
    ) - multiset((0, "old"))
    assert (
        warehouse.read("stg_events")
        .where(~F.to_date("created_at").eqNullSafe(F.col("event_date")))
        .isEmpty()
    )
