"""Tests for edge cases of the incremental event load.

Each case starts from events 1, 2 and 3, created at midnight on 1, 8 and 10 January, so the cutoff is 7 January.
"""

from datetime import timedelta

import pytest

from shopwright.functions.times import MICROSECOND, utc
from shopwright.plans.events import (
    FULL_REFRESH,
    LoadOptions,
    created_since,
    load_events,
    merge_arrivals,
    write_events,
)
from tests.support.inspect import (
    CrashingWarehouse,
    multiset,
    data_files,
    final_plan,
    collect_rows,
)


def january(day):
    return utc(f"2024-01-{day:02}")


STORED_EVENTS = (
    (1, january(1), "old"),
    (2, january(8), "old"),
    (3, january(10), "old"),
)


@pytest.fixture
def log(source):
    """Return a factory for the raw log: the stored events followed by new (id, created_at, city) deliveries."""

    def make_log(*new_events):
        deliveries = [
            {
                "id": id,
                "created_at": created_at,
                "city": city,
                "delivery_id": n,
                "loaded_at": january(10) + timedelta(hours=n),
            }
            for n, (id, created_at, city) in enumerate(STORED_EVENTS + new_events)
        ]
        return source("web_events", deliveries)

    return make_log


@pytest.fixture
def loaded(warehouse, log):
    write_events(warehouse, log(), january(10))
    return warehouse


def read_staged_events(warehouse):
    return collect_rows(warehouse.read("stg_events"), "event_id", "created_at", "city")


def test_cutoff_is_exclusive_and_unchanged_partitions_are_not_rewritten(loaded, log):
    files_before = {
        day: data_files(loaded, f"stg_events/event_date=2024-01-{day}")
        for day in ("01", "10")
    }
    included_events = [(2, january(8), "new"), (5, january(7) + MICROSECOND, "new")]
    excluded_events = [(1, january(1), "new"), (4, january(7), "new"), (6, None, "new")]
    write_events(loaded, log(*included_events, *excluded_events), january(11))
    assert read_staged_events(loaded) == multiset(
        STORED_EVENTS[0], STORED_EVENTS[2], *included_events
    )
    assert {
        day: data_files(loaded, f"stg_events/event_date=2024-01-{day}")
        for day in files_before
    } == files_before


def test_event_with_changed_date_is_removed_from_old_partition(loaded, log):
    write_events(loaded, log((2, january(9), "moved")), january(11))
    assert read_staged_events(loaded) == multiset(
        STORED_EVENTS[0], STORED_EVENTS[2], (2, january(9), "moved")
    )


def test_superseded_delivery_is_not_loaded_when_correction_is_outside_lookback(
    loaded, log
):
    write_events(
        loaded, log((4, january(9), "wrong"), (4, january(2), "right")), january(11)
    )
    assert read_staged_events(loaded) == multiset(*STORED_EVENTS)


@pytest.mark.parametrize(
    ("run_day", "match_window", "duplicates"),
    [(15, timedelta(days=7), 0), (16, timedelta(days=7), 1), (30, None, 0)],
)
def test_duplicates_outside_match_window_are_reported_and_kept(
    loaded, log, run_day, match_window, duplicates
):
    results = load_events(
        loaded, log(), january(run_day), LoadOptions(match_window=match_window)
    )
    assert {result.check_name: result.failures for result in results}[
        "event_id_unique"
    ] == duplicates
    assert read_staged_events(loaded) == multiset(
        *STORED_EVENTS, *[STORED_EVENTS[1]] * duplicates
    )


def test_full_refresh_replaces_all_data_files(loaded, log):
    files_before = data_files(loaded, "stg_events")
    write_events(loaded, log((1, None, "new")), january(11), FULL_REFRESH)
    assert read_staged_events(loaded) == multiset((1, None, "new"), *STORED_EVENTS[1:])
    assert not files_before & data_files(loaded, "stg_events")


def test_restart_reuses_cutoff_and_inserts_null_ids_once(spark, loaded, log):
    new_events = [
        (None, january(8), "new"),
        (4, january(8), "new"),
        (5, january(14), "new"),
    ]
    with pytest.raises(InterruptedError):
        write_events(
            CrashingWarehouse(spark, loaded.folder.root), log(*new_events), january(15)
        )
    for _ in range(2):
        write_events(loaded, log(*new_events), january(15))
    assert read_staged_events(loaded) == multiset(*STORED_EVENTS, *new_events)


def test_table_without_timestamps_is_fully_reloaded(warehouse, log):
    write_events(warehouse, log().limit(0), january(9))
    write_events(warehouse, log(), january(11))
    assert read_staged_events(warehouse) == multiset(*STORED_EVENTS)


def test_time_filter_prunes_partitions(loaded):
    plan = final_plan(loaded.read("stg_events").where(created_since(january(9))))
    assert (
        ">= 2024-01-09" in plan.split("PartitionFilters")[1].split("PushedFilters")[0]
    )


def test_merge_arrivals_updates_old_rows_and_ignores_replayed_batch(warehouse, log):
    deliveries_df = log((1, january(2), "new"), (None, None, "new"))
    for batch_id, predicate in (
        (1, "delivery_id < 3"),
        (2, "delivery_id >= 3"),
        (2, "delivery_id >= 3"),
    ):
        merge_arrivals(warehouse, deliveries_df.where(predicate), batch_id)
    assert collect_rows(
        warehouse.read("stg_events"), "event_id", "city", "first_batch", "last_batch"
    ) == multiset(
        (1, "new", 1, 2), (2, "old", 1, 1), (3, "old", 1, 1), (None, "new", 2, 2)
    )
