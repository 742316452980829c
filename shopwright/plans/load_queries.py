"""Replays scheduled loads into a new warehouse, using the arrival times in the sources.

Every public function takes a Spark session and the source directory. They show how a schedule, an
outage, a crash or a schema change affects the stored tables.
"""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.columns import sum_or_zero
from shopwright.functions.times import utc
from shopwright.models.live import LiveModels
from shopwright.models.staging import stage_events
from shopwright.models.tables import (
    CENTER_HISTORY,
    CENTER_TRACKED_COLUMNS,
    PRODUCT_HISTORY,
    PRODUCT_TRACKED_COLUMNS,
    STG_EVENTS,
)
from shopwright.plans import events
from shopwright.plans.events import EVENT_DATE, FULL_REFRESH, INCREMENTAL, LoadOptions
from shopwright.plans.incremental_mart import INCREMENTAL_MART, update_mart
from shopwright.plans.snapshots import (
    migrate_centers,
    snapshot_centers,
    snapshot_products,
)
from shopwright.session import checkpoint
from shopwright.sources.shop import (
    Sources,
    filter_by_arrival_time,
    get_extract_at,
    list_extract_times,
)
from shopwright.storage.warehouse import Warehouse

log = logging.getLogger(__name__)

MARCH_23, MARCH_26, MARCH_29, APRIL_1 = EVENT_RUNS = tuple(
    map(utc, ("2025-03-23", "2025-03-26", "2025-03-29", "2025-04-01"))
)
MART_RUN_BOUNDARIES = (utc("2025-02-01"), utc("2025-03-01"))

_EVENT_COMPARISON_COLUMNS = (
    "event_id",
    "user_id",
    "session_id",
    "created_at",
    "ip_address",
    "city",
    "web_link",
    "event_type",
)


def events_full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event table after a full refresh overwrites an earlier load."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    _run_loads(warehouse, raw_events, [MARCH_23])
    events.load_events(warehouse, raw_events, APRIL_1, FULL_REFRESH)
    return warehouse.read(STG_EVENTS.name).drop(EVENT_DATE)


def events_incremental_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event table after four loads three days apart, each using the lookback window and bounded merge."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    _run_loads(warehouse, raw_events, EVENT_RUNS)
    return warehouse.read(STG_EVENTS.name).drop(EVENT_DATE)


def events_load_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the late events and corrections that the four incremental loads missed, duplicated or left stale."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    _run_loads(warehouse, raw_events, EVENT_RUNS)
    return events.audit_events(
        warehouse.read(STG_EVENTS.name),
        filter_by_arrival_time(raw_events, before=APRIL_1),
    )


def events_load_after_outage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return daily counts of the duplicates loaded after a six-day outage and the rows left after a full refresh."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    _run_loads(warehouse, raw_events, [MARCH_26, APRIL_1])
    before_refresh = checkpoint(
        events.count_duplicates_by_day(warehouse.read(STG_EVENTS.name))
    )
    _run_loads(warehouse, raw_events, [APRIL_1], FULL_REFRESH)
    after_refresh = (
        warehouse.read(STG_EVENTS.name)
        .groupBy(EVENT_DATE)
        .agg(F.count("*").alias("refreshed_rows"))
    )
    counts = [
        sum_or_zero(column).alias(column)
        for column in ("stored_rows", "repeated_rows", "refreshed_rows")
    ]
    return (
        before_refresh.unionByName(after_refresh, allowMissingColumns=True)
        .groupBy(EVENT_DATE)
        .agg(*counts)
    )


def events_load_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event table after simulating a crash between two date partitions and rerunning the load."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    _run_loads(warehouse, raw_events, [MARCH_29])
    try:
        _run_loads(
            _InterruptedWarehouse(spark, warehouse.folder.root), raw_events, [APRIL_1]
        )
    except InterruptedError as exc:
        log.warning("%s; starting the run again", exc)
    _run_loads(warehouse, raw_events, [APRIL_1])
    return warehouse.read(STG_EVENTS.name).select(*_EVENT_COMPARISON_COLUMNS)


def events_schema_append(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event table after a load whose schema adds `brand_name` and omits `postal_code`."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)

    def make_options_without(column: str) -> LoadOptions:
        return LoadOptions(stage=lambda df: stage_events(df).drop(column))

    _run_loads(warehouse, raw_events, [MARCH_29], make_options_without("brand_name"))
    _run_loads(warehouse, raw_events, [APRIL_1], make_options_without("postal_code"))
    events_df = warehouse.read(STG_EVENTS.name)
    return events_df.select(
        "event_id",
        "user_id",
        "created_at",
        "city",
        "postal_code",
        "web_link",
        "brand_name",
    )


def events_merge_by_arrival(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the event table after merging three batches by arrival time, which avoids missed or duplicate events."""
    warehouse, raw_events = _set_up_event_load(spark, source_dir)
    for batch_id, period in enumerate(
        pairwise([None, MARCH_23, MARCH_29, None]), start=1
    ):
        events.merge_arrivals(
            warehouse, filter_by_arrival_time(raw_events, *period), batch_id
        )
    return warehouse.read(STG_EVENTS.name).select(
        *_EVENT_COMPARISON_COLUMNS, "first_batch", "last_batch"
    )


def center_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the distribution center history after one snapshot run per extract."""
    warehouse = _run_snapshots(
        Sources(spark, source_dir)["center_extracts"], snapshot_centers
    )
    history = warehouse.read(CENTER_HISTORY.name)
    return history.select(
        "id", *CENTER_TRACKED_COLUMNS, "scd_id", "updated_at", "valid_from", "valid_to"
    )


def center_history_migration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the center history after repairing and migrating the legacy history, then applying every extract."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "migrated_history")
    extract_times = list_extract_times(sources["center_extracts"])
    excluded_count = migrate_centers(
        warehouse, sources["center_history_archive"], min(extract_times, default=None)
    )
    log.warning("%d rows of the old history were set aside", excluded_count)
    for extract_time in extract_times:
        snapshot_centers(
            warehouse,
            get_extract_at(sources["center_extracts"], extract_time),
            extract_time,
        )
    return warehouse.read(CENTER_HISTORY.name).select(
        "id", *CENTER_TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def product_snapshot_by_timestamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the product history, versioned by the source's update timestamps, after one snapshot run per extract."""
    warehouse = _run_snapshots(
        Sources(spark, source_dir)["product_extracts"], snapshot_products
    )
    return warehouse.read(PRODUCT_HISTORY.name).select(
        "id", *PRODUCT_TRACKED_COLUMNS, "valid_from", "valid_to"
    )


def order_mart_incremental(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the mart after loading orders and items over three runs, with the run that last refreshed each order."""
    sources = Sources(spark, source_dir)
    warehouse = Warehouse.scratch(spark, "incremental_mart")
    for run_id, period in enumerate(
        pairwise([None, *MART_RUN_BOUNDARIES, None]), start=1
    ):
        increments = {
            name: filter_by_arrival_time(sources[name], *period)
            for name in ("shop_orders", "order_items")
        }
        models = LiveModels(sources.replacing(**increments))
        update_mart(
            warehouse, models.read("stg_orders"), models.summable_items(), run_id
        )
    return warehouse.read(INCREMENTAL_MART.name).select(
        "order_id",
        "order_created_at",
        "total_sale_price",
        "total_profit",
        "days_since_first_order",
        "refreshed_run",
    )


class _InterruptedWarehouse(Warehouse):
    """Simulates a worst-case crash: the old date partitions are moved out and only the first new one is in place."""

    def move_in(self, staging_path: str, name: str) -> None:
        for partition in self.folder.children(staging_path)[:1]:
            super().move_in(f"{staging_path}/{partition}", f"{name}/{partition}")
        raise InterruptedError(f"the write of {name} was stopped partway")


def _set_up_event_load(
    spark: SparkSession, source_dir: str
) -> tuple[Warehouse, DataFrame]:
    return Warehouse.scratch(spark, "events"), Sources(spark, source_dir)["web_events"]


def _run_loads(
    warehouse: Warehouse,
    raw_events: DataFrame,
    run_times: Iterable[datetime],
    options: LoadOptions = INCREMENTAL,
) -> None:
    """Load and validate events at each run time, using only the rows that had arrived by then."""
    for run_time in run_times:
        events.load_events(
            warehouse,
            filter_by_arrival_time(raw_events, before=run_time),
            run_time,
            options,
        )


def _run_snapshots(
    extracts: DataFrame, snapshot_fn: Callable[[Warehouse, DataFrame, datetime], None]
) -> Warehouse:
    """Run one snapshot per extract, oldest first. If there are no extracts, run once to create an empty history."""
    warehouse = Warehouse.scratch(extracts.sparkSession, "history")
    for extract_time in list_extract_times(extracts) or [APRIL_1]:
        snapshot_fn(warehouse, get_extract_at(extracts, extract_time), extract_time)
    return warehouse
