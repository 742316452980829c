"""Incremental loads for the staged, date-partitioned event table.

There are two load strategies. `load_events` uses event time and is cheap, but silently misses
late-arriving events outside its lookback window. `merge_arrivals` uses arrival time and misses nothing,
at the cost of scanning every partition that contains ids near those in the batch.
"""

from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import fingerprint, is_true
from shopwright.functions.times import epoch_micros, get_time_range
from shopwright.models.events import (
    ARRIVAL_ORDER,
    get_latest_events,
    deduplicate_events_for_write,
    split_single_and_redelivered_events,
)
from shopwright.models.staging import stage_events
from shopwright.models.tables import STG_EVENTS
from shopwright.operators.joins import lookup_join
from shopwright.operators.merge import (
    MergeRule,
    merge_into,
    stored,
    drop_unchanged_rows,
)
from shopwright.operators.reshape import union_all
from shopwright.quality.checks import Unique
from shopwright.quality.runner import CheckResult, run_checks
from shopwright.quality.suite import get_table_checks
from shopwright.sources.shop import filter_by_arrival_time
from shopwright.storage.warehouse import (
    Batch,
    Warehouse,
    arrange,
    can_write_without_shuffle,
)

EVENT_DATE = STG_EVENTS.partition_by


@dataclass(frozen=True)
class LoadOptions:
    """Options for an event load.

    A run selects source events newer than the high-water mark (the latest stored event time) minus
    `lookback`, so a single far-future timestamp caused by clock skew makes later runs miss valid events.
    Existing rows are matched only within `match_window` of the run time, or across the whole table if it
    is None. A gap between runs longer than `match_window - lookback` therefore creates duplicates, which
    a `full_refresh` removes. `stage` transforms raw events to the target schema.
    """

    lookback: timedelta = timedelta(days=3)
    match_window: timedelta | None = timedelta(days=7)
    full_refresh: bool = False
    stage: Callable[[DataFrame], DataFrame] = stage_events


INCREMENTAL = LoadOptions()
FULL_REFRESH = LoadOptions(full_refresh=True)


def with_event_date(events: DataFrame) -> DataFrame:
    """Add the event table's partition column."""
    return events.withColumn(EVENT_DATE, F.to_date("created_at"))


def created_since(start_time: datetime) -> Column:
    """Return a `created_at >= start_time` predicate for stored events that also enables partition pruning."""
    return (F.col(EVENT_DATE) >= F.to_date(F.lit(start_time))) & (
        F.col("created_at") >= start_time
    )


def load_events(
    warehouse: Warehouse,
    raw_events: DataFrame,
    run_time: datetime,
    options: LoadOptions = INCREMENTAL,
) -> list[CheckResult]:
    """Run `write_events` and validate the table's key. Failed checks are reported but do not roll back the load."""
    write_events(warehouse, raw_events, run_time, options)
    return run_checks(warehouse, get_table_checks(STG_EVENTS.name))


def write_events(
    warehouse: Warehouse,
    raw_events: DataFrame,
    run_time: datetime,
    options: LoadOptions = INCREMENTAL,
) -> None:
    """Update the event table from `raw_events`, the raw log as of `run_time`.

    A run is identified by `run_time`. Rerunning it completes any interrupted writes using the
    original cutoff, and is otherwise a no-op.
    """
    batch = Batch("event_load", epoch_micros(run_time))

    def transform(df: DataFrame) -> DataFrame:
        return with_event_date(options.stage(df))

    if options.full_refresh or not warehouse.exists(STG_EVENTS.name):
        _replace_events(warehouse, raw_events, transform, batch)
        return
    if warehouse.has_applied(STG_EVENTS.name, batch):
        return
    target_df = warehouse.read(STG_EVENTS.name)
    in_match_window = (
        F.lit(True)
        if options.match_window is None
        else created_since(run_time - options.match_window)
    )
    # The latest event is almost always in the match window, so look there first to avoid scanning older partitions.
    target_time_range = get_time_range(
        target_df.where(in_match_window), "created_at"
    ) or get_time_range(target_df, "created_at")
    if target_time_range is None:
        _replace_events(
            warehouse,
            raw_events,
            lambda df: union_all([target_df.limit(0), transform(df)], fill=True),
            batch,
        )
        return
    cutoff = target_time_range[1] - options.lookback
    in_lookback = F.col("created_at") > cutoff
    recent_df = transform(
        deduplicate_events_for_write(
            _filter_candidate_deliveries(raw_events, in_lookback)
        )
    ).where(in_lookback)
    rule = MergeRule(["event_id"], in_match_window)
    changed_df = drop_unchanged_rows(
        target_df.where(created_since(cutoff)), recent_df, rule
    )
    merge_into(warehouse, STG_EVENTS, changed_df, rule, batch)


def merge_arrivals(
    warehouse: Warehouse, new_events: DataFrame, batch_number: int
) -> None:
    """Upsert a batch of newly arrived events, matching against the table's full history.

    `first_batch` and `last_batch` record which batch inserted a row and which last delivered it.
    """
    batch_number_col = F.lit(batch_number).cast("long")
    events = with_event_date(stage_events(deduplicate_events_for_write(new_events)))
    batch_df = events.withColumns(
        {"first_batch": batch_number_col, "last_batch": batch_number_col}
    )
    rule = MergeRule(["event_id"], assign={"first_batch": stored("first_batch")})
    merge_into(
        warehouse, STG_EVENTS, batch_df, rule, Batch("event_arrivals", batch_number)
    )


def audit_events(table: DataFrame, raw_events: DataFrame) -> DataFrame:
    """Reconcile the table against the raw log and return events that are `lost`, `duplicated` or `stale`.

    Values are compared by `fingerprint` to avoid shuffling full rows on either side.
    """
    staged_df = stage_events(raw_events, keep=ARRIVAL_ORDER)
    row_hash = fingerprint(*staged_df.drop("event_id", *ARRIVAL_ORDER).columns)
    source_df = staged_df.select(
        F.col("event_id").alias("id"),
        "created_at",
        *ARRIVAL_ORDER,
        row_hash.alias("expected")
    )
    expected_df = get_latest_events(source_df).withColumnRenamed("id", "event_id")
    target_df = table.select("event_id", row_hash.alias("found"))
    actual_df = target_df.groupBy("event_id").agg(
        F.count("*").alias("copies"), F.first("found").alias("found")
    )
    mismatch_type = (
        F.when(F.col("copies").isNull(), "lost")
        .when(F.col("copies") > 1, "duplicated")
        .when(F.col("found") != F.col("expected"), "stale")
    )
    joined_df = expected_df.join(actual_df, "event_id", "left")
    audit_df = joined_df.select(
        "event_id", mismatch_type.alias("problem"), "created_at", "loaded_at"
    )
    return audit_df.where(F.col("problem").isNotNull())


def count_duplicates_by_day(table: DataFrame) -> DataFrame:
    """Count, per event date, all rows (`stored_rows`) and rows whose id is not unique table-wide (`repeated_rows`)."""
    flagged_df = lookup_join(table, Unique("event_id").violations(table), "event_id")
    return flagged_df.groupBy(EVENT_DATE).agg(
        F.count("*").alias("stored_rows"), F.count("occurrences").alias("repeated_rows")
    )


def _replace_events(
    warehouse: Warehouse,
    raw_events: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    batch: Batch,
) -> None:
    """Overwrite the table from the full log, shuffling by date only as much as needed to avoid small files.

    The log is ordered by arrival, so late and redelivered events are what make a task write to many date partitions.
    """
    single_delivery_df, redelivered_df = split_single_and_redelivered_events(raw_events)
    arrived_same_day = is_true(F.to_date("created_at") == F.to_date("loaded_at"))
    events = transform(single_delivery_df.unionByName(redelivered_df))
    on_time_df = transform(single_delivery_df.where(arrived_same_day))
    skip_shuffle = can_write_without_shuffle(events, EVENT_DATE)
    if not skip_shuffle and can_write_without_shuffle(on_time_df, EVENT_DATE):
        late_df = transform(
            single_delivery_df.where(~arrived_same_day).unionByName(redelivered_df)
        )
        events = on_time_df.unionByName(arrange(late_df, EVENT_DATE))
        skip_shuffle = True
    warehouse.replace(STG_EVENTS, events, batch, arranged=skip_shuffle)


def _filter_candidate_deliveries(raw_events: DataFrame, predicate: Column) -> DataFrame:
    """Return the log from the earliest arrival matching `predicate` onward, so later corrections are included.

    Filtering by `predicate` alone would be wrong: a correction may move an event out of the lookback window.
    """
    arrival_range = get_time_range(raw_events.where(predicate), "loaded_at")
    return (
        filter_by_arrival_time(raw_events, since=arrival_range[0])
        if arrival_range
        else raw_events.limit(0)
    )
