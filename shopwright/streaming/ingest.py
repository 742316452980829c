"""Streaming jobs that ingest source data: current events, late events and price history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import interval, month_start, get_time_range
from shopwright.models.events import ARRIVAL_ORDER, deduplicate_events_for_write
from shopwright.models.staging import stage_events
from shopwright.models.tables import STG_EVENTS
from shopwright.operators.calendar import preceding_window
from shopwright.operators.dedup import greatest_per_key
from shopwright.operators.history import CLOSED_BY, update_history_table, values_differ
from shopwright.operators.joins import lookup_join
from shopwright.operators.merge import MergeRule, incoming, merge_into, stored
from shopwright.operators.reshape import union_all
from shopwright.plans.events import INCREMENTAL, with_event_date
from shopwright.session import checkpoint
from shopwright.sources.shop import filter_by_arrival_time
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse
from shopwright.streaming.job import StreamJob

ON_TIME_EVENTS = Table(
    "events_on_time",
    "Deliveries that the event load's lookback covers.",
    partition_by="load_date",
)
LATE_EVENTS = Table(
    "events_routed",
    "Deliveries that the lookback would miss, and why.",
    partition_by="load_date",
)
DAILY_MAX_EVENT_TIME = Table(
    "events_daily_newest",
    "The newest event time loaded on each day.",
    partition_by="load_month",
)
PRICE_HISTORY = Table(
    "price_history",
    "Every cost and list price that each product has had.",
    partition_by=CLOSED_BY,
)

PRICE_COLUMNS = ("cost", "retail_price")


def _upsert_events(warehouse: Warehouse, deliveries: DataFrame, batch: Batch) -> None:
    """Upsert events by id. Arrival columns are kept so that an out-of-order delivery cannot overwrite a newer one."""
    events = with_event_date(
        stage_events(deduplicate_events_for_write(deliveries), keep=ARRIVAL_ORDER)
    )
    incoming_arrival, stored_arrival = (
        F.struct(*(side(name).alias(name) for name in ARRIVAL_ORDER))
        for side in (incoming, stored)
    )
    merge_into(
        warehouse,
        STG_EVENTS,
        events,
        MergeRule(["event_id"], update_if=incoming_arrival > stored_arrival),
        batch,
    )


def _route_events(warehouse: Warehouse, deliveries: DataFrame, batch: Batch) -> None:
    """Route late or invalid deliveries to LATE_EVENTS and the rest to ON_TIME_EVENTS.

    A batch is compared only with earlier batches, so a retry produces the same rows for any table not yet written.
    """
    new_deliveries = checkpoint(
        _get_new_deliveries(warehouse, deliveries, batch)
    ).withColumn("load_date", F.to_date("loaded_at"))
    daily_max_times = new_deliveries.groupBy("load_date").agg(
        F.max("created_at").alias("newest")
    )
    warehouse.add_rows(
        DAILY_MAX_EVENT_TIME,
        daily_max_times.withColumn("load_month", month_start("load_date")),
        batch,
    )
    reason = (
        F.when(F.col("id").isNull(), "null_id")
        .when(F.col("created_at").isNull(), "null_time")
        .when(F.col("created_at") <= F.col("cutoff"), "too_late")
    )
    classified = lookup_join(
        new_deliveries, _get_daily_cutoffs(warehouse), "load_date"
    ).select("*", reason.alias("reason"), batch.column())
    on_time = classified.where(F.col("reason").isNull()).drop("cutoff", "reason")
    warehouse.add_rows(ON_TIME_EVENTS, on_time, batch)
    warehouse.add_rows(LATE_EVENTS, classified.where(all_not_null("reason")), batch)


def _get_new_deliveries(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> DataFrame:
    """Deduplicate by `delivery_id` and exclude deliveries seen in earlier batches.

    Duplicates share an arrival time, so older rows are not read.
    """
    deduplicated = deliveries.dropDuplicates(["delivery_id"])
    existing_tables = [
        table.name
        for table in (ON_TIME_EVENTS, LATE_EVENTS)
        if warehouse.exists(table.name)
    ]
    arrival_range = get_time_range(deliveries, "loaded_at") if existing_tables else None
    if arrival_range is None:
        return deduplicated
    routed_deliveries = union_all(map(warehouse.read, existing_tables), fill=True)
    recent_deliveries = routed_deliveries.where(
        (F.col("load_date") >= arrival_range[0].date())
        & (F.col("batch") < batch.number)
    )
    seen_deliveries = filter_by_arrival_time(recent_deliveries, since=arrival_range[0])
    return deduplicated.join(seen_deliveries, "delivery_id", "left_anti").select(
        *deliveries.columns
    )


def _get_daily_cutoffs(warehouse: Warehouse) -> DataFrame:
    """Return each load date's lateness cutoff: the latest event time loaded on earlier dates, minus the lookback."""
    daily_max_times = (
        warehouse.read(DAILY_MAX_EVENT_TIME.name)
        .groupBy("load_date")
        .agg(F.max("newest").alias("newest"))
    )
    cutoff = F.max("newest").over(preceding_window("load_date")) - interval(
        INCREMENTAL.lookback
    )
    return daily_max_times.select("load_date", cutoff.alias("cutoff"))


def _update_price_history(
    warehouse: Warehouse, extracts: DataFrame, batch: Batch
) -> None:
    """Update the SCD Type 2 price history from a batch of one or more complete extracts.

    If an id is duplicated within an extract, keep the row with the highest PRICE_COLUMNS values.
    """
    prices = extracts.where(all_not_null("id")).withColumnRenamed(
        "extracted_at", "valid_from"
    )
    deduplicated = greatest_per_key(prices, ["id", "valid_from"], PRICE_COLUMNS)
    update_history_table(
        warehouse,
        PRICE_HISTORY,
        deduplicated,
        "id",
        values_differ(PRICE_COLUMNS),
        batch,
    )


EVENT_UPSERT = StreamJob(
    "event_upsert", reads={"web_events": ["*"]}, store=_upsert_events
)
LATE_EVENT_ROUTING = StreamJob(
    "late_event_routing", reads={"web_events": ["*"]}, store=_route_events
)
PRICE_HISTORY_JOB = StreamJob(
    "price_history",
    reads={"product_extracts": ("id", *PRICE_COLUMNS, "extracted_at")},
    store=_update_price_history,
)
