"""Streaming jobs that track visitor activity: brand views, visits and abandoned carts.

Events are deduplicated to their first delivery, and those that arrive more than three days late are dropped.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, null_safe_isin
from shopwright.functions.links import brand_name
from shopwright.functions.times import HOUR, interval, time_bucket, get_time_range
from shopwright.models.events import is_purchase
from shopwright.operators.joins import lookup_join
from shopwright.operators.merge import MergeRule, added, merge_into
from shopwright.operators.temporal import merge_intervals
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse, get_partition_values
from shopwright.streaming.first_delivery import (
    DELIVERY_COLUMNS,
    deduplicate_deliveries,
    timely_events,
)
from shopwright.streaming.job import StreamJob

VISIT_TIMEOUT = timedelta(minutes=30)
CHECKOUT_TIMEOUT = timedelta(minutes=60)

BRAND_VIEWS = Table(
    "brand_views_hourly", "Page views per brand and hour.", partition_by="view_date"
)
VISITS = Table(
    "user_visits",
    "Each user's spells of activity, across devices and sessions.",
    partition_by="end_date",
)
CARTS = Table(
    "session_carts",
    "Each session's cart, and whether it stands abandoned.",
    partition_by="first_seen",
)
CART_PURCHASES = Table(
    "session_purchases", "When each session bought something.", partition_by="day"
)
SESSION_DAYS = Table(
    "session_days",
    "The day under which each session's cart is kept.",
    partition_by="bucket",
)

# Session ids carry no time information, so a narrow, hash-bucketed index maps each one to its date partition.
SESSION_BUCKETS = 32


def _prepare_brand_events(stream: DataFrame) -> DataFrame:
    return timely_events(stream.withColumn("brand_name", brand_name("uri")).drop("uri"))


def _count_brand_views(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> None:
    hourly_views = (
        deduplicate_deliveries(warehouse, deliveries, batch)
        .where(all_not_null("brand_name"))
        .groupBy(time_bucket("created_at", HOUR).alias("hour_start"), "brand_name")
        .agg(F.count("*").alias("views"), F.count("user_id").alias("signed_in_views"))
        .withColumn("view_date", F.to_date("hour_start"))
    )
    merge_keys = ["view_date", "hour_start", "brand_name"]
    rule = MergeRule(
        merge_keys,
        assign={column: added(column) for column in ("views", "signed_in_views")},
    )
    merge_into(warehouse, BRAND_VIEWS, hourly_views, rule, batch)


def _sessionize_visits(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> None:
    """Treat each new event as a visit, then merge each user's new and existing visits within VISIT_TIMEOUT."""
    if warehouse.has_applied(VISITS.name, batch):
        return
    events = deduplicate_deliveries(warehouse, deliveries, batch).where(
        all_not_null("user_id")
    )
    intervals = events.select(
        "user_id",
        F.col("created_at").alias("started_at"),
        F.col("created_at").alias("ended_at"),
        F.lit(1).alias("event_count"),
        is_purchase().cast("int").alias("purchases"),
    )
    time_range = get_time_range(events, "created_at")
    affected_dates = set()
    unaffected_visits = intervals.limit(0)
    if time_range and warehouse.exists(VISITS.name):
        recent_visits = warehouse.read(VISITS.name).where(
            F.col("end_date") >= (time_range[0] - VISIT_TIMEOUT).date()
        )
        flagged_visits = checkpoint(_flag_affected_visits(recent_visits, events))
        affected_dates = get_partition_values(
            flagged_visits.where("reached"), "end_date"
        )
        intervals = intervals.unionByName(
            flagged_visits.where("reached").select(*intervals.columns)
        )
        unaffected_visits = flagged_visits.where(
            null_safe_isin("end_date", affected_dates) & ~F.col("reached")
        ).select(*intervals.columns)
    merged_visits = merge_intervals(
        intervals,
        "user_id",
        "started_at",
        "ended_at",
        VISIT_TIMEOUT,
        ["event_count", "purchases"],
    )
    visits = merged_visits.unionByName(unaffected_visits).withColumn(
        "end_date", F.to_date("ended_at")
    )
    warehouse.add_rows(VISITS, visits, batch, affected_dates)


def _flag_affected_visits(visits: DataFrame, events: DataFrame) -> DataFrame:
    """Add a `reached` flag marking visits within VISIT_TIMEOUT of the time range of their user's new events."""
    timeout = interval(VISIT_TIMEOUT)
    user_time_ranges = events.groupBy("user_id").agg(
        (F.min("created_at") - timeout).alias("since"),
        (F.max("created_at") + timeout).alias("until"),
    )
    joined = lookup_join(
        visits,
        user_time_ranges,
        "user_id",
        where=F.expr("ended_at >= since AND started_at <= until"),
    )
    return joined.select(*visits.columns, all_not_null("since").alias("reached"))


def _update_cart_status(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> None:
    """Recompute the cart status of every session in the batch.

    A cart is marked abandoned until its purchase event arrives, however late. Reminders should therefore
    be sent only once `last_cart_at` is at least CHECKOUT_TIMEOUT old.
    """
    if warehouse.has_applied(CARTS.name, batch):
        return
    events = deduplicate_deliveries(warehouse, deliveries, batch).where(
        all_not_null("session_id")
    )
    purchases = events.where(is_purchase()).select(
        "session_id", "created_at", F.to_date("created_at").alias("day")
    )
    warehouse.add_rows(CART_PURCHASES, purchases, batch)
    carts = checkpoint(_merge_cart_state(warehouse, events))
    warehouse.add_rows(
        SESSION_DAYS,
        carts.where("is_new").select("session_id", "first_seen", _session_bucket()),
        batch,
    )
    is_abandoned = all_not_null("last_cart_at") & F.col("checked_out_at").isNull()
    cart_statuses = carts.join(
        _find_checkouts(warehouse, carts), "session_id", "left"
    ).withColumn("abandoned", is_abandoned)
    merge_into(
        warehouse,
        CARTS,
        cart_statuses.drop("is_new"),
        MergeRule(["first_seen", "session_id"]),
        batch,
    )


def _merge_cart_state(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Aggregate `events` by session, together with the stored cart state. Existing sessions keep their partition."""
    is_cart = F.col("event_type").eqNullSafe("cart")
    cart_state = events.select(
        "session_id",
        "user_id",
        F.when(is_cart, F.col("created_at")).alias("last_cart_at"),
        is_cart.cast("long").alias("cart_events"),
        F.to_date("loaded_at").alias("loaded_on"),
        F.lit(None).cast("date").alias("first_seen"),
    )
    if warehouse.exists(CARTS.name):
        warehouse.resume(SESSION_DAYS.name)
        session_ids = events.select("session_id").distinct()
        session_index = warehouse.read(SESSION_DAYS.name).where(
            null_safe_isin("bucket", get_partition_values(events, _session_bucket()))
        )
        partition_dates = get_partition_values(
            session_index.join(session_ids, "session_id", "left_semi"), "first_seen"
        )
        existing_carts = (
            warehouse.read(CARTS.name)
            .where(null_safe_isin("first_seen", partition_dates))
            .join(session_ids, "session_id", "left_semi")
        )
        cart_state = cart_state.unionByName(existing_carts, allowMissingColumns=True)
    return cart_state.groupBy("session_id").agg(
        F.max("user_id").alias("user_id"),
        F.max("last_cart_at").alias("last_cart_at"),
        F.sum("cart_events").alias("cart_events"),
        F.coalesce(F.min("first_seen"), F.min("loaded_on")).alias("first_seen"),
        F.min("first_seen").isNull().alias("is_new"),
    )


def _session_bucket() -> Column:
    return F.pmod(F.xxhash64("session_id"), F.lit(SESSION_BUCKETS)).alias("bucket")


def _find_checkouts(warehouse: Warehouse, carts: DataFrame) -> DataFrame:
    """Return the time of each session's first purchase within CHECKOUT_TIMEOUT after its last cart event.

    Older purchase partitions are pruned.
    """
    cart_time_range = get_time_range(carts, "last_cart_at")
    purchases = warehouse.read(CART_PURCHASES.name)
    recent_purchases = (
        purchases.where(F.col("day") >= cart_time_range[0].date())
        if cart_time_range
        else purchases.limit(0)
    )
    last_cart_at = F.col("last_cart_at")
    within_timeout = F.col("created_at").between(
        last_cart_at, last_cart_at + interval(CHECKOUT_TIMEOUT)
    )
    checkouts = lookup_join(
        recent_purchases, carts, "session_id", "inner", where=within_timeout
    )
    return checkouts.groupBy("session_id").agg(
        F.min("created_at").alias("checked_out_at")
    )


BRAND_TRAFFIC = StreamJob(
    "brand_traffic",
    reads={"web_events": (*DELIVERY_COLUMNS, "user_id", "uri")},
    prepare=_prepare_brand_events,
    store=_count_brand_views,
)
USER_VISITS = StreamJob(
    "user_visits",
    reads={"web_events": (*DELIVERY_COLUMNS, "user_id", "event_type")},
    prepare=timely_events,
    store=_sessionize_visits,
)
ABANDONED_CARTS = StreamJob(
    "abandoned_carts",
    reads={"web_events": (*DELIVERY_COLUMNS, "user_id", "event_type", "session_id")},
    prepare=timely_events,
    store=_update_cart_status,
)
