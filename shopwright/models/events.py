"""Deduplicates the raw clickstream log (one row per delivery) to the latest version of each event."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.operators.dedup import greatest_per_key
from shopwright.operators.joins import split_by_ids
from shopwright.session import materialize

# Sort key for deduplication: when an event is delivered more than once, the latest delivery is kept.
ARRIVAL_ORDER = ("loaded_at", "delivery_id")

# Sort key that orders the events of a session or user by event time.
EVENT_ORDER = ("created_at", "id")


def get_latest_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest delivery per non-null event id. Pass `columns` to shuffle and return only those and `id`."""
    events_with_id = raw_events.where(all_not_null("id"))
    if columns:
        events_with_id = events_with_id.select("id", *ARRIVAL_ORDER, *columns)
    latest = greatest_per_key(events_with_id, ["id"], ARRIVAL_ORDER)
    return latest.select("id", *columns) if columns else latest


def deduplicate_events(raw_events: DataFrame) -> DataFrame:
    """Return the rows of `get_latest_events` plus all rows with a null id, which cannot be deduplicated.

    A single aggregation handles both, so the log is scanned once. Duplicate rows with a null id
    are counted per input partition and restored afterwards.
    """
    id_is_null = F.col("id").isNull()
    null_id_keys = {
        "_delivery": F.when(id_is_null, F.col("delivery_id")),
        "_partition": F.when(id_is_null, F.spark_partition_id()),
    }
    copy_count = F.greatest(F.count_if(id_is_null), F.lit(1)).alias("_copies")
    latest = greatest_per_key(
        raw_events.withColumns(null_id_keys),
        ["id", *null_id_keys],
        ARRIVAL_ORDER,
        copy_count,
    )
    return latest.withColumn(
        "_copy", F.explode(F.sequence(F.lit(1), "_copies"))
    ).select(*raw_events.columns)


def deduplicate_events_for_write(raw_events: DataFrame) -> DataFrame:
    """Return the same rows as `deduplicate_events`, optimized for jobs that write the full result.

    Redelivered events are detected from the id column alone. Only those are shuffled, once and eagerly. All other
    rows keep their log order, and reading the result shuffles no events.
    """
    single_delivery, deduplicated = split_single_and_redelivered_events(raw_events)
    return single_delivery.unionByName(deduplicated)


def split_single_and_redelivered_events(
    raw_events: DataFrame,
) -> tuple[DataFrame, DataFrame]:
    """Return the two parts of `deduplicate_events_for_write`: rows in log order, and rows shuffled by id."""
    duplicate_ids = (
        raw_events.where(all_not_null("id"))
        .groupBy("id")
        .count()
        .where(F.col("count") > 1)
    )
    redelivered, single_delivery = split_by_ids(
        raw_events, materialize(duplicate_ids.select("id")), "id"
    )
    return single_delivery, materialize(deduplicate_events(redelivered))


def session_events(raw_events: DataFrame, *columns: str) -> DataFrame:
    """Return the latest events with non-null `session_id` and `created_at`, selecting those, `id` and `columns`."""
    required_columns = ("session_id", "created_at")
    return get_latest_events(raw_events, *required_columns, *columns).where(
        all_not_null(*required_columns)
    )


def position() -> Column:
    """Return the EVENT_ORDER columns as a single sortable struct."""
    return F.struct(*EVENT_ORDER)


def is_purchase() -> Column:
    """Return whether an event is a purchase; never null."""
    return F.col("event_type").eqNullSafe("purchase")
