"""Session analytics. Crawlers produce heavily skewed sessions, so this module uses aggregations instead of windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import SECOND, elapsed
from shopwright.models.events import EVENT_ORDER, is_purchase, position, session_events
from shopwright.operators.joins import lookup_join
from shopwright.operators.reshape import union_with_label
from shopwright.session import checkpoint

FUNNEL_STEPS = ("product", "cart", "purchase")


def summarize_sessions(deliveries: DataFrame) -> DataFrame:
    """Return one row per session with its user, time range, landing and exit links, purchase flag and event counts.

    Missing events are counted by aggregating sequence numbers into 64-bit bitmaps. A distinct count
    would instead send every event, with all its columns, through a second shuffle.
    """
    seq_number = F.when(F.col("sequence_number") > 0, F.col("sequence_number"))
    bitmask = F.call_function(
        "shiftleft", F.lit(1).cast("long"), (seq_number % 64).cast("int")
    )
    partial_aggs = (
        session_events(
            deliveries,
            "user_id",
            "traffic_source",
            "uri",
            "event_type",
            "sequence_number",
        )
        .groupBy("session_id", F.shiftright(seq_number, 6))
        .agg(
            F.min(F.struct(*EVENT_ORDER, "traffic_source", "uri")).alias("first"),
            F.max(F.struct(*EVENT_ORDER, "uri")).alias("last"),
            F.max(
                F.when(all_not_null("user_id"), F.struct(*EVENT_ORDER, "user_id"))
            ).alias("last_signed_in"),
            F.count("*").alias("event_count"),
            F.bool_or(is_purchase()).alias("purchased"),
            F.max(seq_number).alias("highest_number"),
            F.bit_count(F.bit_or(bitmask)).alias("numbers_seen"),
        )
    )
    first_event = F.min("first")
    last_event = F.max("last")
    return partial_aggs.groupBy("session_id").agg(
        F.max("last_signed_in")["user_id"].alias("user_id"),
        first_event["created_at"].alias("started_at"),
        last_event["created_at"].alias("ended_at"),
        F.sum("event_count").alias("event_count"),
        first_event["traffic_source"].alias("traffic_source"),
        first_event["uri"].alias("landing_link"),
        last_event["uri"].alias("exit_link"),
        F.bool_or("purchased").alias("purchased"),
        F.zeroifnull(F.max("highest_number") - F.sum("numbers_seen")).alias(
            "missing_events"
        ),
    )


def compute_conversion_by_source(deliveries: DataFrame) -> DataFrame:
    """Count sessions, conversions and bounces by the date and traffic source of each session's first event."""
    sessions = (
        session_events(deliveries, "traffic_source", "event_type")
        .groupBy("session_id")
        .agg(
            F.to_date(F.min("created_at")).alias("session_date"),
            F.min_by("traffic_source", position()).alias("traffic_source"),
            F.bool_or(is_purchase()).alias("converted"),
            (F.count("*") == 1).alias("bounced"),
        )
    )
    return sessions.groupBy("session_date", "traffic_source").agg(
        F.count("*").alias("sessions"),
        F.count_if("converted").alias("converted_sessions"),
        F.count_if("bounced").alias("bounced_sessions"),
        (F.count_if("converted") / F.count("*")).alias("conversion_rate"),
    )


def compute_funnel_by_source(deliveries: DataFrame) -> DataFrame:
    """Count sessions reaching each of FUNNEL_STEPS in order, with the mean time to purchase, per traffic source."""
    events = checkpoint(session_events(deliveries, "traffic_source", "event_type"))
    first_step, *later_steps = FUNNEL_STEPS
    sessions = events.groupBy("session_id").agg(
        F.min_by("traffic_source", position()).alias("source"),
        F.min(F.when(F.col("event_type") == first_step, position())).alias("reached"),
    )
    in_funnel = sessions.where(all_not_null("reached")).withColumn(
        "entered_at", F.col("reached.created_at")
    )
    sessions_by_step = {first_step: in_funnel}
    for step in later_steps:
        step_events = lookup_join(
            events.where(F.col("event_type") == step), in_funnel, "session_id", "inner"
        )
        in_funnel = sessions_by_step[step] = (
            step_events.where(position() > F.col("reached"))
            .groupBy("session_id", "source", "entered_at")
            .agg(F.min(position()).alias("reached"))
        )
    funnel = union_with_label("step", sessions_by_step).unionByName(
        sessions, allowMissingColumns=True
    )
    seconds_to_purchase = F.when(
        F.col("step") == FUNNEL_STEPS[-1],
        elapsed("entered_at", "reached.created_at", SECOND),
    )
    return funnel.groupBy(F.col("source").alias("traffic_source")).agg(
        F.count_if(F.col("step").isNull()).alias("sessions"),
        *(
            F.count_if(F.col("step") == step).alias(f"reached_{step}")
            for step in FUNNEL_STEPS
        ),
        F.avg(seconds_to_purchase).alias("mean_seconds_to_purchase"),
    )
