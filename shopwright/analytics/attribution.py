"""Last-touch and Markov chain attribution of sales to traffic sources."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.models.events import EVENT_ORDER, get_latest_events, is_purchase
from shopwright.models.sales import with_revenue
from shopwright.operators.markov import compute_win_probability_without_return
from shopwright.operators.ordered import last_before
from shopwright.operators.temporal import as_of_join
from shopwright.session import checkpoint

ATTRIBUTION_WINDOW = timedelta(days=7)


def attribute_last_touch(
    orders: DataFrame, items: DataFrame, deliveries: DataFrame
) -> DataFrame:
    """Attribute each order and its revenue to the buyer's last event with a traffic source in the preceding week."""
    touches = (
        get_latest_events(deliveries, "user_id", "created_at", "traffic_source")
        .where(all_not_null("traffic_source"))
        .withColumnsRenamed({"id": "touch_event_id", "created_at": "touch_at"})
    )
    order_times = orders.select("order_id", "user_id", "created_at")
    attributed = as_of_join(
        order_times, touches, "user_id", "created_at", "touch_at", ATTRIBUTION_WINDOW
    )
    return with_revenue(attributed.drop("created_at"), items)


def compute_removal_effects(deliveries: DataFrame) -> DataFrame:
    """Compute each traffic source's removal effect (share of purchases lost without it) and attributed purchases.

    Each user's events are split into journeys after each purchase, and all journeys together define a Markov
    chain over the sources. A converting journey through a source has exactly one last visit to it, so the
    conversions that depend on a source equal its visits times the probability of converting without revisiting it.
    """
    transitions = checkpoint(_count_journey_transitions(deliveries))
    states = transitions.groupBy(F.col("next_state").alias("state")).agg(
        F.sum("steps").alias("visits"), F.sum("purchases").alias("wins")
    )
    transition_probs = transitions.join(states, "state").select(
        "state", "next_state", F.expr("steps / visits AS chance")
    )
    conversion_probs = states.select("state", F.expr("wins / visits AS chance"))
    no_return_probs = compute_win_probability_without_return(
        transition_probs.unionByName(conversion_probs, allowMissingColumns=True)
    )
    sources = checkpoint(
        states.join(no_return_probs, "state").withColumn(
            "wins_lost", F.col("visits") * F.col("chance")
        )
    )
    total_conversions, total_lost_conversions = (
        F.lit(total or 0)
        for total in sources.agg(F.sum("wins"), F.sum("wins_lost")).first()
    )
    return sources.select(
        F.col("state").alias("traffic_source"),
        F.zeroifnull(F.try_divide("wins_lost", total_conversions)).alias(
            "removal_effect"
        ),
        F.zeroifnull(
            F.try_divide("wins_lost", total_lost_conversions) * total_conversions
        ).alias("attributed_purchases"),
    )


def _count_journey_transitions(deliveries: DataFrame) -> DataFrame:
    """Count transitions (`steps`) and resulting `purchases` per `state` (null at journey start) and `next_state`."""
    required_columns = ("user_id", "created_at", "traffic_source")
    touch = F.struct("traffic_source", is_purchase().alias("bought")).alias("touch")
    events = get_latest_events(deliveries, *required_columns, "event_type").where(
        all_not_null(*required_columns)
    )
    touches = events.select("user_id", *EVENT_ORDER, touch)
    touches_with_previous = last_before(
        touches, ["user_id"], EVENT_ORDER, "touch", "previous"
    )
    return touches_with_previous.groupBy(
        F.when(~F.col("previous.bought"), F.col("previous.traffic_source")).alias(
            "state"
        ),
        F.col("touch.traffic_source").alias("next_state"),
    ).agg(F.count("*").alias("steps"), F.count_if("touch.bought").alias("purchases"))
