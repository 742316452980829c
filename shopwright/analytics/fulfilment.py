"""Lead times for shipping, delivery and returns, and the daily order backlog."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import HOUR, elapsed, month_start
from shopwright.operators.calendar import fill_missing_days, trailing_window
from shopwright.operators.ordered import exact_quantiles
from shopwright.operators.reshape import conditional_sums

# Maps each fulfilment stage to its start and end timestamp columns.
STAGES = {
    "ship": ("created_at", "shipped_at"),
    "deliver": ("shipped_at", "delivered_at"),
    "return": ("delivered_at", "returned_at"),
}
LEAD_TIME_QUANTILES = {"median_hours": Fraction(1, 2), "p90_hours": Fraction(9, 10)}
OVERDUE_AFTER_DAYS = 7


def compute_lead_times(orders: DataFrame) -> DataFrame:
    """Compute the mean, exact median and exact 90th percentile lead time in hours per order month and stage.

    Negative durations are counted as `out_of_order` and excluded from the other statistics.
    """
    keys = ["order_month", "stage"]
    durations = (
        orders.select(
            month_start("created_at").alias("order_month"),
            *(
                elapsed(start, end, HOUR).alias(stage)
                for stage, (start, end) in STAGES.items()
            ),
        )
        .unpivot("order_month", list(STAGES), "stage", "hours")
        .where(all_not_null("order_month", "hours"))
    )
    is_valid = F.col("hours") >= 0
    stats = durations.groupBy(*keys).agg(
        F.count_if(is_valid).alias("measured"),
        F.count_if(~is_valid).alias("out_of_order"),
        F.avg(F.when(is_valid, F.col("hours"))).alias("mean_hours"),
    )
    return stats.join(
        exact_quantiles(durations.where(is_valid), keys, "hours", LEAD_TIME_QUANTILES),
        keys,
        "left",
    )


def compute_daily_backlog(orders: DataFrame) -> DataFrame:
    """Count the orders awaiting shipment, in transit and overdue at the end of each day.

    Each order emits a +1 delta on the day it enters a state and a -1 delta on the day it exits, so the cost
    does not depend on how long orders stay open.
    """
    valid_orders = orders.where(
        all_not_null("created_at") & ~F.col("status").eqNullSafe("Cancelled")
    )
    created, shipped, delivered = (
        F.to_date(f"{stage}_at") for stage in ("created", "shipped", "delivered")
    )
    dispatched = F.least(shipped, delivered)
    state_intervals = {
        "awaiting_shipment": (created, dispatched),
        "in_transit": (
            F.when(shipped.isNotNull(), F.greatest(created, shipped)),
            delivered,
        ),
        "overdue": (F.date_add(created, OVERDUE_AFTER_DAYS), dispatched),
    }
    deltas = [("placed", created, 1)]
    for state, (start_date, end_date) in state_intervals.items():
        has_duration = (start_date < end_date) | end_date.isNull()
        deltas += [
            (state, F.when(has_duration, start_date), 1),
            (state, F.when(has_duration, end_date), -1),
        ]
    delta_structs = [
        F.struct(
            F.lit(state).alias("state"),
            day.alias("backlog_date"),
            F.lit(delta).alias("step"),
        )
        for state, day, delta in deltas
    ]
    daily_deltas = (
        valid_orders.select(F.inline(F.array(*delta_structs)))
        .where(all_not_null("backlog_date"))
        .groupBy("backlog_date")
        .agg(*conditional_sums("state", "step", ["placed", *state_intervals], name=str))
    )
    cumulative_window = trailing_window("backlog_date")
    last_order_day = F.max(F.when(F.col("placed") > 0, F.col("backlog_date"))).over(
        Window.partitionBy()
    )
    in_date_range = (F.sum("placed").over(cumulative_window) > 0) & (
        F.col("backlog_date") <= last_order_day
    )
    backlog = fill_missing_days(daily_deltas, "backlog_date").select(
        "backlog_date",
        *(
            F.sum(state).over(cumulative_window).alias(state)
            for state in state_intervals
        ),
        in_date_range.alias("in_span"),
    )
    return backlog.where("in_span").drop("in_span")
