"""Source freshness checks based on the age of the latest row."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.times import HOUR, elapsed, interval, time_bucket
from shopwright.operators.calendar import trailing_window


class StaleSource(Exception):
    """Raised when a source is empty or its latest event is too old."""


@dataclass(frozen=True)
class FreshnessRule:
    """Age thresholds, in hours, above which the latest event triggers a warning or an error."""

    warn_after: float = 12
    error_after: float = 24

    def judge(self, df: DataFrame) -> DataFrame:
        """Add `age_hours` and `status`, computed from the `checked_at` and `max_created_at` columns."""
        age = elapsed("max_created_at", "checked_at", HOUR)
        status = (
            F.when(age <= self.warn_after, "pass")
            .when(age <= self.error_after, "warn")
            .otherwise("error")
        )
        return df.withColumns({"age_hours": age, "status": status})


EVENT_FRESHNESS = FreshnessRule()


def require_fresh(
    events: DataFrame,
    now: datetime,
    rule: FreshnessRule = EVENT_FRESHNESS,
    time_column: str = "created_at",
) -> str:
    """Check the freshness of `events` as of `now`. Return pass or warn, or raise StaleSource on an error.

    Events whose `time_column` is older than the error threshold cannot change the status, so the scan skips them.
    """
    recent_events = events.where(F.col(time_column) >= now - rule.error_after * HOUR)
    latest = recent_events.agg(
        F.lit(now).alias("checked_at"), F.max(time_column).alias("max_created_at")
    )
    status = rule.judge(latest).select("status").first().status
    if status == "error":
        raise StaleSource(f"there is no event from the last {rule.error_after} hours")
    return status


def get_latest_timestamp_by_hour(
    df: DataFrame, time_column: str = "created_at"
) -> DataFrame:
    """Return the latest `time_column` value loaded in each hour, with the end of that hour as `checked_at`."""
    checked_at = (time_bucket("loaded_at", HOUR) + interval(HOUR)).alias("checked_at")
    return df.groupBy(checked_at).agg(F.max(time_column).alias("max_created_at"))


def evaluate_hourly_freshness(
    latest_by_hour: DataFrame,
    start: datetime,
    end: datetime,
    rule: FreshnessRule = EVENT_FRESHNESS,
) -> DataFrame:
    """Return the status for each hour from `start` through `end`, given the output of `get_latest_timestamp_by_hour`."""
    hours = F.explode(F.sequence(F.lit(start), F.lit(end), interval(HOUR))).alias(
        "checked_at"
    )
    timeline = (
        latest_by_hour.unionByName(
            latest_by_hour.sparkSession.range(1).select(hours), allowMissingColumns=True
        )
        .groupBy("checked_at")
        .agg(F.max("max_created_at").alias("max_created_at"))
        .withColumn(
            "max_created_at",
            F.max("max_created_at").over(trailing_window("checked_at")),
        )
    )
    return rule.judge(timeline.where(F.col("checked_at").between(start, end)))


def find_stale_periods(
    df: DataFrame,
    time_column: str,
    end: datetime,
    rule: FreshnessRule = EVENT_FRESHNESS,
) -> DataFrame:
    """Return each period of consecutive hours in which `time_column` was stale, from the first load through `end`."""
    running_window = trailing_window("checked_at")
    hour = interval(HOUR)
    fill_until = F.coalesce(
        F.lead("checked_at").over(Window.orderBy("checked_at")) - hour, F.lit(end)
    )
    latest_by_hour = get_latest_timestamp_by_hour(df, time_column).where(
        F.col("checked_at") <= end
    )
    running_max = latest_by_hour.withColumns(
        {
            "max_created_at": F.max("max_created_at").over(running_window),
            "until": fill_until,
        }
    )
    hourly_status = rule.judge(
        running_max.withColumn(
            "checked_at", F.explode(F.sequence("checked_at", "until", hour))
        )
    )
    is_fresh = F.col("status") == "pass"
    error_count = F.count_if(F.col("status") == "error")
    stale_hours = hourly_status.withColumn(
        "passes_before", F.count_if(is_fresh).over(running_window)
    ).where(~is_fresh)
    periods = stale_hours.groupBy("passes_before").agg(
        F.min("checked_at").alias("first_stale_at"),
        F.max("checked_at").alias("last_stale_at"),
        error_count.alias("error_hours"),
        F.max("age_hours").alias("max_age_hours"),
        F.when(error_count > 0, "error").otherwise("warn").alias("status"),
    )
    return periods.drop("passes_before")
