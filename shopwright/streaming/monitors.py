"""Streaming jobs that monitor the event source's data quality and freshness."""

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.times import (
    HOUR,
    from_epoch_micros,
    month_start,
    time_bucket,
    get_time_range,
)
from shopwright.operators.merge import MergeRule, added, merge_into
from shopwright.quality.freshness import (
    EVENT_FRESHNESS,
    evaluate_hourly_freshness,
    get_latest_timestamp_by_hour,
)
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse
from shopwright.streaming.first_delivery import DELIVERY_COLUMNS, deduplicate_deliveries
from shopwright.streaming.job import StreamJob

log = logging.getLogger(__name__)

HOURLY_CHECK_RESULTS = Table(
    "event_checks_hourly", "Key faults per hour of arrival.", partition_by="load_month"
)
FRESHNESS_LOG = Table(
    "event_freshness_hourly", "The age of the newest event at each full hour."
)

_COUNT_COLUMNS = ("row_count", "null_ids", "null_times", "future_rows", "repeated_rows")


def _check_status(get_count: Callable[[str], Column]) -> Column:
    """Return `error` for null ids, `warn` for null or future timestamps or duplicate ids, and `pass` otherwise."""
    warning_count = (
        get_count("null_times") + get_count("future_rows") + get_count("repeated_rows")
    )
    return (
        F.when(get_count("null_ids") > 0, "error")
        .when(warning_count > 0, "warn")
        .otherwise("pass")
    )


def _update_check_results(
    warehouse: Warehouse, deliveries: DataFrame, batch: Batch
) -> None:
    hour_start = time_bucket("loaded_at", HOUR).alias("hour_start")
    new_id_counts = (
        deduplicate_deliveries(warehouse, deliveries, batch)
        .groupBy(hour_start)
        .agg(F.count("*").alias("new_ids"))
    )
    hourly_counts = (
        deliveries.groupBy(hour_start)
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(F.col("id").isNull()).alias("null_ids"),
            F.count_if(F.col("created_at").isNull()).alias("null_times"),
            F.count_if(F.col("created_at") > F.col("loaded_at")).alias("future_rows"),
        )
        .join(new_id_counts, "hour_start", "left")
        .withColumn(
            "repeated_rows",
            F.col("row_count") - F.col("null_ids") - F.zeroifnull("new_ids"),
        )
    )
    check_results = hourly_counts.select(
        "hour_start",
        *_COUNT_COLUMNS,
        _check_status(F.col).alias("status"),
        month_start("hour_start").alias("load_month")
    )
    count_updates = {column: added(column) for column in _COUNT_COLUMNS}
    rule = MergeRule(
        ["load_month", "hour_start"],
        assign={**count_updates, "status": _check_status(added)},
    )
    merge_into(warehouse, HOURLY_CHECK_RESULTS, check_results, rule, batch)


CHECK_MONITOR_JOB = StreamJob(
    "check_monitor", reads={"web_events": DELIVERY_COLUMNS}, store=_update_check_results
)


def log_alert(checked_at: datetime, status: str) -> None:
    """Log a failed hourly freshness check."""
    log.log(
        logging.ERROR if status == "error" else logging.WARNING,
        "no fresh events at %s",
        checked_at,
    )


def freshness_job(
    alert: Callable[[datetime, str], None] = log_alert, wall_clock: bool = True
) -> StreamJob:
    """Build a job that checks source freshness every hour on the hour and calls `alert` unless the check passes.

    An idle source triggers no batches, so `wall_clock` adds heartbeats to the stream. Without them, time
    advances only with the arrival times in the data, which suits a replay. Alerts are sent before results
    are stored, giving at-least-once delivery: a crash may duplicate an alert but cannot lose it.
    """

    def add_heartbeats(timestamps: DataFrame) -> DataFrame:
        if not wall_clock:
            return timestamps
        heartbeats = (
            timestamps.sparkSession.readStream.format("rate")
            .load()
            .select(F.col("timestamp").alias("loaded_at"))
        )
        return timestamps.unionByName(heartbeats, allowMissingColumns=True)

    def check_freshness(
        warehouse: Warehouse, timestamps: DataFrame, batch: Batch
    ) -> None:
        if warehouse.has_applied(FRESHNESS_LOG.name, batch):
            return
        latest_by_hour = checkpoint(
            get_latest_timestamp_by_hour(timestamps)
        ).withColumn("due", F.lit(False))
        if warehouse.exists(FRESHNESS_LOG.name):
            latest_by_hour = latest_by_hour.unionByName(
                warehouse.read(FRESHNESS_LOG.name).select(*latest_by_hour.columns)
            )
        check_results = checkpoint(_evaluate_hourly_freshness(latest_by_hour))
        new_failures = check_results.where("due AND status <> 'pass'").join(
            latest_by_hour.where("due"), "checked_at", "left_anti"
        )
        for epoch_micros, status in sorted(
            new_failures.select(F.unix_micros("checked_at"), "status").collect()
        ):
            alert(from_epoch_micros(epoch_micros), status)
        warehouse.replace(FRESHNESS_LOG, check_results, batch)

    source_columns = {"web_events": ("loaded_at", "created_at")}
    return StreamJob(
        "freshness_alerts",
        source_columns,
        prepare=add_heartbeats,
        store=check_freshness,
    )


def _evaluate_hourly_freshness(latest_by_hour: DataFrame) -> DataFrame:
    """Evaluate freshness for every hour so far. The last is not yet `due`, as more data may arrive before it ends."""
    time_range = get_time_range(latest_by_hour, "checked_at")
    if time_range is None:
        return EVENT_FRESHNESS.judge(latest_by_hour)
    return evaluate_hourly_freshness(latest_by_hour, *time_range).withColumn(
        "due", F.col("checked_at") < time_range[1]
    )
