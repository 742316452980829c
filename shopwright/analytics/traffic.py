"""Clickstream analytics: late-arriving data, volume anomalies, PageRank and identity resolution."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, sum_or_zero
from shopwright.functions.links import strip_query_string
from shopwright.functions.times import (
    HOUR,
    elapsed_days,
    interval,
    time_bucket,
    get_time_range,
)
from shopwright.models.events import (
    ARRIVAL_ORDER,
    EVENT_ORDER,
    get_latest_events,
    session_events,
)
from shopwright.operators.calendar import preceding_window
from shopwright.operators.graph import connected_components, page_rank
from shopwright.operators.joins import lookup_join
from shopwright.operators.ordered import last_before
from shopwright.session import checkpoint

BASELINE_DAYS = 7
ANOMALY_THRESHOLD = 4


def compute_lateness_profile(deliveries: DataFrame) -> DataFrame:
    """Count distinct `first` and `repeat` deliveries by arrival delay in whole days."""
    valid_deliveries = deliveries.where(all_not_null("id"))
    days_late = elapsed_days("created_at", "loaded_at")
    delay = F.when(days_late < 0, 0).otherwise(days_late)
    totals = valid_deliveries.groupBy(delay.alias("delay_days")).agg(
        F.count_distinct("delivery_id").alias("every")
    )
    first_delivery_counts = (
        valid_deliveries.groupBy("id")
        .agg(F.min_by(delay, F.struct(*ARRIVAL_ORDER)).alias("delay_days"))
        .groupBy("delay_days")
        .agg(F.count("*").alias("first"))
    )
    counts_by_kind = (
        totals.where(all_not_null("delay_days"))
        .join(first_delivery_counts, "delay_days", "left")
        .withColumn("repeat", F.col("every") - F.zeroifnull("first"))
        .unpivot("delay_days", ["first", "repeat"], "delivery_kind", "deliveries")
        .where(F.col("deliveries") > 0)
    )
    kind_window = Window.partitionBy("delivery_kind")
    share = F.sum("deliveries").over(kind_window.orderBy("delay_days")) / F.sum(
        "deliveries"
    ).over(kind_window)
    return counts_by_kind.select(
        "delivery_kind", "delay_days", "deliveries", share.alias("cumulative_share")
    )


def compute_lookback_losses(
    deliveries: DataFrame, max_lookback_days: int = 14
) -> DataFrame:
    """Count the deliveries a midnight incremental load would miss, for each lookback up to `max_lookback_days`.

    The lookback is measured from the high-water mark (the latest event time loaded on an earlier day), not
    from wall-clock time, so an outage or a device clock that runs ahead changes which deliveries are missed.
    """
    with_load_date = deliveries.where(all_not_null("created_at")).withColumn(
        "load_date", F.to_date("loaded_at")
    )
    daily_max = with_load_date.groupBy("load_date").agg(
        F.max("created_at").alias("newest")
    )
    watermarks = daily_max.withColumn(
        "newest", F.max("newest").over(preceding_window("load_date"))
    )
    counts_by_lag = (
        lookup_join(with_load_date, watermarks, "load_date")
        .groupBy(elapsed_days("created_at", "newest").alias("days_behind"))
        .agg(F.count_distinct("delivery_id").alias("deliveries"))
    )
    lookbacks = F.explode(
        F.sequence(F.lit(1), F.lit(max_lookback_days).cast("long"))
    ).alias("lookback_days")
    missed_count = sum_or_zero(
        F.when(F.col("days_behind") >= F.col("lookback_days"), F.col("deliveries"))
    )
    return (
        counts_by_lag.select("*", lookbacks)
        .groupBy("lookback_days")
        .agg(
            missed_count.alias("missed_deliveries"),
            (missed_count / F.sum("deliveries")).alias("missed_share"),
        )
    )


def detect_volume_anomalies(deliveries: DataFrame) -> DataFrame:
    """Flag anomalous hourly event counts per traffic source, by z-score against that hour on the prior seven days."""
    hourly = checkpoint(
        get_latest_events(deliveries, "created_at", "traffic_source")
        .where(all_not_null("created_at", "traffic_source"))
        .groupBy("traffic_source", time_bucket("created_at", HOUR).alias("hour_start"))
        .agg(F.count("*").alias("event_count"))
    )
    start, end = (
        F.lit(hour).cast("timestamp")
        for hour in get_time_range(hourly, "hour_start") or (None, None)
    )
    hour_spine = F.explode(F.sequence(start, end, interval(HOUR))).alias("hour_start")
    grid = (
        hourly.select("traffic_source").distinct().select("traffic_source", hour_spine)
    )
    counts = grid.join(hourly, ["traffic_source", "hour_start"], "left").fillna(
        {"event_count": 0}
    )
    baseline_window = (
        Window.partitionBy("traffic_source", F.hour("hour_start"))
        .orderBy("hour_start")
        .rowsBetween(-BASELINE_DAYS, -1)
    )
    with_baseline = counts.withColumns(
        {
            "days_known": F.count("*").over(baseline_window),
            "expected": F.avg("event_count").over(baseline_window),
            "spread": F.stddev_samp("event_count").over(baseline_window),
        }
    )
    z_score = (F.col("event_count") - F.col("expected")) / F.greatest(
        "spread", F.lit(1.0)
    )
    return (
        with_baseline.where(F.col("days_known") == BASELINE_DAYS)
        .drop("days_known")
        .withColumns(
            {
                "score": z_score,
                "is_anomaly": F.round(F.abs(z_score), 6) > ANOMALY_THRESHOLD,
            }
        )
    )


def compute_page_rank_scores(deliveries: DataFrame) -> DataFrame:
    """Compute each page's weighted in-degree and PageRank over transitions between consecutive session events."""
    views = session_events(
        deliveries.withColumn("target", strip_query_string("uri")), "target"
    ).where(all_not_null("target"))
    with_previous_page = last_before(
        views, ["session_id"], EVENT_ORDER, "target", "source"
    )
    edges = checkpoint(
        with_previous_page.groupBy("source", "target").agg(F.count("*").alias("weight"))
    )
    is_transition = all_not_null("source")
    pages = edges.groupBy(F.col("target").alias("node")).agg(
        sum_or_zero(F.when(is_transition, F.col("weight"))).alias("moves_in")
    )
    return page_rank(pages, edges.where(is_transition)).withColumnRenamed(
        "node", "page"
    )


def resolve_visitor_identities(deliveries: DataFrame) -> DataFrame:
    """Assign each session to an identity group, using connected components over shared user ids and IP addresses.

    The graph's nodes are these identifiers, and each session links all of its own to one anchor identifier.
    A highly active user is then a single node instead of an edge between every pair of their sessions.
    """
    events = get_latest_events(deliveries, "session_id", "user_id", "ip_address").where(
        all_not_null("session_id")
    )
    user_key = F.concat(F.lit("account "), "user_id")
    ip_key = F.concat(F.lit("address "), "ip_address")
    identifiers = checkpoint(
        events.select(
            "session_id", F.explode(F.array(user_key, ip_key)).alias("clue")
        ).distinct()
    )
    anchors = identifiers.groupBy("session_id").agg(F.min("clue").alias("anchor"))
    edges = lookup_join(identifiers, anchors, "session_id").select(
        F.col("clue").alias("a"), F.col("anchor").alias("b")
    )
    components = checkpoint(connected_components(edges))

    def with_component(df: DataFrame) -> DataFrame:
        return df.join(components, "node", "left").withColumn(
            "component", F.coalesce("component", "node")
        )

    session_key = F.concat(F.lit("session "), "session_id")
    sessions = checkpoint(
        with_component(
            anchors.select(
                "session_id", F.coalesce("anchor", session_key).alias("node")
            )
        )
    )
    users = (
        identifiers.where(F.col("clue").startswith("account "))
        .select(F.col("clue").alias("node"))
        .distinct()
    )
    groups = (
        sessions.unionByName(with_component(users), allowMissingColumns=True)
        .groupBy("component")
        .agg(
            F.min("session_id").alias("group_id"),
            F.count("session_id").alias("group_sessions"),
            F.count_if(F.col("session_id").isNull()).alias("group_users"),
        )
    )
    return lookup_join(sessions, groups, "component").drop("component", "node")
