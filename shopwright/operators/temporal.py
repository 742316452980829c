"""Joins and groupings by time that never gather all rows of one key in one task."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import interval, time_bucket
from shopwright.operators.dedup import greatest_per_key
from shopwright.operators.joins import lookup_join
from shopwright.operators.ordered import last_before


def as_of_join(
    rows: DataFrame,
    history: DataFrame,
    key: str,
    at: str,
    history_at: str,
    tolerance: timedelta | None = None,
) -> DataFrame:
    """Give each row the columns of the latest `history` row of its key at or before its time `at`.

    Among history rows of the same time, the greatest by the remaining columns wins, nulls lowest.
    Rows with no match, or only one older than `tolerance`, get nulls. Null keys and times never match.
    Both sides are merged into one timeline, so no row is paired with more than its own match.
    """
    values = [column for column in history.columns if column != key]
    known = history.where(all_not_null(key, history_at)).select(
        key,
        F.col(history_at).alias("_at"),
        F.lit(False).alias("_asks"),
        F.struct(*values).alias("_known"),
    )
    asking = rows.select(
        key,
        F.col(at).alias("_at"),
        F.lit(True).alias("_asks"),
        F.struct("*").alias("_row"),
    )
    timeline = known.unionByName(asking, allowMissingColumns=True)
    answered = last_before(
        timeline, [key], ["_at", "_asks", "_known"], "_known", "_match"
    ).where("_asks")
    match = F.col("_match")
    if tolerance is not None:
        match = F.when(match[history_at] >= F.col("_at") - interval(tolerance), match)
    return answered.select(
        "_row.*", *(match[column].alias(column) for column in values)
    )


def version_at(
    rows: DataFrame, snapshots: DataFrame, key: str, at: str, taken_at: str
) -> DataFrame:
    """An `as_of_join` for a history made of periodic snapshots, which costs a single equi-join.

    A key has at most one version per snapshot, so its window and its candidates are few.
    """
    values = [column for column in snapshots.columns if column not in (key, taken_at)]
    versions = greatest_per_key(
        snapshots.where(all_not_null(key, taken_at)), [key, taken_at], values
    )
    periods = versions.withColumn(
        "_until", F.lead(taken_at).over(Window.partitionBy(key).orderBy(taken_at))
    )
    in_period = (F.col(taken_at) <= F.col(at)) & (
        F.col("_until").isNull() | (F.col(at) < F.col("_until"))
    )
    return lookup_join(rows, periods, key, where=in_period).drop("_until")


def forward_interval_join(
    rows: DataFrame,
    followers: DataFrame,
    key: str,
    at: str,
    follower_at: str,
    limit: timedelta,
) -> DataFrame:
    """Left-join each row to the `followers` of its key from its time `at` until `limit` later, inclusive.

    Time buckets as wide as the limit are part of the join key, so a busy key is spread over its
    buckets and a row is compared only with its neighbours in time.
    """
    own_bucket = time_bucket(follower_at, limit)
    candidates = followers.withColumnRenamed(key, "_key").withColumn(
        "_bucket", F.explode(F.array(own_bucket, own_bucket - interval(limit)))
    )
    follows = (
        (F.col(key) == F.col("_key"))
        & (time_bucket(at, limit) == F.col("_bucket"))
        & F.col(follower_at).between(F.col(at), F.col(at) + interval(limit))
    )
    # An inner join, unlike a left join, can be split on whichever side has a hot bucket.
    matched = rows.join(candidates, follows).drop("_key", "_bucket")
    unmatched = lookup_join(
        rows, matched.select(key, at).distinct(), [key, at], "left_anti"
    )
    return matched.unionByName(unmatched, allowMissingColumns=True)


def merge_intervals(
    spans: DataFrame,
    key: str,
    start: str,
    end: str,
    gap: timedelta,
    totals: Sequence[str],
) -> DataFrame:
    """Fuse the time spans of a key that lie at most `gap` apart, adding up their `totals` columns.

    Spans that start in the same bucket of width `gap` always fuse, so they are aggregated first. The
    window that follows sees one row per bucket of a key, however many spans the key has.
    """
    fuse = [
        F.min(start).alias(start),
        F.max(end).alias(end),
        *(F.sum(total).alias(total) for total in totals),
    ]
    buckets = spans.groupBy(key, time_bucket(start, gap).alias("_bucket")).agg(*fuse)
    in_order = Window.partitionBy(key).orderBy(start)
    reach = F.max(end).over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    ) + interval(gap)
    numbered = buckets.withColumn("_breaks", F.col(start) > reach).withColumn(
        "_number", F.count_if("_breaks").over(in_order)
    )
    return numbered.groupBy(key, "_number").agg(*fuse).drop("_number")
