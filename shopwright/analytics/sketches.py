"""Approximate metrics from mergeable, bounded-size sketches, for queries too expensive to compute exactly."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.functions.times import month_start
from shopwright.models.sales import with_revenue
from shopwright.operators.ordered import number_rows
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

DAILY_USER_SKETCHES = Table(
    "daily_user_sketches", "One HyperLogLog sketch of the active users of each day."
)

# Sketches of 2^14 entries count distinct values with a standard error under 1%.
SKETCH_SIZE_LOG2 = 14
ACTIVITY_WINDOWS = (1, 7, 28)

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2000
ORDER_VALUE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Per-partition sketches are first merged into this many groups, so that no single task has to merge them all.
MERGE_GROUPS = 256


def store_user_sketches(warehouse: Warehouse, deliveries: DataFrame) -> None:
    """Write a HyperLogLog sketch of each day's signed-in users. Duplicate and superseded rows do not affect it."""
    signed_in = deliveries.where(all_not_null("user_id", "created_at"))
    sketches = signed_in.groupBy(F.to_date("created_at").alias("activity_date")).agg(
        F.hll_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users")
    )
    warehouse.replace(DAILY_USER_SKETCHES, sketches)


def estimate_active_users(warehouse: Warehouse) -> DataFrame:
    """Estimate rolling 1-, 7- and 28-day active users for each day with activity, using only the stored sketches."""
    day_offset = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVITY_WINDOWS) - 1))
    ).alias("age")
    exploded_sketches = warehouse.read(DAILY_USER_SKETCHES.name).select("*", day_offset)
    estimates = [
        F.hll_sketch_estimate(
            F.hll_union_agg(F.when(F.col("age") < days, F.col("users")))
        ).alias(f"users_{days}d")
        for days in ACTIVITY_WINDOWS
    ]
    by_window_end = exploded_sketches.groupBy(
        F.date_add("activity_date", "age").alias("activity_date")
    )
    return (
        by_window_end.agg(*estimates, F.min("age").alias("age"))
        .where(F.col("age") == 0)
        .drop("age")
    )


def estimate_order_value_quantiles(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return the monthly order count and approximate revenue percentiles, excluding orders with null revenue."""
    orders_with_revenue = with_revenue(orders, items).where(
        all_not_null("created_at", "revenue")
    )
    quantiles = F.percentile_approx(
        "revenue", list(ORDER_VALUE_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return orders_with_revenue.groupBy(
        month_start("created_at").alias("order_month")
    ).agg(
        F.count("*").alias("order_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(ORDER_VALUE_QUANTILES)
        ),
    )


def estimate_frequent_links(
    deliveries: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Return the heavy-hitter links with their estimated row counts.

    Includes every link with a frequency of at least 1 / `inverse_support`, and none below half that threshold.
    A frequent-items sketch tracking 10 * `inverse_support` links has an error under a quarter of the
    threshold, so a cutoff at three quarters of it separates the two cases.
    """
    max_items_tracked = 10 * inverse_support
    partial_sketches = (
        deliveries.where(all_not_null("uri"))
        .select("uri", (F.spark_partition_id() % MERGE_GROUPS).alias("merge_group"))
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(uri, {max_items_tracked}) AS sketch"),
            F.count("*").alias("rows"),
        )
    )
    # Group by a constant so empty input yields no rows; a global aggregate would yield an undefined sketch.
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("rows").alias("total_rows"),
    )
    top_links = merged.select(
        F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")),
        "total_rows",
    )
    return top_links.where(
        F.col("count") * inverse_support >= 0.75 * F.col("total_rows")
    ).toDF("web_link", "estimated_rows", "total_rows")


def estimate_audience_overlap(deliveries: DataFrame) -> DataFrame:
    """Estimate the audience union and intersection sizes for each pair of traffic sources.

    Each source is first aggregated to one Theta sketch, so the self-join handles only one row per output pair.
    """
    audiences = (
        deliveries.where(all_not_null("traffic_source", "user_id"))
        .groupBy("traffic_source")
        .agg(F.theta_sketch_agg("user_id", SKETCH_SIZE_LOG2).alias("users"))
    )
    numbered = number_rows(audiences, [], ["traffic_source"], "position")
    earlier_position = F.explode(F.sequence(F.lit(1), F.col("position") - 1))
    exploded = numbered.where(F.col("position") > 1).withColumn(
        "position", earlier_position
    )
    pairs = numbered.toDF("source_a", "users_a", "position").join(
        exploded.toDF("source_b", "users_b", "position"), "position"
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users_a", "users_b", SKETCH_SIZE_LOG2)
    )
    overlap_size = F.least(
        F.theta_sketch_estimate(F.theta_intersection("users_a", "users_b")), union_size
    )
    return pairs.select(
        "source_a",
        "source_b",
        union_size.alias("either_users"),
        overlap_size.alias("shared_users"),
    )
