"""Test that sketch estimates stay within their error bounds on inputs larger than the sketch size."""

import math
from datetime import date, timedelta
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from shopwright.analytics import queries, sketches
from tests.support.compare import connect


def test_estimates_active_users_from_stored_daily_sketches(spark, warehouse):
    # Day d has 30,000 users with IDs starting at 10,000 * d. Day 3 has only anonymous visitors.
    day = F.floor(F.col("id") / 30_000)
    visits = spark.range(30 * 30_000).select(
        F.timestamp_seconds(day * 86_400).alias("created_at"),
        F.when(day != 3, day * 10_000 + F.col("id") % 30_000).alias("user_id"),
    )
    sketches.store_user_sketches(warehouse, visits)
    estimates = {
        row[0]: row[1:] for row in sketches.estimate_active_users(warehouse).collect()
    }
    active_days = set(range(30)) - {3}
    assert len(estimates) == len(active_days)
    for current_day in active_days:
        exact_counts = [
            10_000
            * len(
                {
                    d + block
                    for d in active_days
                    if 0 <= current_day - d < window
                    for block in range(3)
                }
            )
            for window in sketches.ACTIVITY_WINDOWS
        ]
        assert estimates[
            date(1970, 1, 1) + timedelta(days=current_day)
        ] == pytest.approx(exact_counts, rel=0.05)


def test_audience_overlap_covers_every_pair_of_sources(spark):
    audiences = {
        "": range(5),
        "Email": range(100_000, 300_000),
        "Search": range(200_000),
        "email": range(-9, 0),
    }
    visits = spark.range(1).selectExpr(
        "string(NULL) AS traffic_source", "id AS user_id"
    )
    for traffic_source, user_ids in audiences.items():
        visits = visits.union(
            spark.range(user_ids.start, user_ids.stop).select(
                F.lit(traffic_source), "id"
            )
        )
    estimates = {
        (a, b): counts
        for a, b, *counts in sketches.estimate_audience_overlap(visits).collect()
    }
    assert set(estimates) == set(combinations(sorted(audiences), 2))
    for (a, b), (approx_union, approx_intersection) in estimates.items():
        exact_union = len({*audiences[a], *audiences[b]})
        assert 0 <= approx_intersection <= approx_union
        assert (approx_union, approx_intersection) == pytest.approx(
            (exact_union, len(audiences[a]) + len(audiences[b]) - exact_union),
            abs=exact_union / 20,
        )


def test_finds_frequent_links_in_long_tailed_data(spark):
    total_rows = 400_000
    link_counts = {"hot": 130_000, "": 400, "rare": 199}
    permuted_id = F.col("id") * 7919 % total_rows
    link_col, offset = F.col("id").cast("string"), 0
    for link, count in link_counts.items():
        link_col = F.when(
            permuted_id.between(offset, offset + count - 1), link
        ).otherwise(link_col)
        offset += count
    events = spark.range(0, total_rows + 50, 1, 8).select(
        F.when(F.col("id") < total_rows, link_col).alias("uri")
    )
    estimates = sketches.estimate_frequent_links(events).collect()
    assert {row.total_rows for row in estimates} == {total_rows}
    assert {row.web_link: row.estimated_rows for row in estimates} == pytest.approx(
        {"hot": 130_000, "": 400}, abs=200
    )
    assert sketches.estimate_frequent_links(events.where("uri IS NULL")).isEmpty()


def test_order_value_quantiles_are_within_rank_error(spark, odd_shop):
    with connect(odd_shop) as connection:
        monthly_values = connection.sql(
            """
            SELECT date_trunc('month', created_at)::DATE, list(value ORDER BY value)
            FROM shop_orders JOIN (SELECT order_id, sum(sale_price) AS value FROM order_items GROUP BY 1)
            USING (order_id) WHERE created_at IS NOT NULL AND value IS NOT NULL GROUP BY 1"""
        ).fetchall()
    estimates = {
        row.order_month: row
        for row in queries.approx_order_value_quantiles(spark, odd_shop).collect()
    }
    assert {month: row.order_count for month, row in estimates.items()} == {
        month: len(values) for month, values in monthly_values
    }
    for month, values in monthly_values:
        for name, quantile in sketches.ORDER_VALUE_QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * len(values)), 1)
            max_rank = min(math.ceil((quantile + 0.005) * len(values)) + 1, len(values))
            assert (
                values[min_rank - 1] - 1e-6
                <= estimates[month][name]
                <= values[max_rank - 1] + 1e-6
            )
