"""Physical plan properties that matter at scale but are not visible in results on small datasets."""

import re

import pytest
from pyspark.sql import functions as F

from shopwright.analytics import queries as reports
from shopwright.models import queries as models
from shopwright.models.mart import get_first_orders, with_first_order
from shopwright.operators.joins import lookup_join
from shopwright.quality import queries as quality
from shopwright.session import checkpoint, new_scratch_path, get_shared_folder
from shopwright.sources.shop import SALES_SOURCES
from tests.support.inspect import final_plan
from tests.support.shop import make_valid_tables, write_shop


@pytest.fixture
def skewed_orders(crowded):
    """Return orders skewed on user_id, with one user accounting for a third of the rows."""
    user_id = F.when(F.col("id") % 3 == 0, 1).otherwise(F.col("id") % 5000)
    created_at = F.timestamp_micros(F.pmod(F.xxhash64("id"), F.lit(10**15)))
    return crowded.range(0, 90_000, 1, 12).select(
        "id", user_id.alias("user_id"), created_at.alias("created_at")
    )


def test_with_first_order_uses_skew_join_unlike_plain_join(skewed_orders):
    first_orders_df = get_first_orders(skewed_orders)
    assert "skew=true" in final_plan(with_first_order(skewed_orders, first_orders_df))
    assert "skew=true" not in final_plan(
        skewed_orders.join(first_orders_df, "user_id", "left")
    )


@pytest.mark.parametrize("how", ["inner", "left_semi", "left_anti"])
def test_lookup_join_splits_skewed_partitions(skewed_orders, how):
    assert "skew=true" in final_plan(
        lookup_join(skewed_orders, get_first_orders(skewed_orders), "user_id", how)
    )


def test_duplicate_products_and_orders_are_weighted_to_avoid_join_explosion(
    spark, tmp_path
):
    num_copies = 50_000
    orders, items, products = (
        make_valid_tables()[name][:1] * num_copies for name in SALES_SOURCES
    )
    shop = write_shop(
        tmp_path, shop_orders=orders, order_items=items, products=products
    )
    assert reports.brand_profitability(spark, shop).first().units == num_copies**3
    assert (
        models.dim_orders(spark, shop).first().total_sale_price
        == items[0]["sale_price"] * num_copies**2
    )


def test_check_reports_count_duplicate_products_without_join_explosion(spark, tmp_path):
    num_copies = 50_000
    items = [{"id": item_id, "product_id": 1} for item_id in range(num_copies)]
    shop = write_shop(
        tmp_path,
        order_items=items,
        products=make_valid_tables()["products"][:1] * num_copies,
    )
    suite_report_df = quality.check_suite_report(spark, shop).where(
        "table_name = 'order_items_products'"
    )
    for report_df in (quality.item_margins_check_report(spark, shop), suite_report_df):
        failures = {row.check_name: row.failures for row in report_df.collect()}
        assert (failures["order_item_id_unique"], failures["user_id_not_null"]) == (
            num_copies,
            num_copies**2,
        )
    assert quality.check_row_count(spark, shop).collect() == [
        ("order_items_products", num_copies**2, num_copies)
    ]


def test_check_suite_computes_each_joined_model_once(crowded, odd_shop):
    assert (
        final_plan(quality.check_suite_report(crowded, odd_shop)).count("FileScan")
        <= 18
    )


def test_mart_prunes_unused_columns(crowded, odd_shop):
    scanned_columns = " ".join(
        re.findall(
            r"FileScan parquet \[(.*?)\]",
            final_plan(models.dim_orders(crowded, odd_shop)),
        )
    )
    assert "sale_price" in scanned_columns
    assert not re.search("gift_note|loaded_at|brand|category", scanned_columns)


def test_mart_does_not_shuffle_totals_by_user(crowded, odd_shop):
    join_keys = re.findall(
        r"Join\S* \[(order_id|user_id)#",
        final_plan(models.dim_orders(crowded, odd_shop)),
    )
    expected_keys_outermost_first = ["order_id", "user_id"]
    assert join_keys == expected_keys_outermost_first


def test_row_checks_share_one_scan_per_table(crowded, odd_shop):
    plan = final_plan(quality.orders_check_report(crowded, odd_shop))
    live_and_backfill_scans = 2
    assert (
        len(re.findall(r"FileScan parquet \[[^\]]*shipped_at", plan))
        == live_and_backfill_scans
    )


def test_top_products_applies_window_group_limit_before_shuffle(crowded, odd_shop):
    assert re.search(
        r"WindowGroupLimit .* Partial",
        final_plan(reports.top_products(crowded, odd_shop)),
    )


@pytest.mark.parametrize(
    "query",
    [
        models.stg_events,
        reports.order_last_touch,
        reports.basket_pairs,
        reports.event_volume_anomalies,
        reports.approx_channel_overlap,
        quality.source_freshness,
    ],
)
def test_plan_has_no_cross_join_or_python_udf(crowded, odd_shop, query):
    assert not re.search(
        "Cartesian|NestedLoop|EvalPython", final_plan(query(crowded, odd_shop))
    )


def test_checkpoints_and_scratch_paths_use_shared_folder(spark):
    shared_folder = get_shared_folder(spark).removeprefix("file:")
    checkpoint(spark.range(3))
    assert shared_folder in spark.sparkContext.getCheckpointDir()
    assert shared_folder in new_scratch_path(spark, "trial")
