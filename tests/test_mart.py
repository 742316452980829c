"""Tests for the order mart using a few orders with hand-calculated expected values."""

import pytest

from shopwright.functions.times import utc
from shopwright.models.mart import order_mart, price_items, get_departments_with_sales
from shopwright.models.staging import stage_order_items, stage_orders, stage_products
from shopwright.models.tables import DEPARTMENTS, DIM_ORDERS
from shopwright.plans.build_queries import department_pivot
from tests.support.inspect import multiset, collect_rows
from tests.support.shop import make_valid_tables, write_shop


@pytest.fixture
def orders(source):
    rows = [
        (1, 7, "05 23:00"),
        (2, 7, "06 01:00"),
        (3, 7, "07 23:00"),
        (4, None, "08 00:00"),
    ]
    return stage_orders(
        source(
            "shop_orders",
            [
                {"order_id": o, "user_id": u, "created_at": utc(f"2024-01-{t}")}
                for o, u, t in rows
            ],
        )
    )


@pytest.fixture
def priced(source):
    def build_priced_items(
        items, products=((1, 20.0, 10.0, "Men"), (2, 50.0, 30.0, "Women"))
    ):
        item_rows = [
            dict(zip(("order_id", "product_id", "sale_price"), row, strict=True))
            for row in items
        ]
        product_rows = [
            dict(zip(("id", "retail_price", "cost", "department"), row, strict=True))
            for row in products
        ]
        return price_items(
            stage_order_items(source("order_items", item_rows)),
            stage_products(source("products", product_rows)),
        )

    return build_priced_items


def test_computes_totals_weekend_flag_and_days_since_first_order(orders, priced):
    items_df = priced(
        [(1, 1, 18.0), (1, 2, 50.0), (2, 1, 20.0), (4, 99, 5.0), (77, 1, 20.0)]
    )
    mart_df = order_mart(orders, items_df)
    assert mart_df.columns == DIM_ORDERS.contract.schema.names
    assert collect_rows(
        mart_df, "order_id", "order_was_created_on_weekend", *mart_df.columns[-7:]
    ) == multiset(
        (1, False, 68, 40, 28, 2, 18, 50, 0),
        (2, True, 20, 10, 10, 0, 20, 0, 0),
        (3, True, None, None, None, None, None, None, 2),
        (4, False, 5, None, None, None, 0, 0, None),
    )


def test_profit_excludes_items_with_null_sale_price(orders, priced):
    mart_df = order_mart(
        orders, priced([(1, 1, None), (1, 2, 50.0), (2, 1, None)]), DEPARTMENTS
    ).where("order_id < 3")
    columns = (
        "total_sale_price",
        "total_product_cost",
        "total_profit",
        "total_sold_menswear",
    )
    assert collect_rows(mart_df, *columns) == multiset(
        (50, 40, 20, 0), (None, 10, None, None)
    )


def test_pivot_columns_are_inferred_from_department_values(orders, priced):
    products = [
        (1, 1.0, 1.0, "Men"),
        (2, 1.0, 1.0, "MEN"),
        (3, 1.0, 1.0, "Kids"),
        (4, 1.0, 1.0, "Women"),
    ]
    mart_df = order_mart(
        orders, priced([(1, 1, 1.0), (1, 2, 1.0), (1, 3, 1.0)], products)
    )
    status_by_column = {
        column.column_name: column.verdict
        for column in DIM_ORDERS.contract.compare(mart_df.schema)
    }
    assert {
        name: status for name, status in status_by_column.items() if status != "ok"
    } == {
        "total_sold_menswear": "repeated",
        "total_sold_womenswear": "missing",
        "total_sold_kidsswear": "unexpected",
    }


def test_department_pivot_is_empty_when_column_names_collide(spark, tmp_path):
    tables = make_valid_tables()
    tables["products"][1]["department"] = "MEN"
    assert department_pivot(spark, write_shop(tmp_path, **tables)).isEmpty()


def test_department_count_is_not_capped_by_pivot_max_values(spark):
    assert (
        len(
            get_departments_with_sales(
                spark.range(10_001).selectExpr("string(id) AS product_department")
            )
        )
        == 10_001
    )
