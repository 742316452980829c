"""Tests that the incremental mart matches a full build and that a run rewrites only affected partitions."""

from shopwright.functions.times import utc
from shopwright.models.live import LiveModels
from shopwright.plans.incremental_mart import (
    INCREMENTAL_MART,
    TOTALS_LEDGER,
    USERS_LEDGER,
    update_mart,
)
from shopwright.sources.shop import Sources
from tests.support.inspect import multiset, collect_rows, untouchable
from tests.support.shop import make_valid_tables, write_shop


def make_order(order_id, user_id, day):
    return {"order_id": order_id, "user_id": user_id, "created_at": utc(day)}


def make_item(order_id, price):
    return {"order_id": order_id, "product_id": 1, "sale_price": price}


LARGE_ID = 10**6
FIRST_RUN = {
    "shop_orders": [
        *(make_order(1, 7, "2024-03-10"), make_order(None, 7, "2024-03-12")),
        *(make_order(2, 8, "2024-03-11"), make_order(LARGE_ID, LARGE_ID, "2024-05-01")),
    ],
    "order_items": [
        make_item(1, 10.0),
        make_item(LARGE_ID, 30.0),
        make_item(5000, 40.0),
    ],
}
SECOND_RUN = {
    "shop_orders": [make_order(5000, 7, "2024-02-29")],
    "order_items": [make_item(5000, 2.0)],
}


def test_early_arriving_items_and_late_arriving_first_order_are_applied_once(
    spark, warehouse, tmp_path
):
    def make_models(name, tables):
        return LiveModels(
            Sources(
                spark, write_shop(tmp_path / name, **(make_valid_tables() | tables))
            )
        )

    def run_update(run_number, models):
        update_mart(
            warehouse,
            models.read("stg_orders"),
            models.read("order_items_products"),
            run_number,
        )

    run_update(1, make_models("first", FIRST_RUN))
    second_run_models = make_models("second", SECOND_RUN)
    table_specs = (INCREMENTAL_MART, TOTALS_LEDGER, USERS_LEDGER)
    with untouchable(
        warehouse,
        *(
            f"{t.name}/{t.partition_by}={LARGE_ID // t.ids_per_range}"
            for t in table_specs
        ),
    ):
        run_update(2, second_run_models)
    run_update(2, second_run_models)

    incremental_df = warehouse.read(INCREMENTAL_MART.name)
    full_build_df = make_models(
        "all", {name: FIRST_RUN[name] + SECOND_RUN[name] for name in FIRST_RUN}
    ).read("dim_orders")
    assert collect_rows(incremental_df, *full_build_df.columns) == collect_rows(
        full_build_df
    )
    assert collect_rows(incremental_df, "order_id", "refreshed_run") == multiset(
        (1, 2), (None, 2), (2, 1), (LARGE_ID, 1), (5000, 2)
    )
