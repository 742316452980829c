"""Tests for the tables the CLI writes and the exit codes that schedulers rely on."""

from functools import partial

import pytest

from shopwright.cli import main
from shopwright.functions.times import utc
from tests.support.inspect import multiset, local_path, collect_rows
from tests.support.shop import make_valid_tables, write_shop


@pytest.fixture
def shopwright(warehouse, tmp_path):
    def run_cli(*args, **table_overrides):
        source_dir = write_shop(
            tmp_path / "sources", **(make_valid_tables() | table_overrides)
        )
        return main(
            [*args, "--sources", source_dir, "--warehouse", str(local_path(warehouse))]
        )

    return run_cli


@pytest.mark.parametrize(
    ("at", "code"),
    [("2025-04-01", 0), ("2025-04-01T20:00", 0), ("2025-04-01T20:01", 1)],
)
def test_freshness_fails_only_on_error_status(shopwright, at, code):
    assert shopwright("freshness", "--at", at) == code


def test_blocking_check_fails_build_and_check_commands_until_retry_succeeds(
    shopwright, warehouse, capsys
):
    duplicate_products = make_valid_tables()["products"] * 2
    assert shopwright("retry") == 1
    assert (
        shopwright("build", "--tables", "stg_products", products=duplicate_products)
        == 1
    )
    assert "product_id_unique: 2 failing" in capsys.readouterr().out
    assert shopwright("check", "--tables", "stg_products") == 1
    assert shopwright("retry") == 0
    assert shopwright("check", "--tables", "stg_products") == 0
    assert not warehouse.exists("stg_orders")


def test_orders_check_reports_and_stores_orphaned_items(shopwright, warehouse, capsys):
    one_order = make_valid_tables()["shop_orders"][:1]
    assert (
        shopwright(
            "build",
            "--tables",
            "stg_orders",
            "stg_order_items",
            "--no-checks",
            shop_orders=one_order,
        )
        == 0
    )
    assert shopwright("check", "--tables", "stg_orders", "--store-failures") == 0
    assert "stg_order_items.order_id_relationship: 1 failing" in capsys.readouterr().out
    assert collect_rows(
        warehouse.read("stg_order_items_failures"), "check_name", "order_id"
    ) == multiset(("order_id_relationship", 2), ("order_details_match_order", 2))


def test_freshness_accepts_table_time_column_and_thresholds(shopwright):
    orders = [{"created_at": utc("2025-03-01"), "loaded_at": utc("2025-03-31 20:00")}]
    check_freshness = partial(
        shopwright,
        "freshness",
        "--at",
        "2025-04-01",
        "--table",
        "shop_orders",
        shop_orders=orders,
    )
    assert check_freshness() == 1
    assert check_freshness("--time-column", "loaded_at") == 0
    assert (
        check_freshness(
            "--time-column", "loaded_at", "--warn-hours", "1", "--error-hours", "3"
        )
        == 1
    )


def test_legacy_history_migrates_only_once_and_passes_validation(shopwright, capsys):
    archive = [{"id": 1, "name": "Quay", "valid_from": utc("2024-01-01")}, {"id": 2}]
    assert [
        shopwright("migrate-history", center_history_archive=archive) for _ in range(2)
    ] == [0, 1]
    assert shopwright("history", "centers") == 0
    stdout = capsys.readouterr().out
    assert "1 rows set aside" in stdout and "Quay" in stdout


def test_warning_does_not_fail_check_command(shopwright):
    assert (
        shopwright(
            "build",
            "--tables",
            "stg_products",
            "--no-checks",
            products=[{"id": 1, "cost": -1.0}],
        )
        == 0
    )
    assert shopwright("check", "--tables", "stg_products") == 0


@pytest.mark.parametrize(
    ("arguments", "table", "column", "values"),
    [
        (["load-events", "--lookback-days", "5"], "stg_events", "brand_name", ["oak"]),
        (["snapshot", "centers"], "center_history", "name", ["Quay"]),
        (["onboard", "products"], "base_products", "product_id", [1, 2]),
        (["seed"], "seed_centers_new", "name", ["Mill", "Yard"]),
        (["stream", "check_monitor"], "event_checks_hourly", "status", ["pass"]),
        (["report", "daily_order_metrics"], "daily_order_metrics", "revenue", [54.0]),
    ],
)
def test_command_writes_expected_table(
    shopwright, warehouse, arguments, table, column, values
):
    assert shopwright(*arguments, "--at", "2025-04-01") == 0
    assert collect_rows(warehouse.read(table), column) == multiset(
        *((value,) for value in values)
    )
