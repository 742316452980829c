"""Tests for builds: which tables are written, skipped and rebuilt on retry."""

from itertools import count
from pathlib import Path
from uuid import uuid4

import pytest

from shopwright.functions.times import utc
from shopwright.models.live import LiveModels
from shopwright.plans.build import (
    BuildResult,
    build,
    build_mart,
    rebuild_from,
    retry,
    run_production,
)
from shopwright.sources.shop import Sources
from shopwright.storage.warehouse import Warehouse
from tests.support.inspect import (
    CrashingWarehouse,
    multiset,
    data_files,
    local_path,
    collect_rows,
)
from tests.support.shop import make_valid_tables, write_shop


@pytest.fixture
def delivery(spark, tmp_path):
    """Return a factory for sources backed by valid shop data, with optional table overrides."""
    counter = count()
    return lambda **overrides: Sources(
        spark,
        write_shop(tmp_path / str(next(counter)), **(make_valid_tables() | overrides)),
    )


def get_unsuccessful_statuses(result):
    return {
        name: outcome.status
        for name, outcome in result.outcomes.items()
        if outcome.status != "ok"
    }


def test_production_run_registers_documented_tables_and_brand_function(
    spark, delivery, tmp_path
):
    database = f"prod_{uuid4().hex}"
    result = run_production(
        delivery(),
        Warehouse(spark, str(tmp_path / "prod"), database),
        utc("2025-04-01"),
    )
    assert result.succeeded
    assert not any(outcome.warnings for outcome in result.outcomes.values())
    assert (
        spark.sql(
            f"SELECT {database}.get_brand_name(web_link) FROM {database}.stg_events"
        ).first()[0]
        == "oak"
    )
    staging_schema, mart_schema = (
        spark.table(f"{database}.{name}").schema
        for name in ("stg_orders", "dim_orders")
    )
    assert all(column.metadata["comment"] for column in mart_schema)
    assert (
        staging_schema["status"].metadata["comment"]
        == mart_schema["order_status"].metadata["comment"]
    )


def test_second_production_run_merges_events_extends_history_and_replaces_mart(
    delivery, warehouse
):
    assert run_production(delivery(), warehouse, utc("2025-04-01")).succeeded
    base_tables = make_valid_tables()
    updated_at = utc("2025-04-01 20:00")
    next_day_sources = delivery(
        web_events=[
            *base_tables["web_events"],
            {
                "id": 2,
                "created_at": updated_at,
                "loaded_at": updated_at,
                "delivery_id": 2,
            },
        ],
        center_extracts=[
            *base_tables["center_extracts"],
            {"id": 1, "name": "Wharf", "extracted_at": updated_at},
        ],
        shop_orders=[
            order | {"status": "Cancelled"} for order in base_tables["shop_orders"]
        ],
    )
    assert run_production(next_day_sources, warehouse, utc("2025-04-02")).succeeded
    assert collect_rows(warehouse.read("stg_events"), "event_id") == multiset(
        (1,), (2,)
    )
    assert collect_rows(
        warehouse.read("center_history"), "name", "version_number"
    ) == multiset(("Quay", 1), ("Wharf", 2))
    assert collect_rows(warehouse.read("dim_orders"), "order_status") == multiset(
        ("Cancelled",), ("Cancelled",)
    )


def test_stale_events_stop_the_run_before_anything_is_written(
    spark, delivery, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path / "prod"), "never_created")
    result = run_production(delivery(), warehouse, utc("2025-04-03"))
    assert list(get_unsuccessful_statuses(result).values()) == ["skipped"] * 9
    assert not local_path(warehouse).exists()


def test_invalid_products_block_downstream_tables_until_retried_with_valid_data(
    spark, delivery, warehouse
):
    assert build_mart(delivery(), warehouse).succeeded
    files_before = {
        name: data_files(warehouse, name)
        for name in ("stg_orders", "stg_order_items", "dim_orders")
    }
    mens_product, womens_product = make_valid_tables()["products"]

    result = rebuild_from(
        delivery(products=[mens_product, womens_product | {"department": "Kids"}]),
        warehouse,
        "stg_products",
    )
    assert get_unsuccessful_statuses(result) == {
        "stg_products": "error",
        "order_items_products": "skipped",
        "dim_orders": "skipped",
    }
    assert result.outcomes["stg_products"].errors == [
        "stg_products.department_accepted_values: 1 failing"
    ]
    assert data_files(warehouse, "dim_orders") == files_before.pop("dim_orders")

    repriced_sources = delivery(products=[mens_product, womens_product | {"cost": 1.0}])
    assert retry(repriced_sources, Warehouse(spark, warehouse.folder.root)).succeeded
    assert collect_rows(warehouse.read("dim_orders")) == collect_rows(
        LiveModels(repriced_sources).read("dim_orders")
    )
    assert {name: data_files(warehouse, name) for name in files_before} == files_before


def test_department_without_sales_violates_contract_and_only_mart_is_retried(
    delivery, warehouse
):
    menswear_sources = delivery(order_items=make_valid_tables()["order_items"][:1])
    assert get_unsuccessful_statuses(build_mart(menswear_sources, warehouse)) == {
        "dim_orders": "error"
    }
    outcomes = retry(menswear_sources, warehouse).outcomes
    assert "total_sold_womenswear (missing)" in outcomes.pop("dim_orders").errors[0]
    assert {outcome.written_by for outcome in outcomes.values()} == {1}
    assert not warehouse.exists("dim_orders")


def test_crashed_build_can_be_retried(spark, delivery, warehouse):
    with pytest.raises(InterruptedError):
        build(
            delivery(), CrashingWarehouse(spark, warehouse.folder.root), ["stg_orders"]
        )
    assert not BuildResult.load(warehouse).succeeded
    assert retry(delivery(), warehouse).succeeded
    assert warehouse.read("stg_orders").count() == 2


def test_corrupt_source_fails_only_its_table_and_retry_leaves_others_unchanged(
    delivery, warehouse
):
    corrupt_sources = delivery()
    Path(corrupt_sources.folder, "center_extracts.parquet").write_text(
        "made up for this test, and not Parquet"
    )
    result = run_production(corrupt_sources, warehouse, utc("2025-04-01"))
    assert (
        get_unsuccessful_statuses(result)
        == get_unsuccessful_statuses(BuildResult.load(warehouse))
        == {"center_history": "error"}
    )
    assert warehouse.read("dim_orders").count() == 2
    files_before = data_files(warehouse, "")
    assert retry(delivery(), warehouse).succeeded
    assert (
        data_files(warehouse, "") - data_files(warehouse, "center_history")
        == files_before
    )


@pytest.mark.parametrize(
    "files", [[], [{"file_name": "centers_new.csv", "csv_text": "id,name\n1,a"}]]
)
def test_missing_or_malformed_seed_fails_without_writing(delivery, warehouse, files):
    assert get_unsuccessful_statuses(
        build(delivery(center_csv_files=files), warehouse, ["center_seed"])
    ) == {"center_seed": "error"}
    assert not warehouse.exists("center_seed")


def test_build_fails_on_missing_upstream_tables_or_unknown_table_name(
    delivery, warehouse
):
    assert get_unsuccessful_statuses(build(delivery(), warehouse, ["dim_orders"])) == {
        "dim_orders": "error"
    }
    with pytest.raises(ValueError, match="unknown tables"):
        build(delivery(), warehouse, ["dim_order"])
