"""Build step definitions: the write function, dependencies and data quality checks for each table."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace
from datetime import UTC, datetime

from pyspark.sql import DataFrame

from shopwright.functions.times import epoch_micros
from shopwright.models import mart, staging, tables
from shopwright.plans.events import LoadOptions, write_events
from shopwright.plans.snapshots import snapshot_centers
from shopwright.quality.failures import store_failures
from shopwright.quality.runner import CheckResult, Suite, run_checks
from shopwright.quality.suite import PRODUCT_CHECKS, get_table_checks
from shopwright.sources.seeds import center_seed
from shopwright.sources.shop import Sources, get_latest_extract
from shopwright.storage.warehouse import Warehouse


@dataclass(frozen=True)
class BuildOptions:
    """Configuration for a build.

    `departments` fixes the mart's sales columns; if omitted, they are inferred from the data. Setting `checked`
    to False skips all value validation, including NOT NULL constraints, but still enforces schema contracts.
    With `store_failures`, check failures are written to `<table>_failures`, keyed by the run time in microseconds.
    """

    run_time: datetime = field(default_factory=lambda: datetime.now(UTC))
    departments: Sequence[str] | None = None
    checked: bool = True
    full_refresh: bool = False
    store_failures: bool = False


@dataclass(frozen=True)
class BuildContext:
    """The sources, target warehouse and options for a single build."""

    sources: Sources
    warehouse: Warehouse
    options: BuildOptions

    def read(self, name: str) -> DataFrame:
        """Read a built table. `first_order_created` is never materialized, because only the mart uses it."""
        if name == "first_order_created":
            return mart.get_first_orders(self.read("stg_orders"))
        return self.warehouse.read(name)

    def check(self, suite: Suite) -> list[CheckResult]:
        """Run `suite` on the built tables and persist the failures if `store_failures` is enabled."""
        results = run_checks(self, suite)
        if self.options.store_failures:
            for name, checks in suite.items():
                store_failures(
                    self.warehouse,
                    self,
                    name,
                    checks,
                    epoch_micros(self.options.run_time),
                )
        return results


@dataclass(frozen=True)
class BuildStep:
    """A step that builds one table. It is skipped unless all upstream tables in `needs` succeeded."""

    name: str
    write: Callable[[BuildContext], None]
    checks: Suite
    needs: tuple[str, ...] = ()


def _write_center_seed(build: BuildContext) -> None:
    build.warehouse.replace(
        tables.CENTER_SEED, center_seed(build.sources, required=True)
    )


def _write_center_history(build: BuildContext) -> None:
    snapshot_centers(
        build.warehouse,
        get_latest_extract(build.sources["center_extracts"]),
        build.options.run_time,
    )


def _write_events(build: BuildContext) -> None:
    options = LoadOptions(full_refresh=build.options.full_refresh)
    write_events(
        build.warehouse, build.sources["web_events"], build.options.run_time, options
    )


def _write_orders(build: BuildContext) -> None:
    build.warehouse.replace(
        tables.STG_ORDERS, staging.stage_orders(build.sources["shop_orders"])
    )


def _write_items(build: BuildContext) -> None:
    table = tables.STG_ORDER_ITEMS
    if not build.options.checked:
        table = replace(table, contract=table.contract.allowing_nulls())
    build.warehouse.replace(
        table, staging.stage_order_items(build.sources["order_items"])
    )


def _write_products_v1(build: BuildContext) -> None:
    build.warehouse.replace(
        tables.STG_PRODUCTS.version(1),
        staging.stage_products(build.sources["products"], 1),
    )


def _write_products(build: BuildContext) -> None:
    build.warehouse.publish_versions(
        tables.STG_PRODUCTS, {2: staging.stage_products(build.sources["products"], 2)}
    )


def _write_priced_items(build: BuildContext) -> None:
    products = build.read(tables.STG_PRODUCTS.version(2).name)
    build.warehouse.replace(
        tables.ORDER_ITEMS_PRODUCTS,
        mart.price_items(build.read("stg_order_items"), products),
    )


def _write_mart(build: BuildContext) -> None:
    mart_df = mart.order_mart(
        build.read("stg_orders"),
        build.read("order_items_products"),
        build.options.departments,
    )
    build.warehouse.replace(tables.DIM_ORDERS, mart_df)


# Tables in a layer depend only on sources and earlier layers, so they are written concurrently.
LAYERS = (
    (
        BuildStep("stg_events", _write_events, get_table_checks("stg_events")),
        BuildStep(
            "stg_orders",
            _write_orders,
            get_table_checks("stg_orders", "first_order_created"),
        ),
        BuildStep("stg_order_items", _write_items, get_table_checks("stg_order_items")),
        BuildStep(
            "stg_products_v1", _write_products_v1, {"stg_products_v1": PRODUCT_CHECKS}
        ),
        BuildStep("stg_products", _write_products, get_table_checks("stg_products")),
        BuildStep("center_history", _write_center_history, {}),
        BuildStep("center_seed", _write_center_seed, get_table_checks("center_seed")),
    ),
    (
        BuildStep(
            "order_items_products",
            _write_priced_items,
            get_table_checks("order_items_products"),
            needs=("stg_order_items", "stg_products"),
        ),
    ),
    (
        BuildStep(
            "dim_orders",
            _write_mart,
            get_table_checks("dim_orders"),
            needs=("stg_orders", "order_items_products"),
        ),
    ),
)

STEPS = {step.name: step for layer in LAYERS for step in layer}


def with_upstream(name: str) -> set[str]:
    """Return the names of a table and all its transitive upstream dependencies."""
    return {name}.union(*map(with_upstream, STEPS[name].needs))


def with_downstream(name: str) -> set[str]:
    """Return the names of a table and all its transitive downstream dependents."""
    return {name}.union(
        *(with_downstream(step.name) for step in STEPS.values() if name in step.needs)
    )
