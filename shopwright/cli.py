"""Command-line interface. Every command exits with 0 on success and 1 if a quality gate, check or write fails."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from shopwright.analytics import queries as report_queries
from shopwright.functions.times import utc
from shopwright.ml import queries as ml_queries
from shopwright.models import queries as model_queries
from shopwright.models.tables import (
    CENTER_HISTORY,
    CENTER_TRACKED_COLUMNS,
    PRODUCT_HISTORY,
    PRODUCT_TRACKED_COLUMNS,
)
from shopwright.operators.history import history_as_of
from shopwright.plans.build import (
    BuildResult,
    build,
    check_tables,
    retry,
    run_production,
)
from shopwright.plans.events import INCREMENTAL, LoadOptions, load_events
from shopwright.plans.onboarding import onboard
from shopwright.plans.seeds import load_seeds
from shopwright.plans.snapshots import (
    migrate_centers,
    snapshot_centers,
    snapshot_products,
)
from shopwright.plans.steps import STEPS, BuildOptions, with_downstream, with_upstream
from shopwright.quality import queries as quality_queries
from shopwright.quality.freshness import (
    EVENT_FRESHNESS,
    FreshnessRule,
    StaleSource,
    require_fresh,
)
from shopwright.quality.history import require_valid_history
from shopwright.quality.runner import ChecksFailed, raise_on_error
from shopwright.quality.suite import SUITE
from shopwright.session import build_session
from shopwright.sources.shop import (
    ARRIVAL_COLUMNS,
    Sources,
    filter_by_arrival_time,
    get_latest_extract,
)
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.table import Table
from shopwright.storage.warehouse import TableUnavailable, Warehouse
from shopwright.streaming import activity, ingest, monitors, orders
from shopwright.streaming.job import StreamJob

log = logging.getLogger(__name__)

Command = Callable[[Sources, Warehouse, argparse.Namespace], None]

REPORTS = {
    name: function
    for module in (model_queries, quality_queries, report_queries, ml_queries)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

SNAPSHOTS = {
    "centers": ("center_extracts", snapshot_centers),
    "products": ("product_extracts", snapshot_products),
}
HISTORIES = {
    "centers": (CENTER_HISTORY, CENTER_TRACKED_COLUMNS),
    "products": (PRODUCT_HISTORY, PRODUCT_TRACKED_COLUMNS),
}

STREAMS: dict[str, Callable[[Sources], StreamJob]] = {
    "event_upsert": lambda _: ingest.EVENT_UPSERT,
    "late_event_routing": lambda _: ingest.LATE_EVENT_ROUTING,
    "price_history": lambda _: ingest.PRICE_HISTORY_JOB,
    "brand_traffic": lambda _: activity.BRAND_TRAFFIC,
    "user_visits": lambda _: activity.USER_VISITS,
    "abandoned_carts": lambda _: activity.ABANDONED_CARTS,
    "order_totals": lambda sources: orders.order_totals_job(sources["products"]),
    "purchase_order_match": lambda _: orders.PURCHASE_ORDER_MATCH_JOB,
    "check_monitor": lambda _: monitors.CHECK_MONITOR_JOB,
    "freshness_alerts": lambda _: monitors.freshness_job(),
}


class BuildFailed(Exception):
    """Raised when any table in a build fails or is skipped."""


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    spark = build_session()
    warehouse = Warehouse(spark, args.warehouse, args.database, args.ids_per_range)
    try:
        args.command(Sources(spark, args.sources), warehouse, args)
    except (
        BuildFailed,
        ChecksFailed,
        FileNotFoundError,
        RejectedWrite,
        StaleSource,
        TableUnavailable,
    ) as exc:
        log.error("%s", exc)
        return 1
    return 0


def _run(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run the scheduled pipeline: check source freshness, then build and validate every table."""
    _show_build(run_production(sources, warehouse, args.at, args.store_failures))


def _build(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Build the selected tables (all by default)."""
    requested = set(args.tables or STEPS)
    selected = requested.union(
        *(with_upstream(name) for name in requested if args.upstream),
        *(with_downstream(name) for name in requested if args.downstream),
    )
    options = BuildOptions(
        args.at,
        args.departments,
        not args.no_checks,
        args.full_refresh,
        args.store_failures,
    )
    _show_build(build(sources, warehouse, selected - set(args.exclude), options))


def _retry(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Rebuild the tables that failed or were skipped in the last build."""
    _show_build(retry(sources, warehouse))


def _check(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run data quality checks on the selected stored tables (all by default), plus checks that reference them."""
    results = check_tables(
        sources,
        warehouse,
        args.tables,
        BuildOptions(args.at, store_failures=args.store_failures),
    )
    for result in results:
        print(f"{result.status:<6}{result}")
    raise_on_error(results)


def _freshness(
    sources: Sources, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Check a source's freshness using the rows that had arrived by the run time."""
    rule = FreshnessRule(args.warn_hours, args.error_hours)
    print(
        require_fresh(
            sources.as_of(args.at)[args.table], args.at, rule, args.time_column
        )
    )


def _load_events(
    sources: Sources, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Load the events that had arrived by the run time and validate the table's key."""
    options = LoadOptions(args.lookback_days, args.match_days, args.full_refresh)
    raise_on_error(
        load_events(
            warehouse,
            filter_by_arrival_time(sources["web_events"], before=args.at),
            args.at,
            options,
        )
    )


def _snapshot(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Snapshot the latest extract as of the run time into its history table."""
    source_name, snapshot_fn = SNAPSHOTS[args.history]
    extracts = sources[source_name]
    snapshot_fn(
        warehouse,
        get_latest_extract(extracts.where(extracts.extracted_at <= args.at)),
        args.at,
    )


def _history(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Show a history table as of the run time and check it for gaps and overlaps."""
    table, tracked_columns = HISTORIES[args.history]
    history_as_of(warehouse.read(table.name), "id", tracked_columns, args.at).show()
    require_valid_history(warehouse.read(table.name))


def _migrate_history(
    sources: Sources, warehouse: Warehouse, args: argparse.Namespace
) -> None:
    """Initialize the center history table from the legacy system's archive, up to the run time."""
    print(
        f"{migrate_centers(warehouse, sources['center_history_archive'], args.at)} rows set aside"
    )


def _onboard(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Stage and publish a source that has no model yet."""
    summary = onboard(
        warehouse, args.name, args.location or f"{sources.folder}/{args.name}.parquet"
    )
    summary.show(summary.count(), truncate=False)


def _seed(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Load each manually maintained seed CSV file into its own table."""
    if (
        not load_seeds(warehouse, sources["center_csv_files"])
        .where("NOT accepted")
        .isEmpty()
    ):
        raise RejectedWrite("some files were not loaded")


def _stream(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that land in the source directories."""
    STREAMS[args.job](sources).start(
        args.sources, warehouse, args.every_seconds
    ).awaitTermination()


def _report(sources: Sources, warehouse: Warehouse, args: argparse.Namespace) -> None:
    """Compute a report and store it as a table of the same name."""
    report_fn = REPORTS[args.name]
    warehouse.replace(
        Table(args.name, inspect.getdoc(report_fn)),
        report_fn(sources.spark, args.sources),
    )
    warehouse.read(args.name).show()


def _show_build(result: BuildResult) -> None:
    for name, outcome in result.outcomes.items():
        print(
            f"{outcome.status:<8}{name:<22}{len(outcome.warnings)} warnings  {'; '.join(outcome.errors)}"
        )
    if not result.succeeded:
        raise BuildFailed("the build has failed")


def _days(text: str) -> timedelta:
    return timedelta(days=float(text))


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="shopwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        subparser.add_argument(
            "--sources", required=True, help="folder of the raw tables"
        )
        subparser.add_argument(
            "--warehouse", required=True, help="destination folder, one per environment"
        )
        subparser.add_argument(
            "--database",
            help="catalog database in which to register the tables for SQL users",
        )
        subparser.add_argument(
            "--ids-per-range",
            type=int,
            help="ids per partition of new tables laid out by id",
        )
        subparser.add_argument(
            "--at",
            type=utc,
            default=datetime.now(UTC),
            help="run time in UTC; by default now",
        )
        return subparser

    def add_command_with_checks(name: str, command: Command) -> argparse.ArgumentParser:
        subparser = add_command(name, command)
        subparser.add_argument(
            "--store-failures",
            action="store_true",
            help="keep what fails in <table>_failures",
        )
        return subparser

    add_command_with_checks("run", _run)
    subparser = add_command_with_checks("build", _build)
    subparser.add_argument("--tables", nargs="+", choices=STEPS, default=[])
    subparser.add_argument(
        "--upstream", action="store_true", help="also what the tables are built from"
    )
    subparser.add_argument(
        "--downstream", action="store_true", help="also what is built from the tables"
    )
    subparser.add_argument("--exclude", nargs="+", choices=STEPS, default=[])
    subparser.add_argument(
        "--departments", nargs="+", help="pin the mart's sales columns"
    )
    subparser.add_argument("--no-checks", action="store_true")
    subparser.add_argument(
        "--full-refresh",
        action="store_true",
        help="rebuild the event table from the whole source",
    )
    add_command("retry", _retry)
    add_command_with_checks("check", _check).add_argument(
        "--tables", nargs="+", choices=SUITE, default=[]
    )
    subparser = add_command("freshness", _freshness)
    subparser.add_argument("--table", choices=ARRIVAL_COLUMNS, default="web_events")
    subparser.add_argument("--time-column", default="created_at")
    subparser.add_argument(
        "--warn-hours", type=float, default=EVENT_FRESHNESS.warn_after
    )
    subparser.add_argument(
        "--error-hours", type=float, default=EVENT_FRESHNESS.error_after
    )
    subparser = add_command("load-events", _load_events)
    subparser.add_argument("--lookback-days", type=_days, default=INCREMENTAL.lookback)
    subparser.add_argument("--match-days", type=_days, default=INCREMENTAL.match_window)
    subparser.add_argument("--full-refresh", action="store_true")
    add_command("snapshot", _snapshot).add_argument("history", choices=SNAPSHOTS)
    add_command("history", _history).add_argument("history", choices=HISTORIES)
    add_command("migrate-history", _migrate_history)
    subparser = add_command("onboard", _onboard)
    subparser.add_argument("name")
    subparser.add_argument(
        "--location", help="its Parquet files; by default <sources>/<name>.parquet"
    )
    add_command("seed", _seed)
    subparser = add_command("stream", _stream)
    subparser.add_argument("job", choices=STREAMS)
    subparser.add_argument(
        "--every-seconds",
        type=_seconds,
        help="keep running; by default stop when up to date",
    )
    add_command("report", _report).add_argument("name", choices=REPORTS)
    return parser
