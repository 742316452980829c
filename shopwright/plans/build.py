"""Builds tables in dependency order, validating each before building its downstream tables.

A table that fails a blocking check is retained for inspection, but its downstream tables are skipped and
keep their last valid contents. A table whose job crashes is also marked as an error, without aborting the
rest of the build. Each outcome is persisted immediately so that `retry` can resume from it.
"""

import logging
from collections.abc import Callable, Collection, Sequence
from dataclasses import asdict, dataclass, field
from datetime import datetime
from threading import Lock
from typing import Literal

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from shopwright.functions.links import register_brand_function
from shopwright.plans.steps import (
    LAYERS,
    STEPS,
    BuildContext,
    BuildOptions,
    BuildStep,
    with_downstream,
    with_upstream,
)
from shopwright.quality.freshness import StaleSource, require_fresh
from shopwright.quality.runner import CheckResult
from shopwright.quality.suite import get_table_checks, get_referencing_checks
from shopwright.session import run_concurrently
from shopwright.sources.shop import Sources
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.warehouse import TableUnavailable, Warehouse

log = logging.getLogger(__name__)

RESULT_FILE = "_runs/last_build.json"


@dataclass
class TableOutcome:
    """Build status, errors and warnings for one table. `written_by` is the last attempt that wrote it."""

    status: Literal["ok", "error", "skipped"] = "skipped"
    written_by: int | None = None
    errors: list[str] = field(default_factory=list)
    warnings: list[str] = field(default_factory=list)


@dataclass
class BuildResult:
    """A build's options and per-table outcomes across all attempts so far."""

    options: BuildOptions
    outcomes: dict[str, TableOutcome]
    attempt: int = 1

    @property
    def succeeded(self) -> bool:
        """Whether every table was written and passed its blocking checks."""
        return all(outcome.status == "ok" for outcome in self.outcomes.values())

    def save(self, warehouse: Warehouse) -> None:
        """Persist this result as the warehouse's latest build."""
        fields = asdict(self)
        fields["options"]["run_time"] = self.options.run_time.isoformat()
        warehouse.folder.write_json(RESULT_FILE, fields)

    @classmethod
    def load(cls, warehouse: Warehouse) -> "BuildResult":
        """Load the result of the warehouse's latest build."""
        fields = warehouse.folder.read_json(RESULT_FILE)
        if fields is None:
            raise FileNotFoundError(f"no build has run in {warehouse.folder.root}")
        options = {
            **fields["options"],
            "run_time": datetime.fromisoformat(fields["options"]["run_time"]),
        }
        outcomes = {
            name: TableOutcome(**outcome)
            for name, outcome in fields["outcomes"].items()
        }
        return cls(BuildOptions(**options), outcomes, fields["attempt"])


def build(
    sources: Sources,
    warehouse: Warehouse,
    table_names: Collection[str],
    options: BuildOptions | None = None,
) -> BuildResult:
    """Build the given tables. Any other dependencies are read from the warehouse without being rebuilt."""
    unknown_tables = set(table_names) - set(STEPS)
    if unknown_tables:
        raise ValueError(
            f"unknown tables {sorted(unknown_tables)}; choose from {list(STEPS)}"
        )
    outcomes = {name: TableOutcome() for name in STEPS if name in table_names}
    return _run_build_attempt(
        sources, warehouse, BuildResult(options or BuildOptions(), outcomes)
    )


def build_mart(
    sources: Sources, warehouse: Warehouse, options: BuildOptions | None = None
) -> BuildResult:
    """Build the order mart and all of its upstream tables."""
    return build(sources, warehouse, with_upstream("dim_orders"), options)


def rebuild_from(
    sources: Sources,
    warehouse: Warehouse,
    table_name: str,
    options: BuildOptions | None = None,
) -> BuildResult:
    """Rebuild one table and everything downstream of it, leaving all other tables untouched."""
    return build(sources, warehouse, with_downstream(table_name), options)


def retry(sources: Sources, warehouse: Warehouse) -> BuildResult:
    """Retry the failed and skipped tables from the latest build, reusing its options."""
    result = BuildResult.load(warehouse)
    result.attempt += 1
    return _run_build_attempt(sources, warehouse, result)


def check_tables(
    sources: Sources,
    warehouse: Warehouse,
    table_names: Sequence[str] = (),
    options: BuildOptions | None = None,
) -> list[CheckResult]:
    """Run checks on the given stored tables (default: all), plus other stored tables' checks that reference them."""
    referencing_checks = {
        name: checks
        for name, checks in get_referencing_checks(*table_names).items()
        if warehouse.exists(name)
    }
    return BuildContext(sources, warehouse, options or BuildOptions()).check(
        {**get_table_checks(*table_names), **referencing_checks}
    )


def run_production(
    sources: Sources,
    warehouse: Warehouse,
    run_time: datetime,
    store_failures: bool = False,
) -> BuildResult:
    """Run the scheduled build of all tables. Nothing is written if the event source is stale."""
    options = BuildOptions(run_time, store_failures=store_failures)
    try:
        if require_fresh(sources["web_events"], run_time) == "warn":
            log.warning("the event source is getting old")
    except StaleSource as exc:
        log.error("nothing is built: %s", exc)
        return BuildResult(
            options, {name: TableOutcome(errors=[str(exc)]) for name in STEPS}
        )
    register_brand_function(
        warehouse.spark, warehouse.database.create() if warehouse.database else None
    )
    return build(sources, warehouse, STEPS, options)


def _run_build_attempt(
    sources: Sources, warehouse: Warehouse, result: BuildResult
) -> BuildResult:
    context = BuildContext(sources, warehouse, result.options)
    outcomes, save_lock = result.outcomes, Lock()

    def is_incomplete(name: str) -> bool:
        return name in outcomes and outcomes[name].status != "ok"

    def run_steps(
        action: Callable[[BuildStep, BuildContext, BuildResult], None],
        steps: list[BuildStep],
    ) -> None:
        def run_step(step: BuildStep) -> None:
            try:
                action(step, context, result)
            except (
                RejectedWrite,
                TableUnavailable,
                PySparkException,
                Py4JJavaError,
            ) as exc:
                log.error("%s has failed: %s", step.name, exc)
                outcomes[step.name].status = "error"
                outcomes[step.name].errors = [" ".join(str(exc).splitlines()[:2])]
            with save_lock:
                result.save(warehouse)

        run_concurrently(warehouse.spark, run_step, steps)

    for name in filter(is_incomplete, outcomes):
        outcomes[name] = TableOutcome(written_by=outcomes[name].written_by)
    result.save(warehouse)
    for layer in LAYERS:
        ready_steps = [
            step
            for step in layer
            if is_incomplete(step.name) and not any(map(is_incomplete, step.needs))
        ]
        # Checks compare tables within a layer, so finish all writes first.
        run_steps(_write, ready_steps)
        run_steps(
            _run_step_checks,
            [
                step
                for step in ready_steps
                if outcomes[step.name].written_by == result.attempt
            ],
        )
    if not result.succeeded:
        log.error(
            "the build did not complete: %s",
            {name: outcomes[name].status for name in filter(is_incomplete, STEPS)},
        )
    return result


def _write(step: BuildStep, context: BuildContext, result: BuildResult) -> None:
    step.write(context)
    result.outcomes[step.name].written_by = result.attempt


def _run_step_checks(
    step: BuildStep, context: BuildContext, result: BuildResult
) -> None:
    """Run a step's checks and record the outcome, skipping warning-level checks that reference a missing table."""
    suite = {
        name: [
            check
            for check in checks
            if check.severity == "error"
            or all(map(context.warehouse.exists, check.other_tables))
        ]
        for name, checks in step.checks.items()
    }
    check_results = context.check(suite) if context.options.checked and suite else []
    outcome = result.outcomes[step.name]
    outcome.errors = [
        str(check_result)
        for check_result in check_results
        if check_result.status == "error"
    ]
    outcome.warnings = [
        str(check_result)
        for check_result in check_results
        if check_result.status == "warn"
    ]
    outcome.status = "error" if outcome.errors else "ok"
