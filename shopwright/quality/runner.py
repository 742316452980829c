"""Runs data quality checks to build a report, enforce a quality gate or return the failing rows."""

import logging
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import sum_or_zero
from shopwright.operators.reshape import union_all
from shopwright.quality.checks import (
    Check,
    RowCheck,
    TableProvider,
    ValueCheck,
    get_row_weight,
    tally,
)

log = logging.getLogger(__name__)

Suite = Mapping[str, Sequence[Check]]


class CheckResult(NamedTuple):
    """One row of a check report. `status` is pass if there are no failures, and otherwise the check's severity."""

    table_name: str
    check_name: str
    severity: str
    failures: int
    status: str

    def __str__(self) -> str:
        return f"{self.table_name}.{self.check_name}: {self.failures} failing"


class ChecksFailed(Exception):
    """Raised when a check with error severity fails."""


def build_check_report(tables: TableProvider, suite: Suite) -> DataFrame:
    """Return one row per check in `suite`, with the columns of CheckResult. A failure does not stop other checks."""
    counts = union_all(
        _count_failures(tables, table_name, checks).select(
            F.lit(table_name).alias("table_name"), "*"
        )
        for table_name, checks in suite.items()
    )
    return counts.withColumn(
        "status", F.when(F.col("failures") == 0, "pass").otherwise(F.col("severity"))
    )


def run_checks(tables: TableProvider, suite: Suite) -> list[CheckResult]:
    """Run `suite`, collect the results, and log each failed check at its severity level."""
    results = [CheckResult(*row) for row in build_check_report(tables, suite).collect()]
    for result in results:
        if result.status != "pass":
            log.log(
                logging.ERROR if result.status == "error" else logging.WARNING,
                "%s",
                result,
            )
    return results


def raise_on_error(results: Iterable[CheckResult]) -> None:
    """Raise ChecksFailed if a blocking check failed. Warnings never block."""
    errors = [str(result) for result in results if result.status == "error"]
    if errors:
        raise ChecksFailed("; ".join(errors))


def get_failing_rows(
    df: DataFrame,
    checks: Mapping[str, Check],
    label_column: str,
    tables: TableProvider | None = None,
) -> DataFrame:
    """Return each row once per failed check, with a leading `label_column` holding that check's key in `checks`.

    Row and relationship checks return full rows. Other checks return their own columns, with nulls in the rest.
    """
    row_checks = {
        label: check for label, check in checks.items() if isinstance(check, RowCheck)
    }
    failure_dfs = [
        check.violations(df, tables).select(F.lit(label).alias(label_column), "*")
        for label, check in checks.items()
        if label not in row_checks
    ]
    if row_checks:
        failed_labels = [
            F.when(check.fails(), label) for label, check in row_checks.items()
        ]
        failing_rows = df.where(F.coalesce(*failed_labels).isNotNull())
        failure_dfs.append(
            failing_rows.select(
                F.explode(F.array(*failed_labels)).alias(label_column), "*"
            ).where(F.col(label_column).isNotNull())
        )
    return union_all(failure_dfs, fill=True)


def _count_failures(
    tables: TableProvider, table_name: str, checks: Sequence[Check]
) -> DataFrame:
    """Count the failures of each check on a table.

    Value checks share one scan per column and filter. Row checks reuse the first unfiltered scan, if there is one.
    """
    df = tables.read(table_name)
    value_check_groups = defaultdict(list)
    for check in checks:
        if isinstance(check, ValueCheck):
            value_check_groups[check.column, check.where].append(check)
    pending_row_checks = {
        f"_failed_{i}": check
        for i, check in enumerate(checks)
        if isinstance(check, RowCheck)
    }

    def build_row_check_aggs() -> list[Column]:
        return [
            F.sum(F.when(check.fails(), get_row_weight(df))).alias(alias)
            for alias, check in pending_row_checks.items()
        ]

    def build_row_check_structs() -> list[Column]:
        return [
            _check_result_struct(check, sum_or_zero(alias))
            for alias, check in pending_row_checks.items()
        ]

    result_dfs = [
        check.count_failures(df, tables).select(
            F.array(_check_result_struct(check, F.col("failures"))).alias("entries")
        )
        for check in checks
        if not isinstance(check, RowCheck | ValueCheck)
    ]
    for (column, predicate), value_checks in value_check_groups.items():
        row_check_aggs, result_structs = [], []
        if predicate == Check.where:
            row_check_aggs, result_structs, pending_row_checks = (
                build_row_check_aggs(),
                build_row_check_structs(),
                {},
            )
        value_counts = tally(df.where(predicate), column, *row_check_aggs)
        for check in value_checks:
            value_counts = check.with_context(value_counts, tables)
            result_structs.append(_check_result_struct(check, check.failures()))
        result_dfs.append(value_counts.agg(F.array(*result_structs).alias("entries")))
    if pending_row_checks:
        result_dfs.append(
            df.agg(*build_row_check_aggs()).agg(
                F.array(*build_row_check_structs()).alias("entries")
            )
        )
    return union_all(result_dfs).select(F.inline("entries"))


def _check_result_struct(check: Check, failure_count: Column) -> Column:
    return F.struct(
        F.lit(check.label).alias("check_name"),
        F.lit(check.severity).alias("severity"),
        failure_count.alias("failures"),
    )
