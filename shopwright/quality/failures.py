"""Audit tables that store failing rows per run, so that alerts can be limited to new failures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.operators.reshape import union_all
from shopwright.quality.checks import (
    AcceptedValues,
    Check,
    MatchesDeclaredCount,
    RowCheck,
    TableProvider,
)
from shopwright.quality.runner import get_failing_rows
from shopwright.session import checkpoint
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse


def get_audit_table(table_name: str) -> Table:
    """Return the audit table that stores the failing rows of `table_name`."""
    return Table(
        f"{table_name}_failures",
        f"Rows of {table_name} that failed a check, by run.",
        partition_by="run",
    )


def store_failures(
    warehouse: Warehouse,
    tables: TableProvider,
    table_name: str,
    checks: Sequence[Check],
    run_id: int,
) -> None:
    """Append failing rows or values to the audit table with `run` and `check_name`. A rerun overwrites its partition."""
    audit_table = get_audit_table(table_name)
    df = tables.read(table_name)
    row_checks = {check.label: check for check in checks if isinstance(check, RowCheck)}
    check_groups = [
        *({check.label: check} for check in checks if check.label not in row_checks),
        row_checks,
    ]
    # Run each group as a separate job. Branches of a single union share one job's tasks, leaving too few for each.
    failure_dfs = [
        checkpoint(get_failing_rows(df, group, "check_name", tables))
        for group in check_groups
        if group
    ]
    failures = union_all(failure_dfs, fill=True)
    if warehouse.resume(audit_table.name).schema:
        failures = failures.unionByName(
            warehouse.read(audit_table.name).drop("run").limit(0),
            allowMissingColumns=True,
        )
    warehouse.append_batch(audit_table, failures, run_id)


def count_failures_by_key(
    warehouse: Warehouse,
    table_name: str,
    key: str,
    checks: Sequence[Check],
    run_id: int,
) -> DataFrame:
    """Count a run's stored `failures` per check and `row_key`, or per `bad_value` for accepted-values checks."""
    run_failures = warehouse.read(get_audit_table(table_name).name).where(
        F.col("run") == run_id
    )
    check_name = F.col("check_name")
    audit_columns = run_failures.columns
    row_key = F.col(key)
    bad_value = F.lit(None).cast("string")
    for check in checks:
        if isinstance(check, AcceptedValues) and check.column in audit_columns:
            bad_value = F.when(
                check_name == check.label, F.col(check.column).cast("string")
            ).otherwise(bad_value)
        elif isinstance(check, MatchesDeclaredCount) and check.key in audit_columns:
            row_key = F.when(check_name == check.label, F.col(check.key)).otherwise(
                row_key
            )
    is_blocking = check_name.isin(
        [check.label for check in checks if check.severity == "error"]
    )
    severity = F.when(is_blocking, "error").otherwise("warn").alias("severity")
    grouped = run_failures.groupBy(
        check_name, row_key.alias("row_key"), bad_value.alias("bad_value"), severity
    )
    return grouped.agg(F.count("*").alias("failures"))


def compare_runs(
    warehouse: Warehouse, table_name: str, key: str, first_run: int, second_run: int
) -> DataFrame:
    """Count the failing rows of two runs per check and `key`, and label each failure new, resolved or ongoing."""
    run_col = F.col("run")
    counts = (
        warehouse.read(get_audit_table(table_name).name)
        .where(run_col.isin(first_run, second_run))
        .groupBy("check_name", key)
        .agg(
            F.count_if(run_col == first_run).alias("first_run_rows"),
            F.count_if(run_col == second_run).alias("second_run_rows"),
        )
    )
    state = (
        F.when(F.col("first_run_rows") == 0, "new")
        .when(F.col("second_run_rows") == 0, "resolved")
        .otherwise("ongoing")
    )
    return counts.withColumn("state", state)
