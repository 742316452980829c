"""Checks that an SCD Type 2 history has exactly one active version per key at all times since its first version."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, is_true
from shopwright.operators.ordered import last_before, sum_before
from shopwright.operators.reshape import union_all
from shopwright.quality.runner import ChecksFailed


def find_history_violations(history: DataFrame, key: str = "id") -> DataFrame:
    """Return one row per violation with its `problem`, period (`from_at`, exclusive `to_at`) and `versions` count.

    A row with a null key, a null `valid_from` or `valid_to <= valid_from` is reported as `invalid` and otherwise
    ignored. The rest are checked for `gap`, `overlap`, `no_open_version` and `several_open_versions`. Active versions
    are counted with a running sum over their start and end times, which avoids a self-join on hot keys.
    """
    is_valid = all_not_null(key, "valid_from") & ~is_true(
        F.col("valid_to") <= F.col("valid_from")
    )
    invalid_rows = history.where(~is_valid).selectExpr(
        key,
        "'invalid' AS problem",
        "valid_from AS from_at",
        "valid_to AS to_at",
        "1L AS versions",
    )
    versions = history.where(is_valid)
    open_counts = versions.groupBy(key).agg(
        F.count_if(F.col("valid_to").isNull()).alias("versions")
    )
    problem = F.when(F.col("versions") == 0, "no_open_version").otherwise(
        "several_open_versions"
    )
    open_version_violations = open_counts.where("versions <> 1").withColumn(
        "problem", problem
    )
    return union_all(
        [invalid_rows, _find_gaps_and_overlaps(versions, key), open_version_violations],
        fill=True,
    )


def require_valid_history(history: DataFrame, key: str = "id") -> None:
    """Raise ChecksFailed, with a count per problem, if the history has any violations."""
    counts = sorted(
        find_history_violations(history, key).groupBy("problem").count().collect()
    )
    if counts:
        raise ChecksFailed(
            "; ".join(f"{problem}: {count} found" for problem, count in counts)
        )


def _find_gaps_and_overlaps(versions: DataFrame, key: str) -> DataFrame:
    """Return the periods in which a key has no active version or more than one.

    Open versions end at a null sentinel boundary that sorts last, so every period has a closing boundary.
    """
    deltas = versions.selectExpr(
        key, "stack(2, valid_from, 1, valid_to, -1) AS (at, step)"
    )
    boundaries = deltas.groupBy(key, F.col("at").isNull().alias("endless"), "at").agg(
        F.sum("step").alias("step")
    )
    active_counts = sum_before(boundaries, [key], ["endless", "at"], "step", "holding")
    transitions = active_counts.withColumn(
        "turn", F.expr("if(least(holding, 2) <> least(holding + step, 2), at, NULL)")
    )
    periods = last_before(transitions, [key], ["endless", "at"], "turn", "from_at")
    violations = periods.where("from_at IS NOT NULL AND holding <> 1")
    return violations.groupBy(
        key, F.expr("if(holding = 0, 'gap', 'overlap') AS problem"), "from_at"
    ).agg(
        F.when(~F.max("endless"), F.max("at")).alias("to_at"),
        F.max("holding").alias("versions"),
    )
