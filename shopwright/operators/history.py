"""SCD Type 2 history: one row per version of a key, valid until the next version starts."""

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, is_true
from shopwright.operators.dedup import greatest_per_key
from shopwright.operators.ordered import last_before, number_rows
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, Warehouse

# History tables are partitioned by the batch that closed each version (null for open versions). Closed
# versions are immutable, so a run reads and rewrites only the open ones, regardless of history size.
CLOSED_BY = "closed_by_batch"

# Tests whether a row starts a new version, given an ordered window over the rows for its key.
ChangePredicate = Callable[[WindowSpec], Column]


def values_differ(columns: Sequence[str]) -> ChangePredicate:
    """Return a predicate that detects a change in any of `columns`, using null-safe equality."""
    return lambda in_order: ~F.struct(*columns).eqNullSafe(
        F.lag(F.struct(*columns)).over(in_order)
    )


def time_advances(in_order: WindowSpec) -> Column:
    """Detect a new version whenever `valid_from` increases, even if the values are unchanged."""
    return F.col("valid_from") > F.max("valid_from").over(
        in_order.rowsBetween(Window.unboundedPreceding, -1)
    )


def apply_scd2_changes(
    open_versions: DataFrame | None,
    source_df: DataFrame,
    key: str,
    is_change: ChangePredicate,
) -> DataFrame:
    """Return the previously open versions and new ones from `source_df`, setting `valid_to` on those superseded.

    `source_df` must have a non-null key, values and `valid_from`, with at most one row per key and extract,
    which bounds each window by the number of extracts. Keys missing from the source stay open. Versions
    are numbered from 1 per key, and `scd_id` is a surrogate key that is stable across reruns.
    """
    timeline = source_df.withColumn("version_number", F.lit(None).cast("long"))
    if open_versions is not None:
        timeline = timeline.unionByName(
            open_versions.drop("scd_id", "valid_to"), allowMissingColumns=True
        )
    key_window = Window.partitionBy(key).orderBy(
        F.asc_nulls_last("version_number"), "valid_from"
    )
    row_num = F.row_number().over(key_window)
    versions = (
        timeline.withColumn("_opens", (row_num == 1) | is_change(key_window))
        .where("_opens")
        .drop("_opens")
    )
    return versions.withColumns(
        {
            "version_number": F.coalesce(
                F.first("version_number").over(key_window), F.lit(1)
            )
            + row_num
            - 1,
            "scd_id": _version_id(key),
            "valid_to": F.lead("valid_from").over(key_window),
        }
    )


def update_history_table(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    key: str,
    is_change: ChangePredicate,
    batch: Batch,
) -> None:
    """Run `apply_scd2_changes` on a table partitioned by CLOSED_BY. Stale or replayed batches are skipped."""
    if warehouse.has_applied(table.name, batch):
        return
    open_versions = None
    if warehouse.exists(table.name):
        open_versions = (
            warehouse.read(table.name).where(F.col(CLOSED_BY).isNull()).drop(CLOSED_BY)
        )
    write_versions(
        warehouse,
        table,
        apply_scd2_changes(open_versions, source_df, key, is_change),
        batch,
    )


def write_versions(
    warehouse: Warehouse, table: Table, versions: DataFrame, batch: Batch
) -> None:
    """Replace the table's open versions with `versions`, writing closed ones to the partition for `batch`."""
    closed_by = F.when(F.col("valid_to").isNotNull(), F.lit(batch.number).cast("long"))
    warehouse.replace_partitions(
        table, versions.withColumn(CLOSED_BY, closed_by), batch=batch
    )


def history_as_of(
    history_df: DataFrame, key: str, value_cols: Sequence[str], *timestamps: datetime
) -> DataFrame:
    """Return each key's `value_cols`, `valid_from` and count of valid `versions` at each timestamp (`as_of`).

    Validity is [`valid_from`, `valid_to`). Overlaps resolve to the latest start, then the highest values.
    """
    valid_timestamps = F.filter(
        F.array(*map(F.lit, timestamps)),
        lambda ts: (F.col("valid_from") <= ts) & ~is_true(F.col("valid_to") <= ts),
    )
    candidates = history_df.where(
        all_not_null(key) & (F.col("valid_from") <= max(timestamps))
    )
    as_of_df = candidates.select(
        F.explode(valid_timestamps).alias("as_of"), key, *value_cols, "valid_from"
    )
    return greatest_per_key(
        as_of_df,
        ["as_of", key],
        ["valid_from", *value_cols],
        F.count("*").alias("versions"),
    )


def repair_history(df: DataFrame, key: str, value_cols: Sequence[str]) -> DataFrame:
    """Rebuild a history without gaps or overlaps from rows with a non-null key and `valid_from`, ignoring `valid_to`.

    Keeps the highest values per start time and drops unchanged versions. Scales to any number of rows per key.
    """
    deduped_df = greatest_per_key(
        df.select(key, *value_cols, "valid_from"), [key, "valid_from"], value_cols
    )
    lagged_df = last_before(
        deduped_df.withColumn("_now", F.struct(*value_cols)),
        [key],
        ["valid_from"],
        "_now",
        "_before",
    )
    changes = lagged_df.where("NOT _now <=> _before").select(*deduped_df.columns)
    versions = number_rows(changes, [key], ["valid_from"], "version_number")
    end_times = versions.selectExpr(
        key, "version_number - 1 AS version_number", "valid_from AS valid_to"
    )
    return versions.withColumn("scd_id", _version_id(key)).join(
        end_times, [key, "version_number"], "left"
    )


def _version_id(key: str) -> Column:
    return F.md5(F.concat_ws("|", key, F.unix_micros("valid_from")))
