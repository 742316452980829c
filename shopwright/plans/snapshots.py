"""SCD Type 2 history of distribution centers and products, built from full extracts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null, is_true
from shopwright.functions.times import epoch_micros
from shopwright.models.tables import (
    CENTER_HISTORY,
    CENTER_TRACKED_COLUMNS,
    PRODUCT_HISTORY,
    PRODUCT_TRACKED_COLUMNS,
)
from shopwright.operators.dedup import greatest_per_key
from shopwright.operators.history import (
    repair_history,
    update_history_table,
    write_versions,
    time_advances,
    values_differ,
)
from shopwright.quality.history import require_valid_history
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.warehouse import Batch, Warehouse


def snapshot_centers(
    warehouse: Warehouse, extract: DataFrame, run_time: datetime
) -> None:
    """Insert a version, valid from `run_time`, for each center that is new or whose name or location has changed.

    Centers missing from the extract remain current. Duplicate ids resolve to the row with the greatest tracked values.
    """
    valid_df = extract.where(all_not_null("id")).select("id", *CENTER_TRACKED_COLUMNS)
    snapshot_time = F.lit(run_time)
    snapshot_df = greatest_per_key(
        valid_df, ["id"], CENTER_TRACKED_COLUMNS
    ).withColumns({"updated_at": snapshot_time, "valid_from": snapshot_time})
    batch = Batch("snapshot", epoch_micros(run_time))
    update_history_table(
        warehouse,
        CENTER_HISTORY,
        snapshot_df,
        "id",
        values_differ(CENTER_TRACKED_COLUMNS),
        batch,
    )


def migrate_centers(
    warehouse: Warehouse, legacy_history: DataFrame, first_run_time: datetime | None
) -> int:
    """Initialize the center history from a repaired copy of `legacy_history` and return the number of excluded rows.

    Rows are excluded if `id` or `valid_from` is null, or if they start at or after the first snapshot run. The stored
    history is validated before use. Raises RejectedWrite if the history table already exists.
    """
    if warehouse.exists(CENTER_HISTORY.name):
        raise RejectedWrite(
            f"{warehouse.folder.root} already has a {CENTER_HISTORY.name}"
        )
    is_valid = all_not_null("id", "valid_from") & ~is_true(
        F.col("valid_from") >= F.lit(first_run_time)
    )
    versions = repair_history(
        legacy_history.where(is_valid), "id", CENTER_TRACKED_COLUMNS
    )
    batch = Batch("snapshot", epoch_micros(first_run_time) - 1 if first_run_time else 0)
    write_versions(
        warehouse,
        CENTER_HISTORY,
        versions.withColumn("updated_at", F.col("valid_from")),
        batch,
    )
    require_valid_history(warehouse.read(CENTER_HISTORY.name))
    return legacy_history.where(~is_valid).count()


def snapshot_products(
    warehouse: Warehouse, extract: DataFrame, run_time: datetime
) -> None:
    """Insert a version for each product that is new or has a later `updated_at`.

    The source's `updated_at` is used as `valid_from`. Changes that do not advance it are not detected.
    """
    valid_df = extract.where(all_not_null("id", "updated_at")).select(
        "id", *PRODUCT_TRACKED_COLUMNS, F.col("updated_at").alias("valid_from")
    )
    snapshot_df = greatest_per_key(
        valid_df, ["id"], ["valid_from", *PRODUCT_TRACKED_COLUMNS]
    )
    batch = Batch("snapshot", epoch_micros(run_time))
    update_history_table(
        warehouse, PRODUCT_HISTORY, snapshot_df, "id", time_advances, batch
    )
