"""Current distribution centers and change detection between consecutive extracts."""

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import all_not_null
from shopwright.models.tables import CENTER_TRACKED_COLUMNS
from shopwright.operators.joins import lookup_join
from shopwright.operators.reshape import union_with_label
from shopwright.session import create_local_dataframe
from shopwright.sources.shop import list_extract_times, get_latest_extract


def get_current_centers(extracts: DataFrame, seed: DataFrame) -> DataFrame:
    """Union the latest extract with the seed data, labeled by `origin`. `id_clash` flags ids present in both."""
    centers = union_with_label(
        "origin",
        {"source": get_latest_extract(extracts).drop("extracted_at"), "seed": seed},
    )
    conflict_flags = centers.groupBy("id").agg(
        (F.min("origin") != F.max("origin")).alias("id_clash")
    )
    flagged_centers = lookup_join(centers, conflict_flags, "id").fillna(
        {"id_clash": False}
    )
    return flagged_centers.select("id", *CENTER_TRACKED_COLUMNS, "origin", "id_clash")


def detect_center_changes(extracts: DataFrame) -> DataFrame:
    """Return centers added, removed or changed between consecutive extracts, with their old and new values.

    Each row is joined as the new side of its own extract's comparison and the old side of the next, so a single
    aggregation both deduplicates by id (keeping the maximum row) and pairs the old and new values.
    """
    comparison_rows = [
        (extracted_at, later, extracted_at == later)
        for earlier, later in pairwise(list_extract_times(extracts))
        for extracted_at in (earlier, later)
    ]
    comparisons = create_local_dataframe(
        extracts.sparkSession,
        comparison_rows,
        "extracted_at TIMESTAMP, compared_at TIMESTAMP, is_new BOOLEAN",
    )
    values = F.struct(*CENTER_TRACKED_COLUMNS)
    is_new = F.col("is_new")
    version_pairs = (
        extracts.where(all_not_null("id"))
        .join(comparisons, "extracted_at")
        .groupBy("id", F.col("compared_at").alias("extracted_at"))
        .agg(
            F.max(F.when(~is_new, values)).alias("old"),
            F.max(F.when(is_new, values)).alias("new"),
        )
    )
    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return version_pairs.where(~old.eqNullSafe(new)).select(
        "id",
        "extracted_at",
        change_type.alias("change_type"),
        *(
            F.col(side)[column].alias(f"{side}_{column}")
            for column in CENTER_TRACKED_COLUMNS
            for side in ("old", "new")
        ),
    )
