"""Deduplication by key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Keep the row with the highest `order_by` values per key. Nulls sort lowest; null keys are grouped normally.

    Uses an aggregation instead of a window: with map-side partial aggregation, each task shuffles only
    one row per key, regardless of the number of duplicates. `extra_aggs` are computed per key and
    appended as additional columns.
    """
    other_cols = [column for column in df.columns if column not in (*keys, *order_by)]
    deduped_df = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_row"), *extra_aggs
    )
    return deduped_df.select("*", "_row.*").select(
        *df.columns, *deduped_df.drop(*keys, "_row").columns
    )
