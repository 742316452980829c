"""Running aggregates, ranks and exact quantiles over groups of any size.

A window partitioned by key sorts all rows for that key in one task. These operators range-partition
by key and sort order instead, splitting large groups into evenly sized slices. Windows run within
each slice, and per-slice aggregates carry the running value forward.

Sorting is always ascending with nulls first, and null keys are grouped like any other value.
"""

from collections.abc import Callable, Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopwright.operators.joins import lookup_join
from shopwright.session import checkpoint


def sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the sum of `value_col` over the group's preceding rows (0 for the first row)."""
    partials_df = _aggregate_preceding_rows(
        df, keys, order_by, value_col, F.sum, F.sum(value_col)
    )
    total = F.zeroifnull("_in_slice") + F.zeroifnull("_carried")
    return partials_df.select(*df.columns, total.alias(output_col))


def last_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the last non-null `value_col` in the group's preceding rows, or null if there is none."""
    last_in_slice = F.max_by(
        value_col, F.when(F.col(value_col).isNotNull(), F.struct(*order_by))
    )
    partials_df = _aggregate_preceding_rows(
        df,
        keys,
        order_by,
        value_col,
        lambda column: F.last(column, ignorenulls=True),
        last_in_slice,
    )
    return partials_df.select(
        *df.columns, F.coalesce("_in_slice", "_carried").alias(output_col)
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add `output_col` with the 1-based row number within each group."""
    counted_df = sum_before(
        df.withColumn("_one", F.lit(1)), keys, order_by, "_one", output_col
    )
    return counted_df.withColumn(output_col, F.col(output_col) + 1).drop("_one")


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one column per named quantile q: the ceil(q * n)-th smallest of each group's n non-null values."""
    counts = (
        df.where(F.col(value_col).isNotNull())
        .groupBy(F.struct(*keys).alias("_keys"), value_col)
        .count()
    )
    ranked_df = sum_before(counts, ["_keys"], [value_col], "count", "_smaller")
    group_sizes = counts.groupBy("_keys").agg(F.sum("count").alias("_size"))
    cumulative_count = F.col("_smaller") + F.col("count")
    quantile_aggs = [
        F.min(
            F.when(
                cumulative_count * q.denominator >= F.col("_size") * q.numerator,
                F.col(value_col),
            )
        ).alias(name)
        for name, q in quantiles.items()
    ]
    return (
        lookup_join(ranked_df, group_sizes, "_keys")
        .groupBy("_keys")
        .agg(*quantile_aggs)
        .select("_keys.*", *quantiles)
    )


def _aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    agg_func: Callable[[str], Column],
    slice_agg: Column,
) -> DataFrame:
    """Aggregate `value_col` over the group's preceding rows in this slice (`_in_slice`) and earlier ones (`_carried`)."""
    # The input partition id is a tiebreaker, so even identical rows can be split. Range boundaries are
    # sampled, so checkpoint to keep them consistent across both reads below and any task retries.
    sliced_df = checkpoint(
        df.withColumn("_slice", F.spark_partition_id())
        .repartitionByRange(*keys, *order_by, "_slice")
        .withColumn("_slice", F.spark_partition_id())
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy("_slice", *keys)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    slice_window = (
        Window.partitionBy(*keys).orderBy("_slice").rowsBetween(*preceding_frame)
    )
    group_key = F.struct(*keys)
    carryover_df = (
        sliced_df.groupBy("_slice", *keys)
        .agg(slice_agg.alias("_summary"))
        .select(
            "_slice",
            group_key.alias("_group"),
            agg_func("_summary").over(slice_window).alias("_carried"),
        )
        .where(F.col("_carried").isNotNull())
    )
    # Only the first group in a slice can continue from an earlier slice, so the broadcast has at
    # most one row per shuffle partition, regardless of data size.
    return (
        sliced_df.withColumn("_in_slice", agg_func(value_col).over(row_window))
        .join(F.broadcast(carryover_df), "_slice", "left")
        .withColumn(
            "_carried", F.when(group_key.eqNullSafe(F.col("_group")), F.col("_carried"))
        )
    )
