"""Operators for time series already aggregated to one row per day or hour.

The size of such a series depends on the date range, not the data volume (a century has under a million
hours), so it is safe to sort it in an unpartitioned window.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F


def trailing_window(period_col: str, num_periods: int | None = None) -> WindowSpec:
    """Return a window of `num_periods` (unbounded if None) ending at the current period. Assumes no gaps."""
    return Window.orderBy(period_col).rowsBetween(
        Window.unboundedPreceding if num_periods is None else 1 - num_periods, 0
    )


def preceding_window(period_col: str) -> WindowSpec:
    """Return a window over all periods before the current one."""
    return Window.orderBy(period_col).rowsBetween(Window.unboundedPreceding, -1)


def fill_missing_days(daily_df: DataFrame, date_col: str) -> DataFrame:
    """Add a zero-filled row for each missing day between the first and last dates of a daily series."""
    fill_until = F.coalesce(
        F.date_sub(F.lead(date_col).over(Window.orderBy(date_col)), 1), F.col(date_col)
    )
    exploded_df = daily_df.withColumn("_until", fill_until).withColumn(
        "_day", F.explode(F.sequence(date_col, "_until"))
    )
    measures = [
        F.when(F.col("_day") == F.col(date_col), F.col(column))
        .otherwise(0)
        .alias(column)
        for column in daily_df.columns
        if column != date_col
    ]
    return exploded_df.select(F.col("_day").alias(date_col), *measures)
