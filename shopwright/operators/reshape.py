"""Projections and pivots with columns derived from a table's schema or data."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.operators.ordered import number_rows


def union_all(dfs: Iterable[DataFrame], fill: bool = False) -> DataFrame:
    """Union DataFrames by column name. If `fill` is true, missing columns are filled with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=fill), dfs)


def union_with_label(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union the named DataFrames, prepending a `label_col` column with each row's source name."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def rename_id_column(df: DataFrame, table_name: str) -> DataFrame:
    """Rename the column named exactly `id` to its foreign key name, e.g. `order_id` for `orders`."""
    return df.toDF(
        *(
            f"{table_name[:-1]}_id" if column == "id" else column
            for column in df.columns
        )
    )


def select_columns_by_prefix(
    df: DataFrame, prefix: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Select the `keep` columns, followed by all columns starting with `prefix`, renamed to upper case."""
    prefixed_cols = [column for column in df.columns if column.startswith(prefix)]
    return df.select(
        *keep,
        *(F.col(quoted(column)).alias(column.upper()) for column in prefixed_cols),
    )


def value_counts(df: DataFrame, *columns: str, weight: str | None = None) -> DataFrame:
    """Count the `occurrences` of each distinct value of `columns`, summing `weight` instead if given."""
    return df.groupBy(*columns).agg(
        (F.sum(weight) if weight else F.count("*")).alias("occurrences")
    )


def rank_by_frequency(
    counts: DataFrame, column: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add `frequency_rank` (1 = most frequent) to `value_counts` output, breaking ties by value with nulls last."""
    sortable_df = counts.withColumns(
        {"_rarity": -F.col("occurrences"), "_is_null": F.col(column).isNull()}
    )
    ranked_df = number_rows(
        sortable_df, within, ["_rarity", "_is_null", column], "frequency_rank"
    )
    return ranked_df.drop("_rarity", "_is_null")


def get_pivot_values(df: DataFrame, column: str, weight: str | None = None) -> list:
    """Collect the distinct non-null values of `column` to pivot on, most frequent first."""
    counts = value_counts(df.where(F.col(column).isNotNull()), column, weight=weight)
    return [
        row[column] for row in counts.orderBy(F.desc("occurrences"), column).collect()
    ]


def conditional_sums(
    column: str, amount_col: str, values: Sequence, name: Callable[[str], str]
) -> list[Column]:
    """Build one aggregate per value that sums `amount_col` where `column` equals that value.

    Other rows contribute 0, so a group without the value gets 0, whereas `pivot` would return null.
    """
    return [
        F.sum(F.when(F.col(column) == value, F.col(amount_col)).otherwise(0)).alias(
            name(value)
        )
        for value in values
    ]
