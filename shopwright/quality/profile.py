"""Column profiling, used to choose the checks for a table and to detect hot keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.session import create_local_dataframe


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's row count, null count, exact distinct count, top value frequency and max string length.

    The table is scanned once. It is unpivoted into one value column per data type, so values are
    grouped in their native type rather than cast to strings.
    """
    dtypes = dict(df.dtypes)
    value_columns = {
        dtype: f"slot_{index}"
        for index, dtype in enumerate(dict.fromkeys(["string", *dtypes.values()]))
    }
    unpivot_structs = [
        F.struct(
            F.lit(column).alias("column_name"),
            *(
                (
                    F.col(quoted(column))
                    if dtype == column_dtype
                    else F.lit(None).cast(dtype)
                ).alias(value_column)
                for dtype, value_column in value_columns.items()
            ),
        )
        for column, column_dtype in dtypes.items()
    ]
    value_counts = (
        df.select(F.inline(F.array(*unpivot_structs)))
        .groupBy("column_name", *value_columns.values())
        .count()
    )
    # Add a zero count for every column so that an empty table still yields one row per column.
    zero_counts = create_local_dataframe(
        df.sparkSession,
        [(column, 0) for column in dtypes],
        "column_name STRING, count BIGINT",
    )
    has_value = F.greatest(
        F.lit(False),
        *(F.col(value_column).isNotNull() for value_column in value_columns.values()),
    )
    count = F.col("count")
    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            F.sum(count).alias("row_count"),
            F.sum(F.when(has_value, 0).otherwise(count)).alias("null_count"),
            F.count_if(has_value).alias("distinct_count"),
            F.max(F.when(has_value, count).otherwise(0)).alias("top_count"),
            F.max(F.length(value_columns["string"])).cast("long").alias("max_length"),
        )
    )
