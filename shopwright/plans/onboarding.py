"""Stages a source that has neither a model nor a declared schema yet."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.operators.reshape import rename_id_column
from shopwright.quality.checks import PrimaryKey
from shopwright.quality.runner import run_checks
from shopwright.session import create_local_dataframe
from shopwright.sources.shop import read_with_inferred_schema
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Warehouse

_COLUMN_REPORT_SCHEMA = (
    "source_name STRING, position BIGINT, source_column STRING, staged_column STRING, column_type STRING, "
    "row_count BIGINT, null_count BIGINT, key_failures BIGINT"
)


def onboard(warehouse: Warehouse, name: str, path: str) -> DataFrame:
    """Publish the Parquet files at `path` as `base_<name>` and return a profile of the stored columns.

    All rows and columns are kept, including columns found only in newer files, and `id` is renamed after the source.
    Duplicate and null ids are reported as `key_failures` and only trigger a warning.
    """
    source_df = read_with_inferred_schema(warehouse.spark, path)
    table = Table(
        f"base_{name}", f"The source {name} as delivered, one row per source row."
    )
    warehouse.replace(table, rename_id_column(source_df, name))
    staged_df = warehouse.read(table.name)
    row_count, *non_null_counts = staged_df.agg(
        F.count("*"), *(F.count(quoted(column)) for column in staged_df.columns)
    ).first()
    report_rows = []
    for index, (source_col, (staged_col, dtype)) in enumerate(
        zip(source_df.columns, staged_df.dtypes, strict=True)
    ):
        failures = (
            run_checks(warehouse, {table.name: [PrimaryKey(staged_col)]})[0].failures
            if source_col != staged_col
            else None
        )
        report_rows.append(
            (
                name,
                index + 1,
                source_col,
                staged_col,
                dtype,
                row_count,
                row_count - non_null_counts[index],
                failures,
            )
        )
    return create_local_dataframe(warehouse.spark, report_rows, _COLUMN_REPORT_SCHEMA)
