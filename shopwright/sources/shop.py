"""Schemas and readers for the shop's raw source tables.

The sources enforce no key or NOT NULL constraints. Only the ingestion metadata columns are always
populated: `loaded_at`, `delivery_id` and `extracted_at`.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.functions.times import from_epoch_micros, get_time_range
from shopwright.session import configure

_ORDERS_SCHEMA = (
    "order_id BIGINT, user_id BIGINT, created_at TIMESTAMP, returned_at TIMESTAMP, delivered_at TIMESTAMP, "
    "shipped_at TIMESTAMP, status STRING, num_of_item BIGINT, gift_note STRING, loaded_at TIMESTAMP"
)
_ITEMS_SCHEMA = "id BIGINT, order_id BIGINT, user_id BIGINT, product_id BIGINT, sale_price DOUBLE, loaded_at TIMESTAMP"
_PRODUCTS_SCHEMA = "id BIGINT, cost DOUBLE, retail_price DOUBLE, department STRING, brand STRING, category STRING, name STRING"

SCHEMAS = {
    "web_events": (
        "id BIGINT, user_id BIGINT, sequence_number BIGINT, session_id STRING, created_at TIMESTAMP, "
        "ip_address STRING, city STRING, state STRING, postal_code STRING, browser STRING, "
        "traffic_source STRING, uri STRING, event_type STRING, loaded_at TIMESTAMP, delivery_id BIGINT"
    ),
    "shop_orders": _ORDERS_SCHEMA,
    "order_items": _ITEMS_SCHEMA,
    "products": _PRODUCTS_SCHEMA,
    "order_backfill": _ORDERS_SCHEMA,
    "order_item_backfill": _ITEMS_SCHEMA,
    "product_backfill": _PRODUCTS_SCHEMA,
    "center_extracts": "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, extracted_at TIMESTAMP",
    "center_history_archive": (
        "id BIGINT, name STRING, latitude DOUBLE, longitude DOUBLE, scd_id STRING, updated_at TIMESTAMP, "
        "valid_from TIMESTAMP, valid_to TIMESTAMP"
    ),
    "product_extracts": (
        "id BIGINT, cost DOUBLE, retail_price DOUBLE, department STRING, brand STRING, "
        "updated_at TIMESTAMP, extracted_at TIMESTAMP"
    ),
    "center_csv_files": "file_name STRING, csv_text STRING",
}

# Ingestion timestamp column for each table. The current product catalog, the archive and the CSV files have none.
ARRIVAL_COLUMNS = {
    name: column
    for name, schema in SCHEMAS.items()
    for column in ("loaded_at", "extracted_at")
    if column in schema
}

SALES_SOURCES = ("shop_orders", "order_items", "products")

# Maps each live table to its backfill from the legacy system.
BACKFILLS = {
    "shop_orders": "order_backfill",
    "order_items": "order_item_backfill",
    "products": "product_backfill",
}

# By default a file stream ignores files over a week older than the newest, which could skip a restored backfill.
_UNLIMITED_FILE_AGE = "10000000d"


class Sources:
    """Reads raw tables from a base path, where each is a Parquet file or directory named `<name>.parquet`."""

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        overrides: Mapping[str, DataFrame] | None = None,
    ):
        self.spark = configure(spark)
        self.folder = base_path
        self._replaced = dict(overrides or {})

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._replaced:
            return self._replaced[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            f"{self.folder}/{name}.parquet"
        )

    def stream(self, name: str) -> DataFrame:
        """Read a table as a file stream, with no limit on file age."""
        reader = self.spark.readStream.schema(SCHEMAS[name]).option(
            "maxFileAge", _UNLIMITED_FILE_AGE
        )
        # The braces make the path a glob, which Spark accepts for a single file as well as a directory.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")

    def replacing(self, **tables: DataFrame) -> "Sources":
        """Return a copy in which the given DataFrames override the tables of the same name."""
        return Sources(self.spark, self.folder, {**self._replaced, **tables})

    def as_of(self, cutoff: datetime) -> "Sources":
        """Return a point-in-time view: rows loaded before `cutoff` and extracts taken at or before it."""
        filters = {
            "loaded_at": F.col("loaded_at") < cutoff,
            "extracted_at": F.col("extracted_at") <= cutoff,
        }
        return self.replacing(
            **{
                name: self[name].where(filters[column])
                for name, column in ARRIVAL_COLUMNS.items()
            }
        )

    def with_backfill(self, *names: str) -> "Sources":
        """Return a copy with each named table unioned with its backfill. Defaults to all tables that have one."""
        return self.replacing(
            **{
                name: self[name].unionByName(self[BACKFILLS[name]])
                for name in names or BACKFILLS
            }
        )


def read_with_inferred_schema(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet source with schema merging. Columns missing from a file are read as null."""
    return configure(spark).read.parquet(path, mergeSchema=True)


def read_sources(spark: SparkSession, base_path: str, *names: str) -> list[DataFrame]:
    """Read the named raw tables from `base_path`, in the given order."""
    sources = Sources(spark, base_path)
    return [sources[name] for name in names]


def filter_by_arrival_time(
    df: DataFrame,
    since: datetime | None = None,
    before: datetime | None = None,
    column: str = "loaded_at",
) -> DataFrame:
    """Filter to rows with an arrival time in [`since`, `before`). Either bound may be omitted."""
    if since is not None:
        df = df.where(F.col(column) >= since)
    if before is not None:
        df = df.where(F.col(column) < before)
    return df


def list_extract_times(extracts_df: DataFrame) -> list[datetime]:
    """Return the distinct timestamps of a table's full extracts, oldest first."""
    timestamp_rows = (
        extracts_df.select(F.unix_micros("extracted_at")).distinct().collect()
    )
    return sorted(from_epoch_micros(micros) for (micros,) in timestamp_rows)


def get_extract_at(extracts_df: DataFrame, extracted_at: datetime) -> DataFrame:
    """Return the extract with the given timestamp."""
    return extracts_df.where(F.col("extracted_at") == extracted_at)


def get_latest_extract(extracts_df: DataFrame) -> DataFrame:
    """Return the latest extract. Filtering on a literal timestamp lets predicate pushdown skip older extracts."""
    time_range = get_time_range(extracts_df, "extracted_at")
    return get_extract_at(extracts_df, time_range[1]) if time_range else extracts_df
