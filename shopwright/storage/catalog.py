"""Registers tables and their comments in the Spark catalog so that they can be queried by name in SQL."""

import hashlib
from collections.abc import Collection

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from shopwright.functions.columns import quoted

# Spark's placeholder for a null value in a partition directory name.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_FINGERPRINT_PROPERTY = "shopwright.definition"


class Database:
    """A catalog database of external tables. Replacing a catalog entry does not affect its data files."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    def create(self) -> str:
        """Create the database if it does not exist, and return its name."""
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(self.name)} LOCATION {_sql_literal(self.location)}"
        )
        return self.name

    def qualified(self, table_name: str) -> str:
        """Return the quoted, database-qualified table name."""
        return f"{quoted(self.name)}.{quoted(table_name)}"

    def register_table(
        self,
        table_name: str,
        location: str,
        schema: StructType,
        description: str,
        partition_by: str | None,
        written_partitions: Collection[str] | None = None,
    ) -> None:
        """Register `table_name` as an external table over the Parquet files in `location`.

        If the definition is unchanged, the table is only refreshed, which preserves its grants. If no partitions
        were removed, pass the written directories as `written_partitions` to avoid a full partition listing.
        """
        self.create()
        name = self.qualified(table_name)
        partition_clause = (
            f"PARTITIONED BY ({quoted(partition_by)})" if partition_by else ""
        )
        definition = (
            f"({schema.toNullable().toDDL()}) USING parquet {partition_clause} "
            f"COMMENT {_sql_literal(description)} LOCATION {_sql_literal(location)}"
        )
        fingerprint = hashlib.sha256(definition.encode()).hexdigest()
        stored_fingerprint = None
        if self.spark.catalog.tableExists(name):
            stored_fingerprint = dict(
                self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
            ).get(_FINGERPRINT_PROPERTY)
            if stored_fingerprint is None:
                raise ValueError(
                    f"{name} already exists and was not registered by this library"
                )
            if stored_fingerprint != fingerprint:
                self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} {definition} TBLPROPERTIES ('{_FINGERPRINT_PROPERTY}' = '{fingerprint}')"
        )
        if partition_by and (
            written_partitions is None or stored_fingerprint != fingerprint
        ):
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        elif partition_by and written_partitions:
            self.spark.sql(
                f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(map(_partition_spec, written_partitions))}"
            )
        self.spark.catalog.refreshTable(name)

    def register_alias(self, alias: str, table_name: str, description: str) -> None:
        """Create or replace a view that exposes `table_name` as `alias`."""
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {self.qualified(alias)} COMMENT {_sql_literal(description)} "
            f"AS SELECT * FROM {self.qualified(table_name)}"
        )


def _partition_spec(directory: str) -> str:
    column, _, value = directory.partition("=")
    return f"PARTITION ({quoted(column)} = {'NULL' if value == NULL_PARTITION else _sql_literal(value)})"


def _sql_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
