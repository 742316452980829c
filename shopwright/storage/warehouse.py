"""A directory of Parquet tables with crash-safe, restartable writes.

Spark's overwrite is not atomic and cannot read the files it replaces. New rows are therefore written once
to a staging directory, recorded in the table's JSON metadata, and then swapped in by renaming directories.
A failure before the metadata update leaves the old table intact; after it, `resume` completes the write.
Replaced files are retained under `_replaced`. Each table must have a single writer at a time.
"""

import re
from collections.abc import Collection, Mapping
from dataclasses import asdict, dataclass
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shopwright.functions.columns import null_safe_isin
from shopwright.session import configure, preferring, new_scratch_path
from shopwright.storage.catalog import NULL_PARTITION, Database
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.files import Folder
from shopwright.storage.table import Table

Partition = date | int | None

# Compact a partition once it contains files from this many writes.
COMPACT_AFTER_WRITES = 16
# Minimum average rows per output file needed to skip the shuffle before a write.
ROWS_PER_FILE = 10_000
# Each task keeps a writer open for up to this many partitions before falling back to sorting its rows.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "48"}


class TableUnavailable(LookupError):
    """The table has never been written, or its last write is incomplete."""


class Batch(NamedTuple):
    """A batch of a job's input. Batch numbers increase, and each table tracks the last batch applied to it."""

    job: str
    number: int

    def column(self, name: str = "batch") -> Column:
        """Return the batch number as a literal column."""
        return F.lit(self.number).cast("long").alias(name)


@dataclass
class TableMetadata:
    """Metadata stored alongside a table's data files."""

    schema: dict | None = None
    description: str = ""
    partition_by: str | None = None
    last_batch: tuple[str, int] | None = None
    alias_of: str | None = None
    # For tables merged by id, the id ranges that each partition may contain.
    id_ranges: dict[str, list[int]] | None = None
    # Set while a staged write is pending. `outgoing` lists the directories that still have to be moved out.
    staged: str | None = None
    outgoing: list[str] | None = None


class Warehouse:
    """Manages the tables under `root`. If `database` is set, they are also registered in the catalog for SQL access.

    `ids_per_range` sets the partition size of new tables partitioned by id range. Use about one day's worth of ids.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        database: str | None = None,
        ids_per_range: int | None = None,
    ):
        self.spark = configure(spark)
        self.folder = Folder(spark, root)
        self.database = (
            Database(spark, database, self.folder.root) if database else None
        )
        self.ids_per_range = ids_per_range

    @classmethod
    def scratch(
        cls, spark: SparkSession, label: str, in_catalog: bool = False
    ) -> "Warehouse":
        """Create an empty warehouse in the cluster's shared scratch directory."""
        root = new_scratch_path(spark, label)
        return cls(spark, root, root.rpartition("/")[2] if in_catalog else None)

    def record(self, name: str) -> TableMetadata:
        """Return the table's stored metadata, or empty metadata if it has never been written."""
        return TableMetadata(**(self.folder.read_json(_metadata_path(name)) or {}))

    def exists(self, name: str) -> bool:
        """Return whether the table has been written."""
        metadata = self.record(name)
        return metadata.schema is not None or metadata.alias_of is not None

    def read(self, name: str) -> DataFrame:
        """Read a table. Columns that are missing from older files are read as null."""
        metadata = self.record(name)
        if metadata.alias_of:
            return self.read(metadata.alias_of)
        if metadata.schema is None:
            raise TableUnavailable(f"{name} has not been written to {self.folder.root}")
        if metadata.staged:
            raise TableUnavailable(
                f"{name} is half-written; start the job that writes it again"
            )
        return self.spark.read.schema(StructType.fromJson(metadata.schema)).parquet(
            self.folder.url(name)
        )

    def id_range(self, table: Table, key: str) -> Column:
        """Return the id range number in `table` for the column `key`. A table's range size is fixed on first use."""
        layout_path = f"_tables/{table.name}.ranges.json"
        range_size = self.folder.read_json(layout_path)
        if range_size is None:
            self.folder.write_json(
                layout_path, range_size := self.ids_per_range or table.ids_per_range
            )
        return F.call_function("div", F.col(key), F.lit(range_size))

    def read_beside(self, table: Table, rows: DataFrame, key: str) -> DataFrame:
        """Read a table partitioned by `id_range`, pruned to the partitions that could contain a `key` from `rows`."""
        return self.read(table.name).where(
            null_safe_isin(
                table.partition_by,
                get_partition_values(rows, self.id_range(table, key)),
            )
        )

    def has_applied(self, name: str, batch: Batch) -> bool:
        """Return whether `batch` has already been applied to the table, first completing any interrupted write.

        Raises RejectedWrite if another job owns the table, since neither job knows what the other has loaded.
        """
        last_batch = self.resume(name).last_batch
        if last_batch is None:
            return False
        owner_job, last_batch_number = last_batch
        if owner_job != batch.job:
            raise RejectedWrite(
                f"{name} is kept by the job {owner_job}, so {batch.job} cannot add to it"
            )
        return batch.number <= last_batch_number

    def resume(self, name: str) -> TableMetadata:
        """Complete any pending staged write and return the table's metadata. A partial swap is safe to retry."""
        metadata = self.record(name)
        if metadata.staged:
            self._swap(name, metadata)
        return metadata

    def replace(
        self,
        table: Table,
        rows: DataFrame,
        batch: Batch | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the table with `rows`. If computing them fails, the existing data is preserved.

        Rows are first shuffled by the partition column unless they are already `arranged`. In that case the sort is
        skipped too: each task holds a whole input split, which a sort would spill to disk.
        """
        rows = table.prepare(rows)
        with preferring(rows.sparkSession, UNSORTED_WRITE_SETTINGS if arranged else {}):
            self._write(
                table.name, rows, _build_metadata(table, rows, batch), arranged=arranged
            )

    def replace_partitions(
        self,
        table: Table,
        rows: DataFrame,
        stale_partitions: Collection[Partition] = (),
        batch: Batch | None = None,
        id_ranges: dict[str, list[int]] | None = None,
        arranged: bool = False,
    ) -> None:
        """Overwrite the partitions present in `rows`, and clear `stale_partitions` even if they receive no rows.

        Other partitions are untouched. `rows` may be derived from the table itself and may add columns.
        `id_ranges` is stored in the metadata until the next write. Rows that are already `arranged` are not shuffled.
        """
        current_metadata = self.resume(table.name)
        rows = table.prepare(rows)
        _require_compatible_schema(current_metadata, rows)
        new_metadata = _build_metadata(
            table, rows, batch or current_metadata.last_batch
        )
        new_metadata.id_ranges = id_ranges
        self._write(
            table.name,
            rows,
            new_metadata,
            stale_partitions if current_metadata.schema else None,
            arranged=arranged,
        )

    def add_rows(
        self,
        table: Table,
        rows: DataFrame,
        batch: Batch,
        stale_partitions: Collection[Partition] = (),
    ) -> None:
        """Append `rows` once per `batch`, dropping existing rows in `stale_partitions` and compacting as needed."""
        if self.has_applied(table.name, batch):
            return
        current_metadata = self.record(table.name)
        rows = table.prepare(rows)
        _require_compatible_schema(current_metadata, rows)
        new_metadata = _build_metadata(table, rows, batch)
        written_dirs = self._write(
            table.name,
            rows,
            new_metadata,
            stale_partitions if current_metadata.schema else None,
            adding=True,
        )
        dirs_to_compact = [
            directory
            for directory in written_dirs
            if self._writes_in(table, directory) >= COMPACT_AFTER_WRITES
        ]
        if dirs_to_compact:
            reader = self.spark.read.schema(rows.schema).option(
                "basePath", self.folder.url(table.name)
            )
            self.replace_partitions(
                table,
                reader.parquet(
                    *(self.folder.url(f"{table.name}/{d}") for d in dirs_to_compact)
                ),
            )

    def append_batch(self, table: Table, rows: DataFrame, batch_number: int) -> None:
        """Write `rows` as partition `batch_number` of a table partitioned by batch.

        A retry overwrites that partition, so the write is idempotent. A failed retry preserves the existing rows.
        """
        self.replace_partitions(
            table,
            rows.withColumn(table.partition_by, F.lit(batch_number).cast("long")),
            [batch_number],
        )

    def publish_versions(
        self, table: Table, versions: Mapping[int, DataFrame], latest: int | None = None
    ) -> None:
        """Write each version as `<name>_v<number>` and alias `<name>` to `latest` (default: the highest version)."""
        latest_name = table.version(max(versions) if latest is None else latest).name
        self._claim(table.name)
        for version, version_df in versions.items():
            self.replace(table.version(version), version_df)
        if not self.exists(latest_name):
            raise TableUnavailable(
                f"{latest_name} is declared the latest version but has not been written"
            )
        self._save(
            table.name,
            TableMetadata(description=table.description, alias_of=latest_name),
        )

    def move_in(self, staged_path: str, name: str) -> None:
        """Move staged files into the table's directory. This is the only non-atomic step of a write."""
        self.folder.move(staged_path, name)

    def _write(
        self,
        name: str,
        rows: DataFrame,
        metadata: TableMetadata,
        stale_partitions: Collection[Partition] | None = None,
        adding: bool = False,
        arranged: bool = False,
    ) -> list[str]:
        """Stage `rows`, swap them in and return the partition directories written.

        If `stale_partitions` is None, overwrite the whole table and return an empty list.
        """
        self._claim(name)
        with self.folder.staging_folder() as staging_dir:
            metadata.staged = f"{staging_dir}/rows"
            if metadata.partition_by and not arranged:
                rows = arrange(rows, metadata.partition_by)
            codec = self.spark.conf.get("spark.sql.parquet.compression.codec", "zstd")
            rows.write.parquet(
                self.folder.url(metadata.staged),
                partitionBy=metadata.partition_by,
                compression=codec,
            )
            if stale_partitions is None:
                written_dirs, cleared_dirs, metadata.outgoing = [], {name}, [name]
            else:
                written_dirs = self.folder.children(metadata.staged)
                cleared_dirs = {
                    _partition_directory(metadata.partition_by, value)
                    for value in stale_partitions
                }
                cleared_dirs.update([] if adding else written_dirs)
                metadata.outgoing = [
                    f"{name}/{directory}" for directory in cleared_dirs
                ]
            # Don't record a first write as pending, so that a table never exists until it is complete.
            if self.exists(name):
                self._save(name, metadata)
            self._swap(
                name,
                metadata,
                written_dirs if cleared_dirs.issubset(written_dirs) else None,
            )
        return written_dirs

    def _swap(
        self, name: str, metadata: TableMetadata, written_dirs: list[str] | None = None
    ) -> None:
        for directory in metadata.outgoing or ():
            self.folder.move(
                directory, f"_replaced/{metadata.staged.split('/')[1]}/{directory}"
            )
        metadata.outgoing = None
        if self.exists(name):
            self._save(name, metadata)
        self.move_in(metadata.staged, name)
        metadata.staged = None
        self._save(name, metadata, written_dirs)

    def _writes_in(self, table: Table, directory: str) -> int:
        """Count the writes with files in a partition. Spark names each file by task number, then by write id."""
        filenames = self.folder.children(f"{table.name}/{directory}")
        return len({re.sub(r"^part-\d+|\..*", "", filename) for filename in filenames})

    def _claim(self, name: str) -> None:
        """Mark a new table's folder as ours, so that a write never lands on somebody else's files."""
        if self.folder.read_json(_metadata_path(name)):
            return
        if self.folder.exists(name):
            raise RejectedWrite(
                f"{self.folder.url(name)} exists but is not a table of this warehouse"
            )
        self._save(name, TableMetadata())

    def _save(
        self, name: str, metadata: TableMetadata, written_dirs: list[str] | None = None
    ) -> None:
        if self.database and metadata.alias_of:
            self.database.register_alias(name, metadata.alias_of, metadata.description)
        elif self.database and metadata.schema and not metadata.staged:
            schema = StructType.fromJson(metadata.schema)
            self.database.register_table(
                name,
                self.folder.url(name),
                schema,
                metadata.description,
                metadata.partition_by,
                written_dirs,
            )
        self.folder.write_json(_metadata_path(name), asdict(metadata))


def get_partition_values(rows: DataFrame, partition: Column | str) -> set[Partition]:
    """Collect the distinct values of a partition column. The result size is bounded by a table's partition count."""
    return {row[0] for row in rows.select(partition).distinct().collect()}


def arrange(rows: DataFrame, partition: str) -> DataFrame:
    """Rebalance `rows` before a write, producing few files per partition while splitting skewed ones across tasks."""
    return rows.hint("rebalance", partition)


def can_write_without_shuffle(rows: DataFrame, partition: str) -> bool:
    """Return whether an unshuffled write would average at least ROWS_PER_FILE rows. Scans the partition column."""
    file_row_counts = (
        rows.select(F.spark_partition_id().alias("_task"), partition)
        .groupBy("_task", partition)
        .count()
    )
    return (file_row_counts.agg(F.avg("count")).first()[0] or 0) >= ROWS_PER_FILE


def find_well_sized_files(rows: DataFrame, file_column: str) -> DataFrame:
    """Return the values of `file_column` that have at least ROWS_PER_FILE rows."""
    return (
        rows.groupBy(file_column)
        .count()
        .where(F.col("count") >= ROWS_PER_FILE)
        .select(file_column)
    )


def _metadata_path(name: str) -> str:
    return f"_tables/{name}.json"


def _build_metadata(
    table: Table, rows: DataFrame, last_batch: tuple[str, int] | None
) -> TableMetadata:
    return TableMetadata(
        rows.schema.jsonValue(), table.description, table.partition_by, last_batch
    )


def _partition_directory(column: str, value: Partition) -> str:
    if not isinstance(value, Partition):
        raise TypeError(f"partitions are dates or whole numbers, not {value!r}")
    return f"{column}={NULL_PARTITION if value is None else value}"


def _require_compatible_schema(metadata: TableMetadata, rows: DataFrame) -> None:
    """Reject dropped columns and type changes, since existing files must stay readable. New columns are allowed."""
    if metadata.schema is None:
        return
    incoming_types = dict(rows.dtypes)
    for field in StructType.fromJson(metadata.schema):
        if incoming_types.get(field.name) != field.dataType.simpleString():
            raise RejectedWrite(
                f"the stored column {field.simpleString()} would be dropped or change type"
            )
