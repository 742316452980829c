"""Runs a streaming job on landing directories, either live or as a replay of historical data."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import pairwise
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shopwright.functions.times import get_time_range
from shopwright.session import create_local_dataframe
from shopwright.sources.shop import ARRIVAL_COLUMNS, Sources, filter_by_arrival_time
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.warehouse import Batch, Warehouse

REPLAY_BATCHES = 3


@dataclass(frozen=True)
class StreamJob:
    """A job that streams the source columns listed in `reads` and calls `store` for each micro-batch.

    `prepare` filters the sources and combines them into a single stream. Spark retries the last
    batch after a crash, so `store` must be idempotent.
    """

    name: str
    reads: Mapping[str, Sequence[str]]
    store: Callable[[Warehouse, DataFrame, Batch], None]
    prepare: Callable[..., DataFrame] | None = None

    def start(
        self, landing_dir: str, warehouse: Warehouse, every: timedelta | None = None
    ) -> StreamingQuery:
        """Start streaming the sources in `landing_dir`, resuming from the job's checkpoint.

        `every` is the trigger interval. If omitted, the job processes the available files and stops.
        Files already processed by `replay` are skipped. Raises RejectedWrite if that replay did not finish.
        """
        replay_state = warehouse.folder.read_json(self._replay_record) or {"files": {}}
        if replay_state["files"] is None:
            raise RejectedWrite(
                f"the replay of {self.name} did not finish; replay into a new warehouse"
            )
        return self._follow(landing_dir, warehouse, every, replay_state["files"])

    def replay(
        self, sources: Sources, warehouse: Warehouse, batches: int = REPLAY_BATCHES
    ) -> None:
        """Backfill a new warehouse by replaying the full source tables in arrival order.

        The job stops after each batch and resumes from its checkpoint for the next. Afterwards it can `start`
        on the live sources. Raises RejectedWrite if the job has already run in this warehouse.
        """
        if any(
            map(
                warehouse.folder.exists,
                (f"_checkpoints/{self.name}", self._replay_record),
            )
        ):
            raise RejectedWrite(
                f"{self.name} has already run in {warehouse.folder.root}"
            )
        warehouse.folder.write_json(self._replay_record, {"files": None})
        # List each table's files once, so that files arriving during the replay are left to the live job.
        snapshot = sources.replacing(
            **{source_name: sources[source_name] for source_name in self.reads}
        )
        landing_dir = warehouse.folder.url(f"_landing/{self.name}")
        for period in _split_arrival_periods(snapshot, next(iter(self.reads)), batches):
            for source_name, columns in self.reads.items():
                batch_df = filter_by_arrival_time(
                    snapshot[source_name], *period, column=ARRIVAL_COLUMNS[source_name]
                ).select(*columns)
                batch_df.write.parquet(
                    f"{landing_dir}/{source_name}.parquet", mode="append"
                )
            self._follow(landing_dir, warehouse, None, {}).awaitTermination()
        replayed_files = {
            source_name: snapshot[source_name].inputFiles()
            for source_name in self.reads
        }
        warehouse.folder.write_json(self._replay_record, {"files": replayed_files})

    @property
    def _replay_record(self) -> str:
        return f"_checkpoints/{self.name}.replay.json"

    def _follow(
        self,
        landing_dir: str,
        warehouse: Warehouse,
        every: timedelta | None,
        replayed_files: Mapping[str, list[str]],
    ) -> StreamingQuery:
        sources = Sources(warehouse.spark, landing_dir)
        streams = [
            _exclude_files(
                sources.stream(source_name),
                source_name,
                replayed_files.get(source_name, []),
            ).select(*columns)
            for source_name, columns in self.reads.items()
        ]
        stream = self.prepare(*streams) if self.prepare else streams[0]
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )

        def process_batch(batch_df: DataFrame, batch_number: int) -> None:
            self.store(
                warehouse,
                _rebind_to_session(batch_df, warehouse.spark),
                Batch(self.name, batch_number),
            )

        # Store the checkpoint alongside the tables, because their metadata tracks its batch numbers.
        return (
            stream.writeStream.outputMode("update")
            .option(
                "checkpointLocation", warehouse.folder.url(f"_checkpoints/{self.name}")
            )
            .foreachBatch(process_batch)
            .trigger(**trigger)
            .start()
        )


def _exclude_files(stream: DataFrame, source_name: str, files: list[str]) -> DataFrame:
    """Filter out rows read from `files`, matching on paths relative to the source directory."""
    if not files:
        return stream

    def get_relative_path(path_column: str) -> Column:
        return F.substring_index(path_column, f"/{source_name}.parquet", -1).alias(
            "_file"
        )

    excluded_files = create_local_dataframe(
        stream.sparkSession, [(file,) for file in files], "path STRING"
    ).select(get_relative_path("path"))
    return (
        stream.select("*", get_relative_path("_metadata.file_path"))
        .join(excluded_files, "_file", "left_anti")
        .drop("_file")
    )


def _rebind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind `df` to `spark`, because a streaming query's own session does not apply skew join optimization."""
    view_name = f"batch_{uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def _split_arrival_periods(
    sources: Sources, source_name: str, num_periods: int
) -> list[tuple[datetime | None, datetime | None]]:
    """Split a source's arrival time range into equal periods. The first and last are open-ended."""
    time_range = get_time_range(sources[source_name], ARRIVAL_COLUMNS[source_name])
    boundaries = (
        [
            time_range[0] + (time_range[1] - time_range[0]) * index / num_periods
            for index in range(1, num_periods)
        ]
        if time_range
        else []
    )
    return list(pairwise([None, *boundaries, None]))
