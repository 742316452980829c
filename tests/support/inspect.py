"""Helpers for inspecting query results, physical plans and data files."""

from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from shopwright.storage.warehouse import Warehouse


def collect_rows(df: DataFrame, *columns: str) -> Counter:
    """Collect `df`, or only the given columns, as a multiset of tuples with timestamps in UTC."""
    table = (df.select(*columns) if columns else df).toArrow()
    return Counter(zip(*(column.to_pylist() for column in table.columns), strict=True))


def multiset(*rows: tuple) -> Counter:
    """Build a multiset of expected rows to compare with the result of `collect_rows`."""
    return Counter(rows)


def final_plan(df: DataFrame) -> str:
    """Execute `df` and return the final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def last_plan(spark: SparkSession) -> str:
    """Return the physical plan of the most recent query or write."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    return (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )


def shuffled_rows(df: DataFrame) -> int:
    """Execute `df` and return the total number of shuffle records written."""
    sc = df.sparkSession.sparkContext
    job_group = uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        df.collect()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }
    return sum(
        status_store.lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stage_ids
    )


def local_path(warehouse: Warehouse, name: str = "") -> Path:
    """Resolve a warehouse-relative name to a local filesystem path."""
    return Path(urlparse(warehouse.folder.url(name)).path)


def data_files(warehouse: Warehouse, name: str) -> set[Path]:
    """Return the Parquet files of a table or partition. Each write generates new file names."""
    return set(local_path(warehouse, name).rglob("*.parquet"))


@contextmanager
def untouchable(warehouse: Warehouse, *partitions: str) -> Iterator[None]:
    """Fail if the block reads or rewrites these partitions' files. They are temporarily zero-filled to detect reads."""
    assert all(data_files(warehouse, name) for name in partitions)
    original_contents = {
        file: file.read_bytes()
        for name in partitions
        for file in data_files(warehouse, name)
    }
    for file, content in original_contents.items():
        file.write_bytes(bytes(len(content)))
    yield
    assert all(file.exists() for file in original_contents)
    for file, content in original_contents.items():
        file.write_bytes(content)


class CrashingWarehouse(Warehouse):
    """Simulate a mid-commit failure, after the old data is removed and one new file or partition is moved in."""

    def move_in(self, staging_path: str, name: str) -> None:
        for child in self.folder.children(staging_path)[:1]:
            super().move_in(f"{staging_path}/{child}", f"{name}/{child}")
        raise InterruptedError(name)
