"""Tests for warehouse tables: overwrites, schema contracts, partitions, versions, descriptions and crash recovery."""

from datetime import date
from uuid import uuid4

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from shopwright.operators.merge import MergeRule, merge_into
from shopwright.storage import warehouse as storage
from shopwright.storage.contract import Contract, RejectedWrite
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch, TableUnavailable, Warehouse
from tests.support.inspect import (
    CrashingWarehouse,
    multiset,
    data_files,
    last_plan,
    local_path,
    collect_rows,
)

PLAIN_TABLE = Table("plain", "It's a table.", {"id": "The row's key."})
CONTRACT_TABLE = Table("strict", contract=Contract("id BIGINT NOT NULL, price DOUBLE"))
PARTITIONED_TABLE = Table("daily", partition_by="day")
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)


def test_replace_overwrites_rows_and_cleans_up_staging_files(warehouse, frame):
    warehouse.replace(PLAIN_TABLE, frame("id BIGINT", (1,), (2,)))
    warehouse.replace(
        PLAIN_TABLE, warehouse.read("plain").selectExpr("id * 10 AS id", "'x' AS note")
    )
    assert collect_rows(warehouse.read("plain")) == multiset((10, "x"), (20, "x"))
    assert not data_files(warehouse, "_staging")


def test_each_change_is_written_once_and_replaced_files_are_retained(
    warehouse, frame, monkeypatch
):
    writes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args, **options: writes.append(original_write(*args, **options)),
    )
    for day in (TUESDAY, MONDAY):
        warehouse.replace(PARTITIONED_TABLE, frame("id BIGINT, day DATE", (1, day)))
    merge_into(
        warehouse,
        PARTITIONED_TABLE,
        frame("id BIGINT, day DATE", (1, None)),
        MergeRule(["id"]),
        Batch("job", 1),
    )
    assert collect_rows(warehouse.read("daily")) == multiset((1, None))
    assert (len(writes), len(data_files(warehouse, "_replaced"))) == (3, 2)


def test_add_rows_is_idempotent_and_compacts_only_at_threshold(
    spark, warehouse, frame, monkeypatch
):
    def add_batch(target_warehouse, batch_id):
        batch_df = frame("id BIGINT, day DATE", (batch_id, MONDAY), (batch_id, None))
        target_warehouse.add_rows(PARTITIONED_TABLE, batch_df, Batch("job", batch_id))

    monkeypatch.setattr(storage, "COMPACT_AFTER_WRITES", 3)
    add_batch(warehouse, 1)
    first_batch_files = data_files(warehouse, "daily")
    with pytest.raises(InterruptedError):
        add_batch(CrashingWarehouse(spark, warehouse.folder.root), 2)
    add_batch(warehouse, 2)
    assert first_batch_files < data_files(warehouse, "daily")
    add_batch(warehouse, 3)
    assert len(data_files(warehouse, "daily")) == 2
    assert collect_rows(warehouse.read("daily")) == multiset(
        *((batch_id, day) for batch_id in (1, 2, 3) for day in (MONDAY, None))
    )


@pytest.mark.parametrize("days", [5, 60])
def test_arranged_write_creates_one_file_per_partition_without_sort_in_plan(
    spark, warehouse, days
):
    unsorted_df = spark.range(0, 600, 1, 1).withColumn("day", F.col("id") % days)
    warehouse.replace(PARTITIONED_TABLE, unsorted_df, arranged=True)
    plan = last_plan(spark)
    assert "WriteFiles" in plan and "Sort" not in plan
    assert collect_rows(warehouse.read("daily")) == collect_rows(unsorted_df)
    assert len(data_files(warehouse, "daily")) == days
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", None) is None


@pytest.mark.parametrize(("chosen", "codec"), [(None, "zstd"), ("snappy", "snappy")])
def test_compression_defaults_to_zstd_unless_codec_is_configured(
    spark, tmp_path, chosen, codec
):
    session = spark.newSession()
    if chosen:
        session.conf.set("spark.sql.parquet.compression.codec", chosen)
    warehouse = Warehouse(session, str(tmp_path))
    warehouse.replace(PLAIN_TABLE, session.range(3))
    assert {file.suffixes[-2] for file in data_files(warehouse, "plain")} == {
        f".{codec}"
    }


def test_failed_write_preserves_existing_table(spark, warehouse, frame):
    warehouse.replace(PLAIN_TABLE, frame("id BIGINT", (1,)))
    with pytest.raises(PySparkException):
        warehouse.replace(
            PLAIN_TABLE, spark.range(3).where(F.assert_true(F.col("id") < 2).isNull())
        )
    assert collect_rows(warehouse.read("plain")) == multiset((1,))


def test_non_table_directory_is_not_overwritten(warehouse, frame):
    unrelated_file = local_path(warehouse, "plain/notes.txt")
    unrelated_file.parent.mkdir(parents=True)
    unrelated_file.write_text("somebody else's")
    with pytest.raises(RejectedWrite, match="not a table"):
        warehouse.replace(PLAIN_TABLE, frame("id BIGINT", (1,)))
    assert unrelated_file.exists()


@pytest.mark.parametrize("name", ["../outside", "_tables", "Mixed", ""])
def test_invalid_table_names_are_rejected(name):
    with pytest.raises(ValueError, match="table name"):
        Table(name)


@pytest.mark.parametrize(
    ("schema", "row", "reason"),
    [
        ("id BIGINT", (2,), "missing"),
        ("id BIGINT, price DOUBLE, note STRING", (2, 1.0, ""), "unexpected"),
        ("id INT, price DOUBLE", (2, 1.0), "wrong_type"),
        ("id BIGINT, price DOUBLE", (None, 1.0), "NOT NULL"),
    ],
)
def test_contract_reorders_columns_and_rejects_violations(
    warehouse, frame, schema, row, reason
):
    warehouse.replace(CONTRACT_TABLE, frame("price DOUBLE, id BIGINT", (None, 1)))
    with pytest.raises(RejectedWrite, match=reason):
        warehouse.replace(CONTRACT_TABLE, frame(schema, row))
    assert collect_rows(warehouse.read("strict")) == multiset((1, None))


def test_column_names_that_differ_only_in_case_are_rejected(spark, warehouse):
    with pytest.raises(RejectedWrite, match="collide"):
        warehouse.replace(PLAIN_TABLE, spark.range(1).selectExpr("id", "id AS ID"))


def test_replace_partitions_overwrites_or_clears_only_target_partitions(
    warehouse, frame
):
    warehouse.replace(
        PARTITIONED_TABLE,
        frame("id BIGINT, day DATE", (1, MONDAY), (2, TUESDAY), (3, None)),
    )
    monday_files = data_files(warehouse, f"daily/day={MONDAY}")
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        frame("id BIGINT, note STRING, day DATE", (3, "moved", TUESDAY)),
        [None],
    )
    assert collect_rows(warehouse.read("daily")) == multiset(
        (1, None, MONDAY), (3, "moved", TUESDAY)
    )
    assert data_files(warehouse, f"daily/day={MONDAY}") == monday_files


def test_replace_partitions_rejects_column_type_change(warehouse, frame):
    warehouse.replace(PARTITIONED_TABLE, frame("id BIGINT, day DATE", (1, MONDAY)))
    with pytest.raises(RejectedWrite, match="change type"):
        warehouse.replace_partitions(
            PARTITIONED_TABLE, frame("id STRING, day DATE", ("2", TUESDAY))
        )


def test_table_is_unavailable_after_crash_until_recovery_completes_write(
    spark, warehouse, frame
):
    warehouse.replace(
        PARTITIONED_TABLE,
        frame("id BIGINT, day DATE", (1, MONDAY), (2, TUESDAY)),
        Batch("nightly", 1),
    )
    new_df = frame("id BIGINT, day DATE", (10, MONDAY), (11, MONDAY), (20, TUESDAY))
    with pytest.raises(InterruptedError):
        CrashingWarehouse(spark, warehouse.folder.root).replace_partitions(
            PARTITIONED_TABLE, new_df, batch=Batch("nightly", 2)
        )
    with pytest.raises(TableUnavailable, match="half-written"):
        warehouse.read("daily")
    assert warehouse.has_applied("daily", Batch("nightly", 2))
    assert collect_rows(warehouse.read("daily")) == collect_rows(new_df)
    assert not warehouse.has_applied("daily", Batch("nightly", 3))
    with pytest.raises(RejectedWrite, match="kept by the job nightly"):
        warehouse.has_applied("daily", Batch("other_job", 1))


def test_crash_during_first_write_leaves_no_table(spark, warehouse):
    with pytest.raises(InterruptedError):
        CrashingWarehouse(spark, warehouse.folder.root).replace(
            PLAIN_TABLE, spark.range(5)
        )
    assert not warehouse.exists("plain")
    warehouse.replace(PLAIN_TABLE, spark.range(5))
    assert warehouse.read("plain").count() == 5


def test_append_batch_is_idempotent(warehouse, frame):
    ledger = Table("ledger", partition_by="run")
    for run, value in ((1, 5), (2, 6), (2, 6)):
        warehouse.append_batch(ledger, frame("id BIGINT", (value,)), run)
    assert collect_rows(warehouse.read("ledger")) == multiset((5, 1), (6, 2))


def test_failed_rerun_preserves_batch_and_empty_rerun_clears_it(warehouse, frame):
    ledger = Table("ledger", partition_by="run")
    warehouse.append_batch(ledger, frame("id BIGINT"), 1)
    assert warehouse.read("ledger").isEmpty()
    warehouse.append_batch(ledger, frame("id BIGINT", (5,)), 1)
    with pytest.raises(Exception, match="broken"):
        warehouse.append_batch(
            ledger,
            warehouse.spark.range(1).selectExpr("bigint(raise_error('broken')) AS id"),
            1,
        )
    assert collect_rows(warehouse.read("ledger")) == multiset((5, 1))
    warehouse.append_batch(ledger, frame("id BIGINT"), 1)
    assert warehouse.read("ledger").isEmpty()


def test_catalog_exposes_descriptions_partitions_and_latest_version(
    spark, tmp_path, frame
):
    database = f"shop_{uuid4().hex}"
    warehouse = Warehouse(spark, str(tmp_path), database)
    versions = {
        1: frame("id BIGINT", (1,)),
        2: frame("id BIGINT, brand STRING", (1, "Oak")),
    }
    warehouse.publish_versions(PLAIN_TABLE, versions)
    assert (
        collect_rows(spark.table(f"{database}.plain"))
        == collect_rows(warehouse.read("plain"))
        == multiset((1, "Oak"))
    )
    warehouse.publish_versions(PLAIN_TABLE, versions, latest=1)
    assert (
        collect_rows(spark.table(f"{database}.plain"))
        == collect_rows(warehouse.read("plain"))
        == multiset((1,))
    )
    assert (
        spark.catalog.getTable(f"{database}.plain_v2").description
        == PLAIN_TABLE.description
    )
    assert (
        spark.catalog.listColumns(f"{database}.plain_v2")[0].description
        == PLAIN_TABLE.column_docs["id"]
    )

    warehouse.replace(
        PARTITIONED_TABLE, frame("id BIGINT, day DATE", (1, MONDAY), (2, None))
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE, frame("id BIGINT, day DATE", (3, TUESDAY))
    )
    assert collect_rows(spark.table(f"{database}.daily")) == multiset(
        (1, MONDAY), (2, None), (3, TUESDAY)
    )
    warehouse.replace_partitions(
        PARTITIONED_TABLE,
        frame("id BIGINT, note STRING, day DATE", (4, "new", None)),
        [MONDAY],
    )
    assert collect_rows(spark.table(f"{database}.daily")) == multiset(
        (4, "new", None), (3, None, TUESDAY)
    )
    warehouse.replace(
        PARTITIONED_TABLE, frame("id BIGINT, note STRING, day DATE", (5, "", MONDAY))
    )
    assert collect_rows(spark.table(f"{database}.daily")) == multiset((5, "", MONDAY))


def test_externally_registered_catalog_table_is_not_overwritten(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "ours"), f"shop_{uuid4().hex}")
    existing_table = f"{warehouse.database.create()}.plain"
    spark.range(3).write.saveAsTable(existing_table, path=str(tmp_path / "theirs"))
    with pytest.raises(ValueError, match="not registered by this library"):
        warehouse.replace(PLAIN_TABLE, spark.range(1))
    assert spark.table(existing_table).count() == 3


@pytest.mark.parametrize(
    ("draft", "contents"), [('{"batch": 2}', {"batch": 2}), ('{"bat', None)]
)
def test_draft_file_is_recovered_after_crash_only_if_complete(
    warehouse, draft, contents
):
    local_path(warehouse).mkdir()
    local_path(warehouse, "state.json.draft").write_text(draft)
    assert warehouse.folder.read_json("state.json") == contents


def test_descriptions_persist_without_catalog(spark, warehouse, frame):
    warehouse.replace(PLAIN_TABLE, frame("id BIGINT", (1,)))
    reopened = Warehouse(spark.newSession(), warehouse.folder.root)
    assert reopened.record("plain").description == PLAIN_TABLE.description
    assert (
        reopened.read("plain").schema["id"].metadata["comment"]
        == PLAIN_TABLE.column_docs["id"]
    )
