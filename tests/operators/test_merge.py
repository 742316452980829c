"""Test keyed upserts on DataFrames and warehouse tables."""

import pytest
from pyspark.sql import functions as F

from shopwright.operators import merge
from shopwright.operators.merge import (
    MergeRule,
    added,
    incoming,
    merge_into,
    stored,
    upsert,
    drop_unchanged_rows,
)
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.table import Table
from shopwright.storage.warehouse import Batch
from tests.support.inspect import multiset, data_files, collect_rows, shuffled_rows

ID_VALUE_SCHEMA = "id BIGINT, value BIGINT"
COUNTS_TABLE = Table("counts", partition_by="part")


def test_upsert_updates_or_inserts_and_null_keys_never_match(frame):
    merged = upsert(
        frame(ID_VALUE_SCHEMA, (1, 10), (2, 20), (None, 30)),
        frame(ID_VALUE_SCHEMA, (2, None), (3, 33), (None, 30)),
        MergeRule(["id"]),
    )
    assert collect_rows(merged) == multiset(
        (1, 10), (2, None), (3, 33), (None, 30), (None, 30)
    )


def test_upsert_inserts_duplicate_key_when_target_row_is_not_matchable(frame):
    rule = MergeRule(["id"], matchable=F.col("value") >= 20)
    merged = upsert(
        frame(ID_VALUE_SCHEMA, (1, 10), (2, 20), (3, None)),
        frame(ID_VALUE_SCHEMA, (1, 0), (2, 0), (3, 0)),
        rule,
    )
    assert collect_rows(merged) == multiset((1, 10), (1, 0), (2, 0), (3, None), (3, 0))


def test_columns_are_added_but_never_dropped(frame):
    target = frame("id BIGINT, old STRING", (1, "a"), (2, "b"))
    merged = upsert(
        target, frame("id BIGINT, new STRING", (2, "x"), (3, "y")), MergeRule(["id"])
    )
    assert collect_rows(merged, "id", "old", "new") == multiset(
        (1, "a", None), (2, "b", "x"), (3, None, "y")
    )


def test_upsert_supports_conditional_and_computed_updates(frame):
    target = frame(ID_VALUE_SCHEMA, (1, 5), (2, 5), (3, None))
    batch = frame(ID_VALUE_SCHEMA, (1, 9), (2, 1), (3, 4))
    conditional_rule = MergeRule(["id"], update_if=incoming("value") > stored("value"))
    assert collect_rows(upsert(target, batch, conditional_rule)) == multiset(
        (1, 9), (2, 5), (3, None)
    )
    sum_rule = MergeRule(["id"], assign={"value": added("value")})
    assert collect_rows(upsert(target, batch, sum_rule)) == multiset(
        (1, 14), (2, 6), (3, 4)
    )


def test_drop_unchanged_rows_removes_only_identical_matches(frame):
    target = frame(ID_VALUE_SCHEMA, (1, None), (2, 5), (None, 7))
    batch = frame(ID_VALUE_SCHEMA, (1, None), (2, None), (None, 7))
    assert collect_rows(
        drop_unchanged_rows(target, batch, MergeRule(["id"]))
    ) == multiset((2, None), (None, 7))


def test_drop_unchanged_rows_does_not_shuffle_new_rows(crowded):
    target = crowded.range(100).selectExpr("id", "id AS value")
    batch = crowded.range(5000).selectExpr("id", "if(id = 7, -1, id) AS value")
    changed = drop_unchanged_rows(target, batch, MergeRule(["id"]))
    assert shuffled_rows(changed) < 300
    assert collect_rows(changed) == multiset(
        (7, -1), *((id, id) for id in range(100, 5000))
    )


def test_drop_unchanged_rows_supports_string_keys(frame):
    schema = "id STRING, value BIGINT"
    target = frame(schema, ("a", 1), ("b", 2))
    batch = frame(schema, ("a", 1), ("b", 3), ("c", 4))
    assert collect_rows(
        drop_unchanged_rows(target, batch, MergeRule(["id"]))
    ) == multiset(("b", 3), ("c", 4))


def test_batch_replay_is_idempotent(warehouse, frame):
    rule = MergeRule(["id"], assign={"value": added("value")})
    merge_into(
        warehouse,
        COUNTS_TABLE,
        frame(f"{ID_VALUE_SCHEMA}, part INT", (1, 1, 1), (2, 1, 2)),
        rule,
        Batch("job", 0),
    )
    files_before = data_files(warehouse, "counts/part=1")
    for _ in range(2):
        merge_into(
            warehouse,
            COUNTS_TABLE,
            frame(f"{ID_VALUE_SCHEMA}, part INT", (2, 1, 3)),
            rule,
            Batch("job", 1),
        )
    assert collect_rows(warehouse.read("counts")) == multiset((1, 1, 1), (2, 2, 3))
    assert data_files(warehouse, "counts/part=1") == files_before


def test_sparse_partitions_do_not_trigger_full_batch_shuffle(
    spark, warehouse, frame, monkeypatch
):
    merge_into(
        warehouse,
        COUNTS_TABLE,
        frame("id BIGINT, part BIGINT", (0, 50)),
        MergeRule(["id"]),
        Batch("job", 0),
    )
    shuffled_counts, arrange = [], merge.arrange
    monkeypatch.setattr(
        merge,
        "arrange",
        lambda df, by: shuffled_counts.append(df.count()) or arrange(df, by),
    )
    batch = spark.range(0, 12_000, 1, 1).withColumn("part", F.least("id", F.lit(5)))
    merge_into(warehouse, COUNTS_TABLE, batch, MergeRule(["id"]), Batch("job", 1))
    assert shuffled_counts == [5]
    assert collect_rows(warehouse.read("counts")) == collect_rows(batch)
    assert len(data_files(warehouse, "counts")) == 6


def test_rejects_batch_with_duplicate_keys(warehouse, frame):
    duplicates = frame(f"{ID_VALUE_SCHEMA}, part INT", (1, 1, 1), (1, 2, 2))
    with pytest.raises(RejectedWrite, match="several rows"):
        merge_into(
            warehouse, COUNTS_TABLE, duplicates, MergeRule(["id"]), Batch("job", 0)
        )
    assert not warehouse.exists("counts")
