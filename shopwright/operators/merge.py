"""Upserts by key, both as DataFrame transformations and as partition overwrites on stored tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from shopwright.functions.columns import all_of, all_not_null, null_safe_isin, is_true
from shopwright.operators.joins import split_by_ids
from shopwright.operators.reshape import union_all
from shopwright.session import checkpoint
from shopwright.storage.contract import RejectedWrite
from shopwright.storage.table import Table
from shopwright.storage.warehouse import (
    Batch,
    Partition,
    Warehouse,
    arrange,
    can_write_without_shuffle,
    find_well_sized_files,
    get_partition_values,
)


def stored(column: str) -> Column:
    """Reference a column of the matched target row in a MergeRule."""
    return F.col("_stored")[column]


def incoming(column: str) -> Column:
    """Reference a column of the matched source row in a MergeRule."""
    return F.col("_incoming")[column]


def added(column: str) -> Column:
    """Add the target and source values for a running total. Like `sum`, returns null only if both are null."""
    return F.coalesce(
        stored(column) + incoming(column), stored(column), incoming(column)
    )


@dataclass(frozen=True)
class MergeRule:
    """Defines how source rows (at most one per key) are merged into the target. Null keys never match.

    `matchable` restricts which target rows can match; if it excludes a row, a source row with the same
    key is inserted alongside it. Matched rows take the source values if `update_if` holds, except for
    columns overridden by `assign`. Both are expressed using `stored` and `incoming`.
    """

    keys: Sequence[str]
    matchable: Column | None = None
    update_if: Column | None = None
    assign: Mapping[str, Column] = field(default_factory=dict)

    def can_match(self) -> Column:
        """Return a predicate for target rows that are eligible to match."""
        has_keys = all_not_null(*self.keys)
        return has_keys if self.matchable is None else has_keys & self.matchable


def upsert(target_df: DataFrame, source_df: DataFrame, rule: MergeRule) -> DataFrame:
    """Merge `source_df` into `target_df`, updating matched rows and inserting the rest. No rows are deleted.

    Source-only columns are added, with nulls in untouched rows. Target-only columns are preserved:
    updated rows keep their value and inserted rows get null.
    """
    has_keys = all_not_null(*rule.keys)
    joined_df = (
        target_df.where(rule.can_match())
        .select(*rule.keys, F.struct("*").alias("_stored"))
        .join(
            source_df.where(has_keys).select(
                *rule.keys, F.struct("*").alias("_incoming")
            ),
            list(rule.keys),
            "full",
        )
    )
    is_insert = F.col("_stored").isNull()
    is_update = ~is_insert & F.col("_incoming").isNotNull()
    if rule.update_if is not None:
        is_update &= rule.update_if
    target_cols = target_df.columns
    source_cols = source_df.columns

    def merge_column(column: str) -> Column:
        old = stored(column) if column in target_cols else F.lit(None)
        new = incoming(column) if column in source_cols else old
        return (
            F.when(is_insert, new)
            .when(is_update, rule.assign.get(column, new))
            .otherwise(old)
            .alias(column)
        )

    # Rows that cannot match bypass the join, which would shuffle all null keys to a single task.
    return (
        joined_df.select(*map(merge_column, dict.fromkeys(target_cols + source_cols)))
        .unionByName(
            target_df.where(~is_true(rule.can_match())), allowMissingColumns=True
        )
        .unionByName(source_df.where(~has_keys), allowMissingColumns=True)
    )


def drop_unchanged_rows(
    target_df: DataFrame, source_df: DataFrame, rule: MergeRule
) -> DataFrame:
    """Drop source rows identical to their target match to avoid unnecessary partition rewrites.

    The comparison shuffles entire rows. If the first key is an integer, rows with new ids bypass it.
    """
    matchable_df = target_df.where(rule.can_match()).unionByName(
        source_df.limit(0), allowMissingColumns=True
    )
    candidates = source_df
    inserts = source_df.limit(0)
    key = rule.keys[0]
    if isinstance(matchable_df.select(key).schema[0].dataType, IntegralType):
        candidates, inserts = split_by_ids(source_df, matchable_df, key)
    values = F.struct(*source_df.columns).alias("_values")
    left_df = candidates.select(*rule.keys, values).alias("new")
    right_df = matchable_df.select(*rule.keys, values).alias("old")
    is_unchanged = all_of(
        F.col(f"new.{column}") == F.col(f"old.{column}")
        for column in (*rule.keys, "_values")
    )
    return (
        left_df.join(right_df, is_unchanged, "left_anti")
        .select("_values.*")
        .unionByName(inserts)
    )


def merge_into(
    warehouse: Warehouse,
    table: Table,
    source_df: DataFrame,
    rule: MergeRule,
    batch: Batch,
) -> None:
    """Upsert `source_df`, which must include the table's partition column, into a stored table.

    Only partitions that rows are written to or moved from are rewritten, and replaying a batch is a
    no-op. Raises RejectedWrite if `source_df` has duplicate keys, as the result would be ambiguous.
    If rows can move between partitions, the first key must be an integer.
    """
    if warehouse.has_applied(table.name, batch):
        return
    partition_col = table.partition_by
    # Checkpoint the output file each row would go to without a shuffle, so it is stable across later reads.
    tagged_df = checkpoint(
        source_df.withColumn("_file", F.xxhash64(F.spark_partition_id(), partition_col))
    )
    source_df = tagged_df.drop("_file")
    # If the partition column is part of the merge key, rows cannot move and other partitions need no scan.
    can_move = partition_col not in rule.keys
    # Unless the rule already limits the scan, prune partitions using the id ranges in the table metadata.
    prune_by_range = can_move and rule.matchable is None
    id_range = (
        warehouse.id_range(table, rule.keys[0])
        if prune_by_range
        else F.lit(None).cast("long")
    )
    source_ranges = _collect_incoming_ranges(source_df, rule, partition_col, id_range)
    matched_partitions, target_ranges = set(), {}
    if warehouse.exists(table.name):
        candidates = target_df = warehouse.read(table.name)
        if prune_by_range:
            target_ranges = warehouse.record(
                table.name
            ).id_ranges or _collect_stored_ranges(target_df, partition_col, id_range)
            candidates = target_df.where(
                _build_partition_filter(
                    partition_col, target_ranges, set().union(*source_ranges.values())
                )
            )
        if can_move:
            matches = candidates.where(rule.can_match()).join(
                source_df, [*rule.keys], "left_semi"
            )
            matches = checkpoint(matches.select(rule.keys[0], partition_col))
            matched_partitions = get_partition_values(matches, partition_col)
            affected_df = target_df.where(
                null_safe_isin(partition_col, {*source_ranges, *matched_partitions})
            )
            output_df = _upsert_matches(
                affected_df, tagged_df, matches, rule, partition_col
            )
        else:
            output_df = arrange(
                upsert(
                    target_df.where(null_safe_isin(partition_col, source_ranges)),
                    source_df,
                    rule,
                ),
                partition_col,
            )
    else:
        output_df = (
            source_df
            if can_write_without_shuffle(source_df, partition_col)
            else arrange(source_df, partition_col)
        )
    target_ranges |= {
        str(value): sorted({*ranges, *target_ranges.get(str(value), ())})
        for value, ranges in source_ranges.items()
    }
    warehouse.replace_partitions(
        table,
        output_df,
        matched_partitions,
        batch,
        target_ranges if prune_by_range else None,
        arranged=True,
    )


def _upsert_matches(
    target_df: DataFrame,
    source_df: DataFrame,
    matches: DataFrame,
    rule: MergeRule,
    partition_col: str,
) -> DataFrame:
    """Upsert and lay out the result for writing, using the ids in `matches` and each source row's `_file`.

    A few late-arriving rows can affect every partition, so unmatched rows bypass the join. They also skip
    all shuffles if their current partitioning already produces well-sized files.
    """
    (candidates, unchanged_df), (updates, inserts) = (
        split_by_ids(df, matches, rule.keys[0]) for df in (target_df, source_df)
    )
    bulk_inserts, remaining_inserts = (
        df.drop("_file")
        for df in split_by_ids(
            inserts, find_well_sized_files(inserts, "_file"), "_file"
        )
    )
    shuffle_dfs = [upsert(candidates, updates.drop("_file"), rule), remaining_inserts]
    passthrough_dfs = [bulk_inserts]
    (
        passthrough_dfs
        if can_write_without_shuffle(target_df, partition_col)
        else shuffle_dfs
    ).append(unchanged_df)
    return union_all(
        [arrange(union_all(shuffle_dfs, fill=True), partition_col), *passthrough_dfs],
        fill=True,
    )


def _collect_incoming_ranges(
    source_df: DataFrame, rule: MergeRule, partition_col: str, id_range: Column
) -> dict[Partition, list]:
    """Collect the source id ranges per partition, validating key uniqueness in the same pass."""
    null_key_partition = F.when(~all_not_null(*rule.keys), F.col(partition_col))
    key_counts = source_df.groupBy(*rule.keys, null_key_partition).agg(
        F.max(partition_col).alias("_partition"),
        F.count_if(all_not_null(*rule.keys)).alias("_copies"),
    )
    partition_stats = (
        key_counts.groupBy("_partition")
        .agg(F.max("_copies"), F.collect_set(id_range))
        .collect()
    )
    if any(max_key_count > 1 for _, max_key_count, _ in partition_stats):
        raise RejectedWrite(
            f"the batch holds several rows for one {', '.join(rule.keys)}"
        )
    return {value: ranges for value, _, ranges in partition_stats}


def _collect_stored_ranges(
    target_df: DataFrame, partition_col: str, id_range: Column
) -> dict[str, list[int]]:
    """Scan the table for the id ranges in each partition. Used when the last write was not a merge."""
    return {
        str(value): ranges
        for value, ranges in target_df.groupBy(partition_col)
        .agg(F.collect_set(id_range))
        .collect()
    }


def _build_partition_filter(
    partition_col: str, target_ranges: dict[str, list[int]], id_ranges: set[int]
) -> Column:
    """Build a filter for partitions containing any of `id_ranges`. Highly selective when ids increase over time."""
    values = [
        value
        for value, ranges in target_ranges.items()
        if not id_ranges.isdisjoint(ranges)
    ]
    return F.coalesce(F.col(partition_col).cast("string"), F.lit(str(None))).isin(
        values
    )
