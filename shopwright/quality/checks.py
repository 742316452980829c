"""Data quality check types that can be declared on a table.

A check returns the rows or values that violate it, and passes if there are none. A condition that
evaluates to null is not a violation. Counts are weighted by COPY_COUNT_COLUMN when it is present.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Literal, Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import COPY_COUNT_COLUMN, sum_or_zero
from shopwright.operators.joins import lookup_join
from shopwright.operators.reshape import union_all, value_counts
from shopwright.session import checkpoint

Severity = Literal["warn", "error"]


class TableProvider(Protocol):
    """Interface for reading tables by name, implemented by Warehouse and LiveModels among others."""

    def read(self, name: str) -> DataFrame:
        """Return the table called `name`."""


def get_row_weight(df: DataFrame) -> Column:
    """Return the number of records each row represents: its copy count if `df` has that column, otherwise 1."""
    return F.col(COPY_COUNT_COLUMN) if COPY_COUNT_COLUMN in df.columns else F.lit(1)


def tally(df: DataFrame, column: str, *extra_aggs: Column) -> DataFrame:
    """Count the `occurrences` of each value of `column`, including null, and compute any `extra_aggs`."""
    return df.groupBy(column).agg(
        F.sum(get_row_weight(df)).alias("occurrences"), *extra_aggs
    )


@dataclass(frozen=True, kw_only=True)
class Check(ABC):
    """Base class for checks. Only `error` severity blocks a build, and `where` (SQL) filters the rows to check."""

    severity: Severity = "warn"
    where: str = "true"
    name: str | None = None

    def __post_init__(self) -> None:
        if self.severity not in ("warn", "error"):
            raise ValueError(f"severity is warn or error, not {self.severity!r}")

    @property
    def label(self) -> str:
        """The name of this check in reports."""
        return self.name or self.default_name()

    @property
    def other_tables(self) -> tuple[str, ...]:
        """The tables this check reads in addition to the one it is declared on."""
        return ()

    def violations(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        """Return the violations in `df`. Cross-table checks read the other table from `tables`."""
        return self.find(df.where(self.where), tables)

    def count_failures(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        """Return a single row with the violation count in `failures`."""
        return self.violations(df, tables).agg(F.count("*").alias("failures"))

    @abstractmethod
    def default_name(self) -> str:
        """Return the label to use when `name` is not set."""

    @abstractmethod
    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        """Return the violations in `df`, which has already been filtered by `where`."""


@dataclass(frozen=True)
class RowCheck(Check):
    """A check that validates each row independently. All row checks on a table share one scan."""

    column: str

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate for rows that violate the rule."""

    def fails(self) -> Column:
        """Return a predicate for rows that match `where` and violate the rule."""
        return F.expr(self.where) & self.is_broken()

    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        return df.where(self.is_broken())


@dataclass(frozen=True)
class NotNull(RowCheck):
    """Flags rows where `column` is null."""

    def default_name(self) -> str:
        return f"{self.column}_not_null"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull()


@dataclass(frozen=True)
class Between(RowCheck):
    """Flags rows where `column` is NaN or outside the inclusive bounds."""

    minimum: float | None = None
    maximum: float | None = None

    def default_name(self) -> str:
        bounds = (("min", self.minimum), ("max", self.maximum))
        return self.column + "".join(
            f"_{side}_{bound}" for side, bound in bounds if bound is not None
        )

    def is_broken(self) -> Column:
        value = F.col(self.column)
        return (
            F.isnan(value)
            | (value < F.lit(self.minimum))
            | (value > F.lit(self.maximum))
        )


@dataclass(frozen=True)
class Satisfies(RowCheck):
    """Flags rows where `condition`, a SQL predicate on `column`, is false."""

    condition: str

    def default_name(self) -> str:
        return f"{self.column}_condition"

    def is_broken(self) -> Column:
        return ~F.expr(self.condition)


@dataclass(frozen=True)
class ValueCheck(Check):
    """A check that validates each distinct value of `column`. All value checks on a column share one aggregation."""

    column: str

    @abstractmethod
    def is_broken(self) -> Column:
        """Return a predicate for rows of the value counts that violate the rule."""

    def with_context(
        self, counts: DataFrame, tables: TableProvider | None
    ) -> DataFrame:
        """Add any columns that `is_broken` needs to the value counts."""
        return counts

    def failures(self) -> Column:
        """Return an aggregate expression over the value counts that gives the number of violations."""
        return F.count_if(self.is_broken())

    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        return tally(df, self.column).where(self.is_broken())


@dataclass(frozen=True)
class Unique(ValueCheck):
    """Flags duplicate non-null values of `column` and reports their `occurrences`."""

    def default_name(self) -> str:
        return f"{self.column}_unique"

    def is_broken(self) -> Column:
        return F.col(self.column).isNotNull() & (F.col("occurrences") > 1)


@dataclass(frozen=True)
class PrimaryKey(ValueCheck):
    """Flags duplicate or null values of `column` and reports their `occurrences`."""

    def default_name(self) -> str:
        return f"{self.column}_primary_key"

    def is_broken(self) -> Column:
        return F.col(self.column).isNull() | (F.col("occurrences") > 1)


@dataclass(frozen=True)
class AcceptedValues(ValueCheck):
    """Flags non-null values of `column` that are not in `values` and reports their `occurrences`."""

    values: Sequence

    def default_name(self) -> str:
        return f"{self.column}_accepted_values"

    def is_broken(self) -> Column:
        return F.col(self.column).isNotNull() & ~F.col(self.column).isin(*self.values)


@dataclass(frozen=True)
class Relationship(ValueCheck):
    """Flags rows whose non-null foreign key `column` is missing from `parent`. `parent_column` defaults to `column`."""

    parent: str
    parent_column: str | None = None

    @property
    def other_tables(self) -> tuple[str, ...]:
        return (self.parent,)

    def default_name(self) -> str:
        return f"{self.column}_relationship"

    def is_broken(self) -> Column:
        return F.col(self.column).isNotNull() & F.col(self._flag()).isNull()

    def with_context(
        self, counts: DataFrame, tables: TableProvider | None
    ) -> DataFrame:
        parent_keys = self._parent_keys(tables).withColumn(self._flag(), F.lit(True))
        return counts.drop(self._flag()).join(parent_keys, self.column, "left")

    def failures(self) -> Column:
        return sum_or_zero(F.when(self.is_broken(), F.col("occurrences")))

    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        child_df = df.where(F.col(self.column).isNotNull())
        return lookup_join(
            child_df, self._parent_keys(tables), self.column, "left_anti"
        )

    def _flag(self) -> str:
        return f"_in_{self.parent}_{self.parent_column or self.column}"

    def _parent_keys(self, tables: TableProvider) -> DataFrame:
        return (
            tables.read(self.parent)
            .select(F.col(self.parent_column or self.column).alias(self.column))
            .distinct()
        )


@dataclass(frozen=True)
class RowCount(Check):
    """Reports a single violation with the actual `row_count` unless the table has exactly `expected` rows."""

    expected: int

    def default_name(self) -> str:
        return "row_count"

    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        return df.agg(sum_or_zero(get_row_weight(df)).alias("row_count")).where(
            F.col("row_count") != self.expected
        )


@dataclass(frozen=True)
class MatchesDeclaredCount(Check):
    """Reconciles the row count per `key` with the count declared on each `parent` row, in both directions.

    A violation is either a mismatched parent row with its actual child count in `counted` (null if it has no
    children), or an orphan key (`has_parent` is false). Null keys never match, and a null declared count passes
    as long as child rows exist.
    """

    key: str
    parent: str
    declared: str

    @property
    def other_tables(self) -> tuple[str, ...]:
        return (self.parent,)

    def default_name(self) -> str:
        return f"{self.declared}_matches"

    def find(self, df: DataFrame, tables: TableProvider | None) -> DataFrame:
        parent_df = tables.read(self.parent)
        child_counts = tally(df, self.key).withColumnRenamed("occurrences", "counted")
        # Check each direction separately, because Spark cannot split skewed partitions in a full outer join.
        joined = lookup_join(parent_df, child_counts, self.key)
        mismatches = joined.where(
            F.col("counted").isNull() | (F.col("counted") != F.col(self.declared))
        )
        return union_all(
            [
                mismatches.withColumn("has_parent", F.lit(True)),
                self._orphans(df, parent_df),
            ],
            fill=True,
        )

    def count_failures(
        self, df: DataFrame, tables: TableProvider | None = None
    ) -> DataFrame:
        """Count violations. Full rows are not needed, so both sides are pre-aggregated and joined once."""
        parent_counts = value_counts(tables.read(self.parent), self.key, self.declared)
        child_counts = tally(df.where(self.where), self.key).withColumnRenamed(
            "occurrences", "counted"
        )
        is_mismatch = F.col("counted").isNull() | (
            F.col("counted") != F.col(self.declared)
        )
        failures = F.when(F.col("occurrences").isNull(), 1).when(
            is_mismatch, F.col("occurrences")
        )
        return parent_counts.join(child_counts, self.key, "full").agg(
            sum_or_zero(failures).alias("failures")
        )

    def _orphans(self, df: DataFrame, parent_df: DataFrame) -> DataFrame:
        """Return keys with no parent. An aggregation stores each key once; a join would hash and sort both sides.

        Checkpointed as a separate job: as a union branch, its narrow rows would be coalesced into far too few tasks.
        """
        child_keys = df.select(
            self.key,
            get_row_weight(df).alias("counted"),
            F.lit(False).alias("has_parent"),
        )
        parent_keys = parent_df.where(F.col(self.key).isNotNull()).select(
            self.key, F.lit(True).alias("has_parent")
        )
        by_key = union_all([child_keys, parent_keys], fill=True).groupBy(self.key)
        key_counts = by_key.agg(
            F.sum("counted").alias("counted"), F.max("has_parent").alias("has_parent")
        )
        return checkpoint(key_counts.where(~F.col("has_parent")))
