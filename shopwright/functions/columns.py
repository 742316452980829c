"""General-purpose column expressions, mostly for null handling."""

import operator
from collections.abc import Collection, Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# When present, this column holds the number of identical rows that each row represents.
COPY_COUNT_COLUMN = "_copies"


def quoted(name: str) -> str:
    """Quote `name` as a Spark identifier, so it can safely contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine `conditions` with AND; true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def all_not_null(*columns: str) -> Column:
    """Return whether all `columns` are non-null. Unlike `dropna`, this is pushed down to Parquet and keeps NaN."""
    return all_of(F.col(column).isNotNull() for column in columns)


def is_true(condition: Column) -> Column:
    """Return `condition` with null treated as false, so that it can be negated safely."""
    return condition.eqNullSafe(True)


def null_safe_isin(column: str, values: Collection) -> Column:
    """Like `isin`, except that a None among `values` matches null."""
    in_values = F.col(column).isin([value for value in values if value is not None])
    return in_values | F.col(column).isNull() if None in values else in_values


def fingerprint(*columns: str) -> Column:
    """Return a 128-bit hash of `columns`. Strings are hashed by their bytes, and null positions affect the hash."""
    hash_inputs = [
        expr for column in columns for expr in (F.col(column).isNull(), F.col(column))
    ]
    return F.struct(
        F.xxhash64(*hash_inputs).alias("forward"),
        F.xxhash64(*reversed(hash_inputs)).alias("backward"),
    )


def sum_or_zero(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0))


def to_cents(amount: Column) -> Column:
    """Round a monetary amount to two decimals, so that floating-point summation order cannot break a tie."""
    return F.round(amount, 2)


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(F.abs(value) < float("inf"), value)
