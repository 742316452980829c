"""Schema contracts that define and enforce the exact columns of a published table."""

from collections import defaultdict
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


class RejectedWrite(Exception):
    """Raised when data is rejected before a write, leaving the stored table unchanged."""


class ColumnValidationResult(NamedTuple):
    """Result of validating a column against the contract: ok, missing, unexpected, repeated or wrong_type."""

    column_name: str
    contract_position: int | None
    expected_type: str | None
    actual_type: str | None
    verdict: str


@dataclass(frozen=True)
class Contract:
    """Expected column names, types, order and NOT NULL constraints, defined in DDL."""

    ddl: str

    @property
    def schema(self) -> StructType:
        """The expected schema."""
        return StructType.fromDDL(self.ddl)

    def allowing_nulls(self) -> "Contract":
        """Return a copy of the contract without NOT NULL constraints."""
        return Contract(self.schema.toNullable().toDDL())

    def compare(self, actual_schema: StructType) -> list[ColumnValidationResult]:
        """Return a validation result for each column name in either schema, contract columns first."""
        expected_types = {
            field.name: field.dataType.simpleString() for field in self.schema
        }
        positions = {
            name: position for position, name in enumerate(expected_types, start=1)
        }
        actual_types = defaultdict(list)
        for field in actual_schema:
            actual_types[field.name].append(field.dataType.simpleString())
        return [
            ColumnValidationResult(
                name,
                positions.get(name),
                expected_types.get(name),
                next(iter(actual_types[name]), None),
                _get_column_status(expected_types.get(name), actual_types[name]),
            )
            for name in {**expected_types, **actual_types}
        ]

    def enforce(self, df: DataFrame) -> DataFrame:
        """Validate `df` and return it with columns in contract order. Columns are never cast, added or dropped.

        Raises RejectedWrite on a schema mismatch or a NOT NULL violation.
        """
        violations = [
            result for result in self.compare(df.schema) if result.verdict != "ok"
        ]
        if violations:
            details = ", ".join(
                f"{violation.column_name} ({violation.verdict})"
                for violation in violations
            )
            raise RejectedWrite(f"columns break the contract: {details}")
        schema = self.schema
        for field in schema:
            if (
                not field.nullable
                and not df.where(F.col(field.name).isNull()).isEmpty()
            ):
                raise RejectedWrite(
                    f"{field.name} is declared NOT NULL but holds a null"
                )
        return df.select(*schema.names)


def _get_column_status(expected_type: str | None, actual_types: list[str]) -> str:
    if not actual_types:
        return "missing"
    if expected_type is None:
        return "unexpected"
    if len(actual_types) > 1:
        return "repeated"
    return "ok" if actual_types == [expected_type] else "wrong_type"
