"""Declarative definition of a job's output table."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopwright.functions.columns import quoted
from shopwright.storage.contract import Contract, RejectedWrite


@dataclass(frozen=True)
class Table:
    """A table definition: name, table and column comments, partition column and schema contract.

    `ids_per_range` is the range size for lookups by ID range, unless the warehouse overrides it.
    """

    name: str
    description: str = ""
    column_docs: Mapping[str, str] = field(default_factory=dict)
    partition_by: str | None = None
    contract: Contract | None = None
    ids_per_range: int = 2048

    def __post_init__(self) -> None:
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.name):
            raise ValueError(
                f"a table name holds only lower-case letters, digits and underscores: {self.name!r}"
            )

    def version(self, number: int) -> "Table":
        """Return a copy of this definition named `<name>_v<number>`."""
        return replace(self, name=f"{self.name}_v{number}")

    def prepare(self, df: DataFrame) -> DataFrame:
        """Prepare `df` for writing: enforce the contract, reject duplicate column names and add column comments."""
        if self.contract:
            df = self.contract.enforce(df)
        if len({name.lower() for name in df.columns}) < len(df.columns):
            raise RejectedWrite(f"column names collide: {', '.join(df.columns)}")
        output_columns = [
            (
                F.col(quoted(name)).alias(
                    name, metadata={"comment": self.column_docs[name]}
                )
                if name in self.column_docs
                else quoted(name)
            )
            for name in df.columns
        ]
        return df.select(*output_columns)
