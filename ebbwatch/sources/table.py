"""The storage-independent table interface used by the jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from ebbwatch.operators.ordering import number_rows


class Batch(NamedTuple):
    """Identifies a micro-batch of a stream. Spark replays the same batch after a crash."""

    stream_id: str
    number: int


class Table(ABC):
    """A table with atomic writes. Assumes a single writer at a time."""

    @abstractmethod
    def exists(self) -> bool:
        """Return whether the table exists. If the check fails, raise rather than return False."""

    @abstractmethod
    def create(self, schema: StructType) -> None:
        """Create the namespace and an empty table with the given schema if they do not exist."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the table as a DataFrame."""

    @abstractmethod
    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        """Append rows, creating the table if needed. An already committed batch is skipped."""

    @abstractmethod
    def holds(self, batch: Batch) -> bool:
        """Return whether the batch has already been committed."""

    @abstractmethod
    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with `rows`, which may be derived from it. A failure leaves it unchanged."""

    @abstractmethod
    def highest(self, column: str) -> int | datetime | None:
        """Return the maximum of an integer or timestamp column, or None if there are no values or no table."""

    def unstorable(self, schema: StructType) -> dict[str, str]:
        """Map each column with storage limits to a SQL predicate matching the values this table cannot store."""
        return {}

    def read_numbered(self, name: str, start: int = 0) -> tuple[DataFrame, int]:
        """Return the rows with consecutive row numbers, and the row count."""
        return number_rows(self.read(), name, start)
