"""Relational database tables accessed over JDBC.

Spark commits a JDBC write per task, so a failed job leaves a partial write and a retried task
inserts duplicates. Rows are therefore written to a staging table, validated by row count, and
committed to the target in one transaction. The SQL targets PostgreSQL and Apache Derby.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructType, TimestampType

from ebbwatch.functions.numbers import nan_as_null
from ebbwatch.functions.quoting import identifier
from ebbwatch.operators.columns import collect_single_row, project, passthrough_columns
from ebbwatch.session import materialize
from ebbwatch.sources.table import Batch, Table

URL_SETTING = "spark.ebbwatch.jdbc.url"
CONNECTIONS_SETTING = "spark.ebbwatch.jdbc.connections"

_JDBC_BATCH_SIZE = "10000"
_MAX_LOAD_ATTEMPTS = 3
_BATCH_LOG_TABLE = "stored_batches"
# Unix timestamps for the start of year 1 and the end of year 9999.
_FIRST_SECOND = -62_135_596_800
_LAST_SECOND = 253_402_300_799


def _validate_identifier(name: str) -> str:
    if not re.fullmatch(r"[A-Za-z][A-Za-z0-9_]*", name):
        raise ValueError(f"{name!r} is not a plain SQL name")
    return name


class Database:
    """A JDBC client for a single database schema.

    `properties` are passed to every connection; set `driver` to the JDBC class if its jar was added with --jars or
    --packages. `connections` limits read and write parallelism and defaults to `spark.ebbwatch.jdbc.connections`.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        namespace: str = "churn",
        properties: Mapping[str, str] | None = None,
        connections: int | None = None,
    ):
        self.spark = spark
        self.url = url
        self.namespace = _validate_identifier(namespace)
        self.properties = dict(properties or {})
        self._is_derby = url.startswith("jdbc:derby:")
        self.connections = connections or int(
            spark.conf.get(CONNECTIONS_SETTING, "4" if self._is_derby else "8")
        )
        if "driver" in self.properties:
            jdbc = spark._jvm.org.apache.spark.sql.execution.datasources.jdbc
            jdbc.DriverRegistry.register(self.properties["driver"])

    @classmethod
    def scratch(cls, spark: SparkSession) -> Database:
        """Return a client for a uniquely named schema in the database at `spark.ebbwatch.jdbc.url`.

        A single-process session may omit the setting. It then falls back to an in-memory Derby database,
        which opens no port and is not visible to other processes.
        """
        namespace = f"scratch_{uuid.uuid4().hex}"
        url = spark.conf.get(URL_SETTING, None)
        if url:
            return cls(spark, url, namespace)
        if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
            raise RuntimeError(
                f"Set {URL_SETTING} to a database that all executors can reach"
            )
        # Derby would otherwise leave a log file in the working directory.
        properties = spark._jvm.java.lang.System.getProperties()
        properties.putIfAbsent("derby.stream.error.method", "java.io.Writer.nullWriter")
        return cls(spark, "jdbc:derby:memory:ebbwatch;create=true", namespace)

    def table(
        self, name: str, partition_column: str | None = "event_id"
    ) -> DatabaseTable:
        return DatabaseTable(self, name, partition_column)

    def query(self, sql: str) -> DataFrame:
        """Push a query down to the database and read its result over a single connection."""
        return self.scan(f"({sql}) AS answer")

    def scan(self, source: str, predicates: Sequence[str] = ()) -> DataFrame:
        """Read a table using one connection per partition predicate."""
        properties = {"fetchsize": _JDBC_BATCH_SIZE, **self.properties}
        return self.spark.read.jdbc(
            self.url, source, predicates=list(predicates) or None, properties=properties
        )

    def number(self, sql: str) -> int | None:
        """Return a query's first value as an integer, or None if there are no rows. Does not run a Spark job."""
        with self._connection() as connection:
            result_set = connection.createStatement().executeQuery(sql)
            return result_set.getLong(1) if result_set.next() else None

    def execute(self, *statements: str) -> None:
        """Execute the statements in a single transaction."""
        with self._connection() as connection:
            jdbc_statement = connection.createStatement()
            for statement in statements:
                jdbc_statement.execute(statement)
            connection.commit()

    def has_table(self, name: str) -> bool:
        """Return whether the database catalog lists the table in this schema."""
        if self._is_derby:
            return self._derby_has_table(name)
        with self._connection() as connection:
            catalog = connection.getMetaData()
            namespace, name = _normalize_identifier_case(
                catalog, self.namespace
            ), _normalize_identifier_case(catalog, name)
            tables = catalog.getTables(None, namespace, name, None)
            return _has_exact_match(
                tables, {"TABLE_SCHEM": namespace, "TABLE_NAME": name}
            )

    def create_namespace(self) -> None:
        """Create the schema if it does not exist."""
        with self._connection() as connection:
            catalog = connection.getMetaData()
            namespace = _normalize_identifier_case(catalog, self.namespace)
            exists = _has_exact_match(
                catalog.getSchemas(None, namespace), {"TABLE_SCHEM": namespace}
            )
        if not exists:
            self.execute(f"CREATE SCHEMA {self.namespace}")

    def storable(self, rows: DataFrame) -> DataFrame:
        """Replace unsupported values: NaN becomes NULL in Derby, and U+0000 becomes U+FFFD in other databases."""
        if self._is_derby:
            replacements = {
                name: nan_as_null(identifier(name))
                for name, dtype in rows.dtypes
                if dtype == "double"
            }
        else:
            string_columns = (name for name, dtype in rows.dtypes if dtype == "string")
            replacements = {
                name: rf"replace({identifier(name)}, chr(0), '\uFFFD')"
                for name in string_columns
            }
        return project(rows, passthrough_columns(rows.columns) | replacements)

    def unstorable(self, schema: StructType) -> dict[str, str]:
        """Return per-column predicates for timestamps outside years 1-9999 and, except in Derby, text with U+0000."""
        # Timestamps are sent to the database in the JVM's time zone, which shifts the valid range.
        margin_seconds = (
            0
            if self.spark._jvm.java.util.TimeZone.getDefault().getRawOffset() == 0
            else 86_400
        )
        valid_range = f"BETWEEN {_FIRST_SECOND + margin_seconds} AND {_LAST_SECOND - margin_seconds}"
        predicates = {}
        for field in schema:
            if isinstance(field.dataType, TimestampType):
                predicates[field.name] = (
                    f"unix_seconds({identifier(field.name)}) NOT {valid_range}"
                )
            elif isinstance(field.dataType, StringType) and not self._is_derby:
                predicates[field.name] = f"contains({identifier(field.name)}, chr(0))"
        return predicates

    def text_type(self, max_length: int) -> str:
        """Return a VARCHAR type for `max_length` code points. Derby counts UTF-16 units, up to two per code point."""
        return f"VARCHAR({2 * max_length if self._is_derby else max_length})"

    def rename_statement(self, name: str, new_name: str) -> str:
        if self._is_derby:
            return f"RENAME TABLE {self.namespace}.{name} TO {new_name}"
        return f"ALTER TABLE {self.namespace}.{name} RENAME TO {new_name}"

    def _derby_has_table(self, name: str) -> bool:
        """Find the table by index lookup. Derby's JDBC catalog search blocks on locks held by other schemas' jobs."""
        found = self.number(
            "SELECT 1 FROM --DERBY-PROPERTIES joinOrder=FIXED\n"
            "SYS.SYSSCHEMAS s --DERBY-PROPERTIES index=SYSSCHEMAS_INDEX1\n"
            ", SYS.SYSTABLES t --DERBY-PROPERTIES index=SYSTABLES_INDEX1, joinStrategy=NESTEDLOOP\n"
            f"WHERE s.SCHEMANAME = {_quote_literal(self.namespace.upper())}"
            f" AND t.TABLENAME = {_quote_literal(name.upper())} AND t.SCHEMAID = s.SCHEMAID"
        )
        return found is not None

    @contextmanager
    def _connection(self) -> Iterator:
        """Yield a JDBC connection and roll back any uncommitted changes on exit."""
        java = self.spark._jvm.java
        properties = java.util.Properties()
        for key, value in self.properties.items():
            properties.setProperty(key, value)
        connection = java.sql.DriverManager.getConnection(self.url, properties)
        try:
            connection.setAutoCommit(False)
            yield connection
        finally:
            connection.rollback()
            connection.close()


def _normalize_identifier_case(catalog, name: str) -> str:
    return name.upper() if catalog.storesUpperCaseIdentifiers() else name.lower()


def _has_exact_match(result_set, expected: Mapping[str, str]) -> bool:
    """Check the results for an exact match, since catalog searches treat an underscore as a wildcard."""
    while result_set.next():
        if all(
            result_set.getString(column) == value for column, value in expected.items()
        ):
            return True
    return False


class DatabaseTable(Table):
    """A JDBC table read in ranges of the integer `partition_column`, with indexes on it and on timestamp columns."""

    def __init__(self, database: Database, name: str, partition_column: str | None):
        self.database = database
        self.name = _validate_identifier(name)
        self.split_by = partition_column and _validate_identifier(partition_column)
        self.full_name = f"{database.namespace}.{name}"

    def exists(self) -> bool:
        return self.database.has_table(self.name)

    def create(self, schema: StructType) -> None:
        """Create the table if it does not exist, applying any `primary_key` and `max_length` column metadata."""
        if self.exists():
            return
        varchar_fields = (f for f in schema if "max_length" in f.metadata)
        types = ", ".join(
            f"{f.name} {self.database.text_type(f.metadata['max_length'])}"
            for f in varchar_fields
        )
        typed_nulls = (
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        empty_df = self.database.spark.range(0).selectExpr(*typed_nulls)
        with self._draft(
            empty_df, {"createTableColumnTypes": types} if types else None
        ) as staging:
            self.database.execute(*self._adoption_of(staging, schema, with_key=True))

    def unstorable(self, schema: StructType) -> dict[str, str]:
        return self.database.unstorable(schema)

    def read(self) -> DataFrame:
        """Read the table in roughly equal partitions, one per connection. Filters and projections are pushed down."""
        database = self.database
        column = f'"{self.split_by}"'
        if not self.split_by:
            return database.scan(self.full_name)
        partition_size = -(
            -database.number(f"SELECT COUNT(*) FROM {self.full_name}")
            // database.connections
        )
        bounds = []
        tail_predicate = f"{column} IS NOT NULL"
        # Each query resumes from the previous bound, so the index is scanned only once overall.
        while partition_size and len(bounds) < database.connections - 1:
            query = f"SELECT {column} FROM {self.full_name} WHERE {tail_predicate} ORDER BY {column}"
            if (
                bound := database.number(
                    f"{query} OFFSET {partition_size - 1} ROWS FETCH FIRST 1 ROW ONLY"
                )
            ) is None:
                break
            bounds.append(bound)
            tail_predicate = f"{column} > {bound}"
        inner_ranges = [
            f"{column} > {low} AND {column} <= {high}" for low, high in pairwise(bounds)
        ]
        predicates = (
            [
                f"{column} IS NULL OR {column} <= {bounds[0]}",
                *inner_ranges,
                tail_predicate,
            ]
            if bounds
            else []
        )
        return database.scan(self.full_name, predicates)

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        if batch and self.holds(batch):
            return
        with self._draft(rows) as staging:
            if self.exists():
                columns = ", ".join(
                    '"' + name.replace('"', '""') + '"' for name in rows.columns
                )
                statements = [
                    f"INSERT INTO {self.full_name} ({columns}) SELECT {columns} FROM {staging.full_name}"
                ]
            else:
                statements = self._adoption_of(staging, rows.schema)
            self.database.execute(
                *statements, *(self._ledger_entry(batch) if batch else [])
            )

    def holds(self, batch: Batch) -> bool:
        if not self.database.has_table(_BATCH_LOG_TABLE):
            return False
        log_table = f"{self.database.namespace}.{_BATCH_LOG_TABLE}"
        last_batch_number = self.database.number(
            f"SELECT batch_no FROM {log_table} WHERE {self._ledger_key(batch)}"
        )
        return last_batch_number is not None and last_batch_number >= batch.number

    def replace(self, rows: DataFrame) -> None:
        with self._draft(rows) as staging:
            drop_statements = [f"DROP TABLE {self.full_name}"] if self.exists() else []
            self.database.execute(
                *drop_statements, *self._adoption_of(staging, rows.schema)
            )

    def highest(self, column: str) -> int | datetime | None:
        """Return the column's maximum, computed in the database so that only the result is transferred."""
        if not self.exists():
            return None
        max_df = self.database.query(
            f'SELECT MAX("{_validate_identifier(column)}") AS high FROM {self.full_name}'
        )
        return collect_single_row(max_df)[0]

    @contextmanager
    def _draft(
        self, rows: DataFrame, options: Mapping[str, str] | None = None
    ) -> Iterator[DatabaseTable]:
        """Yield a staging table with each row loaded exactly once. It is dropped on exit unless it was promoted."""
        database = self.database
        database.create_namespace()
        # Without a checkpoint, the writer would coalesce upstream work to its few connections and count() rerun it.
        rows = materialize(database.storable(rows))
        expected_count = rows.count()
        options = {
            "batchsize": _JDBC_BATCH_SIZE,
            "numPartitions": str(database.connections),
            **(options or {}),
        }
        for _ in range(_MAX_LOAD_ATTEMPTS):
            staging = database.table(f"draft_{uuid.uuid4().hex}", self.split_by)
            try:
                rows.write.jdbc(
                    database.url,
                    staging.full_name,
                    properties=options | database.properties,
                )
                if (
                    database.number(f"SELECT COUNT(*) FROM {staging.full_name}")
                    == expected_count
                ):
                    yield staging
                    return
            finally:
                if staging.exists():
                    database.execute(f"DROP TABLE {staging.full_name}")
        raise RuntimeError(f"Could not load the rows for {self.full_name} exactly once")

    def _adoption_of(
        self, staging: DatabaseTable, schema: StructType, with_key: bool = False
    ) -> list[str]:
        """Build the statements that promote a staging table: add its key and indexes, then rename it to this table."""
        statements = []
        for position, field in enumerate(schema):
            if with_key and field.metadata.get("primary_key"):
                statements.append(
                    f'ALTER TABLE {staging.full_name} ALTER COLUMN "{field.name}" SET NOT NULL'
                )
                statements.append(
                    f'ALTER TABLE {staging.full_name} ADD PRIMARY KEY ("{field.name}")'
                )
            elif field.name == self.split_by or isinstance(
                field.dataType, TimestampType
            ):
                index_name = staging.name.replace("draft", f"index{position}")
                statements.append(
                    f'CREATE INDEX {index_name} ON {staging.full_name} ("{field.name}")'
                )
        return [*statements, self.database.rename_statement(staging.name, self.name)]

    def _ledger_entry(self, batch: Batch) -> list[str]:
        """Build the statements that log the batch as committed, to run in the transaction that writes its rows."""
        log_table = f"{self.database.namespace}.{_BATCH_LOG_TABLE}"
        create_sql = f"CREATE TABLE {log_table} (table_name VARCHAR(128), stream_id VARCHAR(128), batch_no BIGINT)"
        return [
            *([] if self.database.has_table(_BATCH_LOG_TABLE) else [create_sql]),
            f"DELETE FROM {log_table} WHERE {self._ledger_key(batch)}",
            f"INSERT INTO {log_table} VALUES ('{self.name}', {_quote_literal(batch.stream_id)}, {batch.number:d})",
        ]

    def _ledger_key(self, batch: Batch) -> str:
        return f"table_name = '{self.name}' AND stream_id = {_quote_literal(batch.stream_id)}"


def _quote_literal(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"
