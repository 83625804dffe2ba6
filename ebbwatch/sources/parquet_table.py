"""Parquet-backed tables with atomic append, overwrite and merge.

Spark's overwrite mode deletes a directory before writing the new files, and its append mode can fail
partway. Here each write goes to a staging directory, then one rename commits it as the next version:

    features/00000001/appended/part-*.parquet
    features/00000002/rewritten/part-*.parquet
    features/00000002/contents.json

The latest `contents.json` is the manifest of the table's data paths. It records a run of insert-only
writes by its first version, so the cost of such a write does not grow with the table's history. Like
Spark's streaming checkpoints, this needs a file system with atomic renames. Nothing is ever deleted.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType, TimestampType

from ebbwatch.functions.quoting import identifier
from ebbwatch.functions.times import from_unix_micros
from ebbwatch.operators.joins import filter_by_keys
from ebbwatch.operators.ordering import PART_COLUMN, assign_global_row_numbers
from ebbwatch.session import materialize
from ebbwatch.sources.files import HadoopPath, path_of_uri
from ebbwatch.sources.parquet_scan import file_count, repartition_scan, stream_parquet
from ebbwatch.sources.table import Batch, Table

_APPENDED = "appended"
_REWRITTEN = "rewritten"
_CONTENTS = "contents.json"

# Numbering rows by file broadcasts every file path to the executors, about 50 MB at this limit.
_MAX_NUMBERED_FILES = 250_000


@dataclass(frozen=True)
class _TableSnapshot:
    """Metadata for one table version. Version 0 means the table does not exist yet."""

    version: int = 0
    schema: dict | None = None
    paths: Sequence[str] = ()
    # In addition to `paths`, the table includes the `run_kind` subdirectory of every version from `run_start` on.
    run_kind: str | None = None
    run_start: int = 0
    partition_by: Sequence[str] = ()
    last_batches: dict[str, int] = field(default_factory=dict)
    # High-water mark per column: (version, maximum at that version). All later writes were appends.
    marks: dict[str, Sequence] = field(default_factory=dict)

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    def holds(self, batch: Batch | None) -> bool:
        return batch is not None and batch.number <= self.last_batches.get(
            batch.stream_id, -1
        )

    def changed(self, **fields: object) -> _TableSnapshot:
        return replace(self, **fields)

    def including(self, batch: Batch | None) -> _TableSnapshot:
        return (
            self.changed(
                last_batches=self.last_batches | {batch.stream_id: batch.number}
            )
            if batch
            else self
        )


class ParquetTable(Table):
    """A versioned Parquet table stored in a directory. The parent directory is its namespace."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)
        self._marks: dict[str, tuple[int, int | None]] = {}
        self._version = 0

    @property
    def version(self) -> int:
        """The number of commits so far. The directory is listed again only if the cached version is stale."""
        if (
            not self._folder(self._version).exists()
            or self._folder(self._version + 1).exists()
        ):
            self._version = self.root.highest_number()
        return self._version

    def exists(self) -> bool:
        return self.version > 0

    def create(self, schema: StructType, starting_with: str | None = None) -> None:
        """Create the namespace directory and a table with the given schema if they do not exist.

        With `starting_with`, the table starts as a shallow clone of that Parquet path. It references
        the source files, and later writes never modify them.
        """
        if not self.exists():
            paths = (
                [str(HadoopPath(self.spark, starting_with))] if starting_with else []
            )
            self._commit(_TableSnapshot(schema=schema.jsonValue(), paths=paths))

    def read(self) -> DataFrame:
        snapshot = self._existing()
        return self._scan(snapshot, self._paths(snapshot))

    def read_written_since(self, version: int) -> DataFrame:
        """Return the current rows that were written after the given version."""
        snapshot = self._existing()
        return self._scan(snapshot, self._paths_since(snapshot, version))

    def read_numbered(self, name: str, start: int = 0) -> tuple[DataFrame, int]:
        """Number the rows by their index within each file, avoiding a sort or a copy."""
        scan = self.read()
        if not 0 < file_count(scan) <= _MAX_NUMBERED_FILES:
            return super().read_numbered(name, start)
        row_counts = dict(scan.groupBy("_metadata.file_path").count().collect())
        position_exprs = (
            f"_metadata.file_path AS {PART_COLUMN}",
            f"_metadata.row_index AS {name}",
        )
        indexed_df = repartition_scan(scan).selectExpr("*", *position_exprs)
        return assign_global_row_numbers(indexed_df, row_counts, name, start), sum(
            row_counts.values()
        )

    def highest(self, column: str) -> int | datetime | None:
        """Return the column maximum. The next append persists it, so a scheduled job scans only its last append."""
        snapshot = self._contents()
        if snapshot.version == 0:
            return None
        version, saved_max = snapshot.marks.get(column, (0, None))
        new_df = self._scan(
            snapshot,
            self._paths_since(snapshot, version) if version else self._paths(snapshot),
        )
        is_timestamp = isinstance(snapshot.columns[column].dataType, TimestampType)
        new_max = new_df.selectExpr(
            f"unix_micros(max({column}))" if is_timestamp else f"max({column})"
        ).first()[0]
        max_value = max({saved_max, new_max} - {None}, default=None)
        self._marks[column] = snapshot.version, max_value
        return from_unix_micros(max_value) if is_timestamp else max_value

    def stream(self) -> DataFrame:
        """Stream every appended row exactly once, as soon as its write is committed."""
        return stream_parquet(
            self.spark, f"{self.root}/[0-9]*/{_APPENDED}", self._existing().columns
        )

    def append(self, rows: DataFrame, batch: Batch | None = None) -> None:
        snapshot = self._contents(rows.schema)
        if not snapshot.holds(batch):
            current_marks = {
                column: mark
                for column, mark in self._marks.items()
                if mark[0] == snapshot.version
            }
            snapshot = snapshot.changed(marks=snapshot.marks | current_marks)
            self._commit(
                snapshot.including(batch), self._conformed(rows, snapshot), _APPENDED
            )

    def holds(self, batch: Batch) -> bool:
        return self._contents().holds(batch)

    def replace(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> None:
        """Overwrite the table. `partition_by` writes one directory per value and disables append and merge."""
        empty_snapshot = self._contents().changed(paths=(), run_kind=None, marks={})
        self._commit(
            empty_snapshot.changed(
                schema=rows.schema.jsonValue(), partition_by=partition_by
            ),
            rows,
        )

    def merge(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Upsert rows with unique keys, rewriting only the files that contain a matching key.

        `combine` takes the rows of those files and the new rows, and returns the replacement rows.
        The new rows are computed once. Output files are range-partitioned by key, so later merges of
        nearby keys touch few files.
        """
        snapshot = self._contents(rows.schema)
        if snapshot.holds(batch):
            return
        rows = materialize(self._conformed(rows, snapshot))
        if self._paths(snapshot) and (
            matched_files := self._files_with_keys(snapshot, rows, keys)
        ):
            rows = self._conformed(
                combine(self._scan(snapshot, sorted(matched_files)), rows), snapshot
            )
            snapshot = snapshot.changed(
                paths=self._paths_without(snapshot, matched_files),
                run_kind=None,
                marks={},
            )
        self._commit(snapshot.including(batch), rows.orderBy(*keys))

    def register(self, namespace: str, name: str) -> None:
        """Register the current snapshot as a view in Spark's catalog, for dashboards and other SQL clients."""
        paths = self._paths(self._existing())
        prefix = f"{self.root}/"
        subpaths = ",".join(
            path.removeprefix(prefix) for path in paths if path.startswith(prefix)
        )
        patterns = [path for path in paths if not path.startswith(prefix)] + (
            [f"{prefix}{{{subpaths}}}"] if subpaths else []
        )
        scans = " UNION ALL ".join(
            f"SELECT * FROM parquet.{identifier(pattern)}" for pattern in patterns
        )
        self.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {identifier(namespace)}")
        self.spark.sql(
            f"CREATE OR REPLACE VIEW {identifier(namespace)}.{identifier(name)} AS {scans}"
        )

    def superseded_folders(self) -> list[str]:
        """List the version directories that the current snapshot no longer references, for a retention job."""
        snapshot = self._contents()
        live_versions = set(self._versions_of(self._paths(snapshot)))
        return [
            str(self._folder(version))
            for version in range(1, snapshot.version)
            if version not in live_versions
        ]

    def _folder(self, version: int) -> HadoopPath:
        return self.root / f"{version:08d}"

    def _versions_of(self, paths: Sequence[str]) -> list[int]:
        """Return the version that wrote each path, or 0 for the path the table was cloned from."""
        prefix = f"{self.root}/"
        return [
            (
                int(path.removeprefix(prefix).partition("/")[0])
                if path.startswith(prefix)
                else 0
            )
            for path in paths
        ]

    def _paths(self, snapshot: _TableSnapshot) -> list[str]:
        return self._paths_since(snapshot, -1)

    def _paths_since(self, snapshot: _TableSnapshot, version: int) -> list[str]:
        root = str(self.root)
        explicit_paths = [
            path
            for path, v in zip(snapshot.paths, self._versions_of(snapshot.paths))
            if v > version
        ]
        run_versions = (
            range(max(snapshot.run_start, version + 1), snapshot.version + 1)
            if snapshot.run_kind
            else ()
        )
        return explicit_paths + [
            f"{root}/{v:08d}/{snapshot.run_kind}" for v in run_versions
        ]

    def _contents(self, schema_if_new: StructType | None = None) -> _TableSnapshot:
        if version := self.version:
            return _TableSnapshot(
                **json.loads((self._folder(version) / _CONTENTS).read_text())
            )
        return _TableSnapshot(
            schema=schema_if_new.jsonValue() if schema_if_new else None
        )

    def _existing(self) -> _TableSnapshot:
        snapshot = self._contents()
        if snapshot.version == 0:
            raise FileNotFoundError(f"There is no table at {self.root}")
        return snapshot

    def _scan(self, snapshot: _TableSnapshot, paths: Sequence[str]) -> DataFrame:
        return self.spark.read.schema(snapshot.columns).parquet(*paths)

    def _conformed(self, rows: DataFrame, snapshot: _TableSnapshot) -> DataFrame:
        """Reorder columns to match the table. Raises on a schema mismatch or a partitioned table."""
        if snapshot.partition_by:
            raise ValueError(
                f"The table at {self.root} is partitioned and can only be replaced"
            )
        expected = [
            (column.name, column.dataType.simpleString()) for column in snapshot.columns
        ]
        if mismatches := sorted(set(expected) ^ set(rows.dtypes)):
            raise ValueError(
                f"The rows do not fit the table at {self.root}; they differ in {mismatches}"
            )
        return (
            rows
            if expected == rows.dtypes
            else rows.select(*(identifier(name) for name, _ in expected))
        )

    def _files_with_keys(
        self, snapshot: _TableSnapshot, rows: DataFrame, keys: Sequence[str]
    ) -> set[str]:
        key_locations = self._scan(snapshot, self._paths(snapshot)).select(
            *keys, "_metadata.file_path"
        )
        files = (
            filter_by_keys(key_locations, rows.select(*keys))
            .select("file_path")
            .distinct()
        )
        return {path_of_uri(row.file_path) for row in files.collect()}

    def _paths_without(self, snapshot: _TableSnapshot, files: set[str]) -> list[str]:
        """Return the table's paths excluding `files`, expanding affected directories to their remaining files."""
        paths = self._paths(snapshot)
        affected_paths = (
            files | {file.rpartition("/")[0] for file in files}
        ).intersection(paths)
        input_files = set(
            map(path_of_uri, self._scan(snapshot, sorted(affected_paths)).inputFiles())
        )
        if not files <= input_files:
            raise ValueError(
                f"The table at {self.root} has files in subfolders and can only be replaced"
            )
        return [path for path in paths if path not in affected_paths] + sorted(
            input_files - files
        )

    def _commit(
        self,
        snapshot: _TableSnapshot,
        rows: DataFrame | None = None,
        kind: str = _REWRITTEN,
    ) -> None:
        """Commit the snapshot and any rows as the next version. Raises if a concurrent writer committed first."""
        staging_dir = self.root / f"drafts/{uuid.uuid4().hex}"
        version_dir = self._folder(snapshot.version + 1)
        if rows is not None:
            rows.write.parquet(
                f"{staging_dir}/{kind}", partitionBy=list(snapshot.partition_by)
            )
            if kind != snapshot.run_kind:
                snapshot = snapshot.changed(
                    paths=self._paths(snapshot),
                    run_kind=kind,
                    run_start=snapshot.version + 1,
                )
        (staging_dir / _CONTENTS).write_text(
            json.dumps(asdict(snapshot.changed(version=snapshot.version + 1)))
        )
        staging_dir.rename(version_dir)
        self._version = snapshot.version + 1
