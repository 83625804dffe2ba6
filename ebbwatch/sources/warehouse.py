"""Storage locations for job inputs and outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch import schema
from ebbwatch.session import new_temp_path
from ebbwatch.sources.parquet_scan import repartition_scan, stream_parquet
from ebbwatch.sources.parquet_table import ParquetTable

INPUT_SCHEMAS = {
    "raw_events": schema.EVENT_SCHEMA,
    "event_messages": schema.MESSAGE_SCHEMA,
    "customer_snapshot": schema.CUSTOMER_CELL_SCHEMA,
    "snapshot_files": schema.CUSTOMER_FILE_SCHEMA,
    "event_features": schema.FEATURE_SCHEMA,
    "event_predictions": schema.PREDICTION_SCHEMA,
    "forest_nodes": schema.NODE_SCHEMA,
    "scaler_constants": schema.SCALER_SCHEMA,
}


class Dataset:
    """A read-only directory of input tables, each stored as a `<name>.parquet` file or directory."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def read(self, name: str, spread: bool = False) -> DataFrame:
        """Read the table with its declared schema. Set `spread` to repartition before expensive per-row work."""
        scan = self.spark.read.schema(INPUT_SCHEMAS[name]).parquet(self.path(name))
        return repartition_scan(scan) if spread else scan

    def stream(self, name: str, spread: bool = False) -> DataFrame:
        """Read the table as a stream."""
        # A literal path must be a directory; a glob pattern also matches a single file.
        scan = stream_parquet(
            self.spark, f"{self.folder}/{name}[.]parquet", INPUT_SCHEMAS[name]
        )
        return repartition_scan(scan, self.read(name)) if spread else scan


class Warehouse:
    """A namespace directory containing the tables, streaming checkpoints and models for a set of jobs."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Return an empty temporary warehouse in the cluster's shared directory."""
        return cls(spark, new_temp_path(spark, "warehouse"))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def table(self, name: str) -> ParquetTable:
        return ParquetTable(self.spark, self.path(name))

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for the stream's offsets and state."""
        return self.path(f"checkpoints/{stream_name}")

    def copy_of(self, dataset: Dataset, name: str) -> ParquetTable:
        """Return a shallow clone of an input table. Writes to the clone leave the input unchanged."""
        table = self.table(name)
        table.create(INPUT_SCHEMAS[name], starting_with=dataset.path(name))
        return table
