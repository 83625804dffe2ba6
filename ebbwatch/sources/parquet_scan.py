"""Helpers for streaming Parquet files and repartitioning small scans for parallelism."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ebbwatch.sources.files import HadoopPath

# Approximate input size per core for each streaming micro-batch.
_BATCH_BYTES_PER_CORE = 128 * 2**20
# Partitions smaller than this are not worth the task overhead.
_MIN_PARTITION_BYTES = 256 * 2**10


def stream_parquet(spark: SparkSession, pattern: str, schema: StructType) -> DataFrame:
    """Stream existing and new files matching the pattern, oldest first, in size-limited micro-batches."""
    max_bytes = spark.sparkContext.defaultParallelism * _BATCH_BYTES_PER_CORE
    return (
        spark.readStream.schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
        .parquet(pattern)
    )


def file_count(df: DataFrame) -> int:
    """Return the number of input files in a batch scan, without fetching their names."""
    return len(df._jdf.inputFiles())


def repartition_scan(df: DataFrame, batch_df: DataFrame | None = None) -> DataFrame:
    """Repartition a scan if its files have too few row groups to use the available cores.

    Each row group is read by one task, so this pays off before expensive per-row work. A large table has
    enough row groups and is never shuffled. For a stream, pass a batch scan of the same files as `batch_df`.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    listing_df = df if batch_df is None else batch_df
    if 2 * file_count(listing_df) > num_cores:
        return df
    files = [HadoopPath.of_uri(df.sparkSession, uri) for uri in listing_df.inputFiles()]
    num_partitions = min(
        num_cores, sum(file.size() for file in files) // _MIN_PARTITION_BYTES
    )
    if num_partitions <= 2 * len(files) or num_partitions <= 2 * sum(
        file.row_groups() for file in files
    ):
        return df
    return df.repartition(num_partitions, "_metadata.file_name", "_metadata.row_index")
