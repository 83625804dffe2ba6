"""Readers and writers for customer CSV files."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import regexp_extract

from ebbwatch.functions.quoting import identifier
from ebbwatch.operators.columns import project
from ebbwatch.operators.customers import split_csv_files
from ebbwatch.schema import CUSTOMER_FIELDS
from ebbwatch.sources.files import HadoopPath


def read_whole_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively read the `content` and `file_name` of each file in a directory.

    Each file is read whole by a single task, which suits exports of up to a few hundred megabytes.
    """
    files_df = spark.read.schema("value string").text(
        input_dir, wholetext=True, recursiveFileLookup=True
    )
    return files_df.selectExpr("value AS content", "_metadata.file_path AS file_name")


def read_customer_folder(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse a directory of CSV files, each with its own header, into records with their source `file_name`."""
    return split_csv_files(read_whole_files(spark, input_dir))


def read_customer_csv(
    spark: SparkSession, path: str, line_breaks_in_cells: bool = True
) -> DataFrame:
    """Read CSV files of any size that share a header into string columns, matched by name.

    A file with a different header fails the job. With `line_breaks_in_cells` disabled, Spark can split
    a large file across tasks.
    """
    raw_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        escape='"',
        multiLine=line_breaks_in_cells,
    )
    headers = {name.removeprefix("\ufeff"): identifier(name) for name in raw_df.columns}
    return project(
        raw_df,
        {
            f.name: headers.get(f.display_name, "CAST(NULL AS STRING)")
            for f in CUSTOMER_FIELDS
        },
    )


def unpack_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Write each `content` value from the executors to a file in a new directory, then read the files back.

    File names start with the `file_id`. Writes are atomic, and a retried task just overwrites its files.
    """
    output_path = HadoopPath(files_df.sparkSession, output_dir)
    output_path.create_folder()
    uri = quote(str(output_path), safe=":/@")

    def write_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for batch in batches:
            for name, content in zip(
                batch["name"].to_pylist(), batch["content"].fill_null("")
            ):
                temp_path = f"{root}/.{uuid.uuid4().hex}"
                with fs.open_output_stream(temp_path) as file:
                    file.write(content.as_buffer())
                fs.move(temp_path, f"{root}/{name}.csv")
            yield batch.select(["name"])

    # The suffix keeps file names unique when a file_id is duplicated.
    name = "concat(coalesce(string(file_id), 'none'), '_', monotonically_increasing_id()) AS name"
    files_df.selectExpr(name, "content").mapInArrow(
        write_files, "name string"
    ).write.format("noop").mode("append").save()
    file_id = (
        regexp_extract("file_name", r"/(-?\d+)_\d+\.csv$", 1)
        .try_cast("long")
        .alias("file_id")
    )
    return read_whole_files(files_df.sparkSession, output_dir).select(
        file_id, "file_name", "content"
    )
