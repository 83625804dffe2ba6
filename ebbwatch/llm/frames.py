"""Helpers for running vectorized code on executors and passing input columns through an operator.

Operators preserve all input columns, regardless of their names. An output column replaces an
input column of the same name.
"""

from __future__ import annotations

import io
import math
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    concat,
    lit,
    lpad,
    make_valid_utf8,
    pmod,
    struct,
    unhex,
    xxhash64,
)
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

import ebbwatch
from ebbwatch.functions.quoting import identifier
from ebbwatch.operators.columns import content_hash
from ebbwatch.session import new_temp_path, shuffle_partitions
from ebbwatch.sources.files import HadoopPath

ROW_STRUCT = "row"

# Vectorized code uses about 30x the size of its input text in memory, so texts are sliced to this many bytes.
SLICE_BYTES = 3 * 2**20
# Per-row overhead in addition to the text.
ROW_BYTES = 32
# Maximum number of groups per task, assuming a few megabytes per group.
_GROUPS_PER_TASK = 32


def column(name: str) -> Column:
    return col(identifier(name))


def text_column(name: str) -> Column:
    """Cast the column to string, replacing invalid UTF-8 sequences with U+FFFD."""
    return make_valid_utf8(column(name).cast("string"))


def compute_digest(*values: Column) -> Column:
    """Return a 16-byte hash of the values."""
    hex_hashes = (lpad(F.hex(xxhash64(lit(seed), *values)), 16, "0") for seed in (1, 2))
    return unhex(concat(*hex_hashes))


def in_hash_sample(rows: DataFrame, fraction: Column | float) -> Column:
    """Return a predicate that deterministically samples about `fraction` of the rows, regardless of partitioning."""
    return pmod(content_hash(rows), 2**48) < fraction * 2.0**48


def nest_columns(rows: DataFrame, **extra_cols: Column) -> DataFrame:
    """Nest all input columns under ROW_STRUCT so that `extra_cols` can be added without name collisions."""
    return rows.select(
        struct("*").alias(ROW_STRUCT),
        *(value.alias(name) for name, value in extra_cols.items()),
    )


def unnest_columns(nested: DataFrame, output_cols: Sequence[str]) -> DataFrame:
    """Expand ROW_STRUCT into top-level columns, followed by `output_cols`, which replace any of the same name."""
    passthrough_cols = [
        name
        for name in nested.schema[ROW_STRUCT].dataType.names
        if name.lower() not in output_cols
    ]
    return nested.select(
        *(col(ROW_STRUCT)[name].alias(name) for name in passthrough_cols), *output_cols
    )


def repartition_evenly(rows: DataFrame, key: str, num_groups: int) -> DataFrame:
    """Distribute groups evenly across partitions by their integer ID `key`; hash partitioning would cause skew."""
    num_partitions = max(
        shuffle_partitions(rows.sparkSession), math.ceil(num_groups / _GROUPS_PER_TASK)
    )
    return rows.repartitionById(min(num_partitions, num_groups), key)


class OutputSchema:
    """Output schema of an Arrow task. Create it before starting the tasks, as it ships this package to the executors."""

    def __init__(self, spark: SparkSession, columns: str):
        _ship_package(spark.sparkContext)
        self.schema = StructType.fromDDL(columns)
        self._arrow = to_arrow_schema(self.schema)

    def batch(self, *columns: Sequence) -> pa.RecordBatch:
        contiguous = (
            values.combine_chunks() if isinstance(values, pa.ChunkedArray) else values
            for values in columns
        )
        arrays = [
            pa.array(values, field.type)
            for values, field in zip(contiguous, self._arrow, strict=True)
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=self._arrow)

    def table(self, *columns: Sequence) -> pa.Table:
        return pa.Table.from_batches([self.batch(*columns)])


def slice_by_bytes(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[np.ndarray]:
    """Group row indices by text length into slices of about `slice_bytes`, without splitting any text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + ROW_BYTES
    order = np.argsort(-sizes, kind="stable")
    byte_offsets = np.cumsum(sizes[order]) - sizes[order]
    return np.split(order, np.flatnonzero(np.diff(byte_offsets // slice_bytes)) + 1)


def map_batches(
    rows: DataFrame,
    columns: str,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Sequence]],
) -> DataFrame:
    """Apply `func` to each partition's Arrow batches. `columns` is the output schema as a DDL string."""
    output = OutputSchema(rows.sparkSession, columns)
    return rows.mapInArrow(
        lambda batches: (output.batch(*values) for values in func(batches)),
        output.schema,
    )


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    columns: str,
    func: Callable[[pa.Table], Sequence],
) -> DataFrame:
    """Apply `func` to each group as an Arrow table. The caller must keep groups small enough to fit in memory."""
    output = OutputSchema(rows.sparkSession, columns)
    return rows.groupBy(*keys).applyInArrow(
        lambda group: output.table(*func(group)), output.schema
    )


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    columns: str,
    func: Callable[[pa.Table, pa.Table], Sequence],
) -> DataFrame:
    """Like `map_groups`, but for two DataFrames cogrouped on `keys`."""
    output = OutputSchema(left.sparkSession, columns)
    cogrouped = left.groupBy(*keys).cogroup(right.groupBy(*keys))
    return cogrouped.applyInArrow(
        lambda left_group, right_group: output.table(*func(left_group, right_group)),
        output.schema,
    )


def add_text_columns(
    rows: DataFrame,
    text_col: str,
    columns: str,
    func: Callable[[pa.Array], Sequence],
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that `func` computes from slices of `text_col`, without a shuffle."""
    output = OutputSchema(rows.sparkSession, columns)

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        slices = slice_by_bytes(texts, slice_bytes)
        results = [
            output.batch(*func(texts.take(indices))).to_struct_array()
            for indices in slices
        ]
        return pa.concat_arrays(results).take(np.argsort(np.concatenate(slices)))

    # Mark the UDF as nondeterministic so that Spark does not re-evaluate it for a filter on its result.
    nested = nest_columns(
        rows,
        result=arrow_udf(apply_in_slices, output.schema).asNondeterministic()(
            text_column(text_col)
        ),
    )
    return unnest_columns(nested.select(ROW_STRUCT, "result.*"), output.schema.names)


@cache
def _ship_package(context: SparkContext) -> None:
    root = Path(ebbwatch.__file__).parent
    if not root.is_dir():
        # The package was loaded from an archive, which spark-submit has already distributed.
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for source in root.rglob("*.py"):
            archive.writestr(
                source.relative_to(root.parent).as_posix(), source.read_bytes()
            )
    spark = SparkSession.active()
    archive_path = HadoopPath(spark, f"{new_temp_path(spark, 'code')}.zip")
    archive_path.write_bytes(buffer.getvalue())
    context.addPyFile(str(archive_path))
