"""Deterministic shuffling and sharding using only native Spark expressions.

Rows are numbered in key order, and a seeded Feistel network permutes the row numbers. A row's shard
and slot are derived from its row number, the row count and the seed, so any program can reproduce them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from ebbwatch.llm.frames import ROW_STRUCT, column, nest_columns, unnest_columns
from ebbwatch.operators.columns import content_hash
from ebbwatch.operators.ordering import (
    PART_COLUMN,
    ROW_INDEX_BITS,
    assign_global_row_numbers,
)
from ebbwatch.session import stored

ROUNDS = 8


def permute(index: Column, count: int, seed: int) -> Column:
    """Map `index` through a seeded pseudorandom permutation of [0, count)."""
    high = math.isqrt(max(count, 1) - 1) + 1
    low = -(-max(count, 1) // high)
    seed_value, high_size, low_size = (
        lit(value).cast("long") for value in (seed, high, low)
    )

    def feistel_round(value: Column, round_number: Column) -> Column:
        left = call_function("div", value, low_size)
        right = value % low_size
        return (
            right * high_size
            + (left + pmod(xxhash64(seed_value, round_number, right), high_size))
            % high_size
        )

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(ROUNDS)), value, feistel_round)

    def cycle_walk(value: Column, _: Column) -> Column:
        return when(value < count, value).otherwise(encrypt(value))

    # The network permutes high * low values. Cycle walking visits each out-of-range value at most once.
    steps = array_repeat(lit(0), high * low - count)
    encrypted = encrypt(index.cast("long"))
    return when(encrypted < count, encrypted).otherwise(
        aggregate(steps, encrypted, cycle_walk)
    )


def assign_shards(
    df: DataFrame, num_shards: int, key_cols: Sequence[str] = ("doc_id",), seed: int = 0
) -> DataFrame:
    """Add `row_number`, `shard` and `slot`. Shard sizes differ by at most one row, and slots are contiguous.

    The result is independent of input partitioning. Null keys sort first, ties are broken by a hash of the
    whole row, and duplicate rows each get their own slot. Texts pass through unchanged, so they may be null,
    empty or long. Empty input gives empty output, and existing output columns are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    # Identical rows are interchangeable. The source partition id only spreads them across ranges to avoid skew.
    ordered = nest_columns(
        df,
        key=struct(*map(column, key_cols)),
        content=content_hash(df),
        origin=spark_partition_id(),
    ).orderBy("key", "content", "origin")
    indexed = stored(
        ordered.select(ROW_STRUCT, monotonically_increasing_id().alias("place"))
    )
    indexed = indexed.withColumns(
        {
            PART_COLUMN: shiftright("place", ROW_INDEX_BITS),
            "row_number": col("place") % 2**ROW_INDEX_BITS,
        }
    )
    partition_sizes = dict(indexed.groupBy(PART_COLUMN).count().collect())
    numbered = assign_global_row_numbers(indexed, partition_sizes, "row_number")
    shuffled = numbered.withColumn(
        "place", permute(col("row_number"), sum(partition_sizes.values()), seed)
    )
    shard_cols = {
        "shard": expr(f"CAST(place % {num_shards} AS INT)"),
        "slot": expr(f"place DIV {num_shards}"),
    }
    return unnest_columns(shuffled.withColumns(shard_cols), ["row_number", *shard_cols])


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write one new `shard=N` Parquet partition per shard. Reading its files in name order yields rows by slot."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)
