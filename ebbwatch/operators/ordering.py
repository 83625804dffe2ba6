"""Global row numbers and running totals without a single-partition sort.

Rows are range-partitioned by the sort order. Each range is processed independently, and a
summary of one or two rows per range carries the totals across partition boundaries.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from ebbwatch.operators.columns import create_summary_table
from ebbwatch.session import materialize, shuffle_partitions

GROUP_COLUMN = "_group"
RANGE_COLUMN = "_range"
PART_COLUMN = "_part"

# Number of low bits in which `monotonically_increasing_id` stores a row's index within its partition.
ROW_INDEX_BITS = 33


def assign_ranges(
    df: DataFrame, by: Sequence[str], order_by: Sequence[str | Column]
) -> DataFrame:
    """Range-partition on `by` and `order_by`, adding the group key (GROUP_COLUMN) and range ID (RANGE_COLUMN).

    A large group spans multiple ranges, provided its rows differ in `order_by`.
    """
    partitioned = df.repartitionByRange(
        shuffle_partitions(df.sparkSession), *by, *order_by
    )
    return partitioned.withColumns(
        {
            GROUP_COLUMN: struct(*by) if by else lit(0),
            RANGE_COLUMN: spark_partition_id(),
        }
    )


def repartition_by_range_id(df: DataFrame) -> DataFrame:
    """Repartition for a window over RANGE_COLUMN. Hash partitioning would give some tasks several ranges."""
    return df.repartitionById(shuffle_partitions(df.sparkSession), RANGE_COLUMN)


def running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    by: Sequence[str] = (),
    sums: Mapping[str, str] | None = None,
    maxima: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compute running aggregates within each group, excluding the current row.

    `sums` and `maxima` map a name to a SQL expression. Each adds the column `<name>_before`; a sum
    starts at 0 and a maximum at NULL. Each sum also adds `<name>_total`, over the whole group.
    `order_by` must be unique within a group.
    """
    sums, maxima = sums or {}, maxima or {}
    partitioned = materialize(assign_ranges(df, by, order_by))
    aggregates = {name: F.sum(F.expr(expr)) for name, expr in sums.items()}
    aggregates |= {name: F.max(F.expr(expr)) for name, expr in maxima.items()}

    all_ranges = Window.partitionBy(GROUP_COLUMN)
    preceding_ranges = all_ranges.orderBy(RANGE_COLUMN).rowsBetween(
        Window.unboundedPreceding, -1
    )
    range_summaries = (
        partitioned.groupBy(GROUP_COLUMN, RANGE_COLUMN)
        .agg(*(aggregate.alias(name) for name, aggregate in aggregates.items()))
        .select(
            GROUP_COLUMN,
            RANGE_COLUMN,
            struct(
                count("*").over(all_ranges).alias("ranges"),
                *(F.sum(name).over(preceding_ranges).alias(name) for name in sums),
                *(F.sum(name).over(all_ranges).alias(f"{name}_total") for name in sums),
                *(F.max(name).over(preceding_ranges).alias(name) for name in maxima),
            ).alias("_carried"),
        )
    )
    # Only the first and last group of a range can cross a partition boundary, which bounds the broadcast size.
    boundary_summaries = broadcast(range_summaries.filter("_carried.ranges > 1"))

    local_window = Window.partitionBy(RANGE_COLUMN, GROUP_COLUMN).orderBy(*order_by)
    preceding_rows = local_window.rowsBetween(Window.unboundedPreceding, -1)
    all_rows = local_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    new_columns = {}
    for name, aggregate in aggregates.items():
        local_value = aggregate.over(preceding_rows)
        carried_value = col(f"_carried.{name}")
        if name in sums:
            new_columns[f"{name}_before"] = coalesce(local_value, lit(0)) + coalesce(
                carried_value, lit(0)
            )
            new_columns[f"{name}_total"] = coalesce(
                f"_carried.{name}_total", aggregate.over(all_rows)
            )
        else:
            new_columns[f"{name}_before"] = greatest(local_value, carried_value)
    joined = repartition_by_range_id(partitioned).join(
        boundary_summaries, [GROUP_COLUMN, RANGE_COLUMN], "left"
    )
    return joined.withColumns(new_columns).drop(GROUP_COLUMN, RANGE_COLUMN, "_carried")


def number_rows(
    df: DataFrame, column: str, start: int = 0, stable_partitions: bool = False
) -> tuple[DataFrame, int]:
    """Number the rows consecutively in their current order, and return them with the row count.

    Partitions are counted first, so their contents must not change afterwards. They are materialized
    to ensure this, unless `stable_partitions` says they are already deterministic, as in a micro-batch.
    """
    indexed = df.withColumn(column, monotonically_increasing_id())
    indexed = indexed if stable_partitions else materialize(indexed)
    indexed = indexed.withColumns(
        {
            PART_COLUMN: shiftright(column, ROW_INDEX_BITS),
            column: col(column) % 2**ROW_INDEX_BITS,
        }
    )
    sizes = dict(indexed.groupBy(PART_COLUMN).count().collect())
    return assign_global_row_numbers(indexed, sizes, column, start), sum(sizes.values())


def assign_global_row_numbers(
    df: DataFrame, sizes: Mapping, column: str, start: int = 0
) -> DataFrame:
    """Convert `column` from a row index within its part (PART_COLUMN) to a global row number.

    `sizes` maps each part to its row count. A part is a partition or a file, so the mapping is small.
    """
    parts = sorted(sizes)
    offsets = list(
        zip(parts, accumulate((sizes[part] for part in parts), initial=start))
    )
    schema_ddl = (
        f"{PART_COLUMN} {df.schema[PART_COLUMN].dataType.simpleString()}, _first bigint"
    )
    joined = df.join(
        broadcast(create_summary_table(df.sparkSession, offsets, schema_ddl)),
        PART_COLUMN,
    )
    return joined.withColumn(column, col("_first") + col(column)).drop(
        PART_COLUMN, "_first"
    )


def assign_positions(
    df: DataFrame, order_by: Sequence[str | Column], column: str
) -> DataFrame:
    """Add each row's zero-based position in the sort order. Deterministic if `order_by` is unique."""
    return number_rows(df.orderBy(*order_by), column)[0]


def assign_tiles(
    df: DataFrame,
    num_tiles: int,
    order_by: Sequence[str | Column],
    column: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Split each group into consecutive tiles like the `ntile` window function, but numbered from 0."""
    if by:
        ranked = running_totals(df, order_by, by, sums={"_rows": "1"})
        total = "_rows_total"
    else:
        ranked, row_count = number_rows(df.orderBy(*order_by), "_rows_before")
        total = f"{row_count}L"
    tile_size = f"({total} DIV {num_tiles})"
    remainder = f"({total} % {num_tiles})"
    tile_expr = (
        f"IF(_rows_before < {remainder} * ({tile_size} + 1), _rows_before DIV ({tile_size} + 1),"
        f" (_rows_before - {remainder}) DIV greatest({tile_size}, 1))"
    )
    return ranked.withColumn(column, F.expr(f"CAST({tile_expr} AS INT)")).drop(
        "_rows_before", "_rows_total"
    )
