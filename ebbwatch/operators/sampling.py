"""Synthetic records that follow each column's marginal distribution without representing real individuals.

Uses inverse CDF sampling: each value covers an index range as long as its frequency. Each cell draws
an index by hashing its column name and row number, so the result depends only on the data and the seed.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr

from ebbwatch.functions.quoting import identifier, literal
from ebbwatch.operators.columns import project
from ebbwatch.operators.joins import broadcast_limit
from ebbwatch.operators.ordering import running_totals
from ebbwatch.operators.profiling import value_frequencies
from ebbwatch.session import materialize

_ROWS_PER_TASK = 1_000_000


def resample_marginals(
    df: DataFrame, columns: Sequence[str], size: int | None = None, seed: int = 0
) -> DataFrame:
    """Generate `size` rows (by default the input row count), sampling each column independently.

    All correlations between columns are lost, including those with the label: use the rows to test a
    system, never to train a model. Low-cardinality columns are sampled without a shuffle; those whose
    frequencies are too large to broadcast fall back to sorting, with the same result.
    """
    spark = df.sparkSession
    frequencies = materialize(value_frequencies(df, columns))
    column_stats = frequencies.groupBy("column_name").agg(
        expr("sum(16 + coalesce(octet_length(value_text), 0)) AS size"),
        F.sum("weight").alias("records"),
    )
    column_stats = sorted(
        column_stats.collect(), key=lambda row: (row.size, row.column_name)
    )
    row_count = column_stats[0].records if column_stats else 0
    size = row_count if size is None else size
    if size and not row_count:
        raise ValueError("Cannot draw records from an empty table")

    large_columns = []
    remaining_bytes = broadcast_limit(spark)
    for stats in column_stats:
        remaining_bytes -= stats.size
        if remaining_bytes < 0:
            large_columns.append(stats.column_name)
    small_columns = [name for name in columns if name not in large_columns]

    num_partitions = max(spark.sparkContext.defaultParallelism, size // _ROWS_PER_TASK)
    index_exprs = {
        name: f"pmod(xxhash64({seed}L, {literal(name)}, id), {max(row_count, 1)}L)"
        for name in columns
    }
    indices = project(
        spark.range(size, numPartitions=num_partitions),
        {"sample_no": "id", **index_exprs},
    )
    sampled = (
        _sample_from_broadcast(indices, frequencies, small_columns)
        if small_columns
        else indices.select("sample_no")
    )
    if large_columns:
        sampled = sampled.join(
            _sample_by_sorting(indices, frequencies, large_columns), "sample_no"
        )
    dtypes = dict(df.dtypes)
    cast_exprs = {
        name: f"CAST({identifier(name)} AS {dtypes[name]})" for name in columns
    }
    return project(sampled, {"sample_no": "sample_no", **cast_exprs})


def _sample_from_broadcast(
    indices: DataFrame, frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Binary-search broadcast cumulative frequencies for each index. The caller must check the broadcast size."""
    table = frequencies.filter(col("column_name").isin(*columns)).toArrow()
    table = table.sort_by("value_text", null_placement="at_start")
    distributions = []
    for name in columns:
        value_counts = table.filter(pc.equal(table["column_name"], name))
        distributions.append(
            (
                value_counts["weight"].to_numpy().cumsum(),
                value_counts["value_text"].combine_chunks(),
            )
        )
    broadcast_distributions = indices.sparkSession.sparkContext.broadcast(distributions)
    names = list(columns)

    @arrow_udf(", ".join(f"{identifier(name)} string" for name in names))
    def lookup_values(*index_arrays: pa.Array) -> pa.Array:
        value_arrays = [
            values.take(
                cumulative_counts.searchsorted(index_array.to_numpy(), side="right")
            )
            for index_array, (cumulative_counts, values) in zip(
                index_arrays, broadcast_distributions.value
            )
        ]
        return pa.StructArray.from_arrays(value_arrays, names)

    return indices.select("sample_no", lookup_values(*names).alias("drawn")).select(
        "sample_no", "drawn.*"
    )


def _sample_by_sorting(
    indices: DataFrame, frequencies: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Resolve indices to values with a sort-based as-of join on the start of each value's index range."""
    value_counts = frequencies.filter(col("column_name").isin(*columns))
    offsets = running_totals(
        value_counts, ["value_text"], ["column_name"], sums={"tickets": "weight"}
    ).selectExpr(
        "column_name",
        "tickets_before AS ticket",
        "struct(tickets_before, value_text) AS owner",
    )
    unpivoted = indices.unpivot("sample_no", list(columns), "column_name", "ticket")
    combined = offsets.unionByName(unpivoted, allowMissingColumns=True)
    matched = running_totals(
        combined, ["ticket", "sample_no"], ["column_name"], maxima={"owner": "owner"}
    )
    pivoted = (
        matched.filter("sample_no IS NOT NULL")
        .groupBy("sample_no")
        .pivot("column_name", list(columns))
    )
    return pivoted.agg(F.max("owner_before.value_text"))
