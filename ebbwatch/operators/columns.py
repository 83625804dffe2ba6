"""Helpers for selecting and reshaping columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64
from pyspark.sql.types import StructType

from ebbwatch.functions.quoting import identifier, literal

# Spark takes minutes to plan queries on wider tables, so CSV schema inference enforces this limit.
MAX_COLUMNS = 10_000


def project(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    """Select one SQL expression per output column."""
    return df.selectExpr(
        *(
            f"{expression} AS {identifier(name)}"
            for name, expression in expressions.items()
        )
    )


def passthrough_columns(names: Iterable[str]) -> dict[str, str]:
    """Return projection expressions that select the given columns unchanged."""
    return {name: identifier(name) for name in names}


def replace_columns(
    df: DataFrame, drop_columns: Iterable[str], new_columns: Mapping[str, str]
) -> DataFrame:
    """Insert new columns at the position of the first dropped one. IDs, timestamps and other columns pass through."""
    names, drop_columns = df.columns, {*drop_columns, *new_columns}
    insert_index = next(
        (index for index, name in enumerate(names) if name in drop_columns), len(names)
    )
    trailing_columns = (
        name for name in names[insert_index:] if name not in drop_columns
    )
    return project(
        df,
        {
            **passthrough_columns(names[:insert_index]),
            **new_columns,
            **passthrough_columns(trailing_columns),
        },
    )


def melt(
    df: DataFrame,
    keep: Sequence[str],
    name_column: str,
    exprs_by_name: Mapping[str, Mapping[str, str]],
) -> DataFrame:
    """Unpivot each row into one row per entry in `exprs_by_name`, which maps a name to its column expressions."""
    value_columns = next(iter(exprs_by_name.values()))
    stack_args = ", ".join(
        ", ".join([literal(name), *exprs.values()])
        for name, exprs in exprs_by_name.items()
    )
    return df.selectExpr(
        *keep,
        f"stack({len(exprs_by_name)}, {stack_args}) AS ({', '.join([name_column, *value_columns])})",
    )


def melt_as_text(
    df: DataFrame, columns: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Cast columns to strings and unpivot them into (column_name, value_text) rows, including nulls."""
    strings_df = project(
        df,
        passthrough_columns(keep)
        | {name: f"CAST({identifier(name)} AS STRING)" for name in columns},
    )
    return strings_df.unpivot(list(keep), list(columns), "column_name", "value_text")


def content_hash(df: DataFrame) -> Column:
    """Hash each row's values. Maps and variants are cast to strings because Spark cannot hash them."""
    exprs = (
        (
            f"CAST({identifier(name)} AS STRING)"
            if "map<" in dtype or "variant" in dtype
            else identifier(name)
        )
        for name, dtype in df.dtypes
    )
    return xxhash64(*map(expr, exprs))


def create_summary_table(
    spark: SparkSession, rows: Sequence[tuple], schema_ddl: str
) -> DataFrame:
    """Create a small DataFrame from in-memory rows that can be read without triggering a Spark job."""
    schema = StructType.fromDDL(schema_ddl)
    columns = {
        name: [row[index] for row in rows] for index, name in enumerate(schema.names)
    }
    return spark.createDataFrame(pa.table(columns), schema)


def collect_single_row(summary_df: DataFrame) -> tuple:
    """Collect a single-row DataFrame as a tuple. Unlike `first`, this returns timezone-aware timestamps."""
    return tuple(column[0].as_py() for column in summary_df.toArrow().columns)


def fill_missing_keys(
    summary_df: DataFrame, key_column: str, expected_keys: Sequence[str | int]
) -> DataFrame:
    """Ensure the summary has one row per expected key, with NULL metrics for keys missing from the input."""
    keys_sql = ", ".join(
        literal(key) if isinstance(key, str) else str(key) for key in expected_keys
    )
    keys_df = summary_df.sparkSession.sql(
        f"SELECT explode(array({keys_sql})) AS {key_column}"
    )
    aggregations = (
        F.max(name).alias(name) for name in summary_df.columns if name != key_column
    )
    return (
        summary_df.unionByName(keys_df, allowMissingColumns=True)
        .groupBy(key_column)
        .agg(*aggregations)
    )


def with_pushdown_barrier(df: DataFrame) -> DataFrame:
    """Add a no-op step that blocks predicate pushdown.

    Pushing a filter below a projection inlines the projection's expressions into the filter, which
    causes a parsed document to be reparsed for every field reference.
    """
    return df.selectExpr("inline(array(struct(*)))")
