"""Medians, means and standard deviations of the amount and numeric columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit

from ebbwatch.functions.encoding import as_double, scaler_input
from ebbwatch.operators.columns import melt, project, passthrough_columns
from ebbwatch.operators.joins import null_safe_join
from ebbwatch.operators.ordering import running_totals
from ebbwatch.schema import AMOUNTS, NUMERICS, SCALED_FEATURE_OF
from ebbwatch.session import materialize

# The relative rank error of an approximate median is at most 1 / RANK_ACCURACY.
RANK_ACCURACY = 250

# Integers up to this magnitude are counted per value in memory to compute an exact median.
_MAX_COUNTED_MAGNITUDE = 4096


def approximate_medians(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact counts and an approximate median (an observed value) per column, in one bounded-memory pass."""
    summaries = df.selectExpr(
        *(
            f"struct(count({name}) AS present, count_if({name} IS NULL) AS absent,"
            f" percentile_approx({as_double(name)}, 0.5, {RANK_ACCURACY}) AS middle) AS {name}"
            for name in columns
        )
    )
    stat_exprs = {
        name: {
            "value_count": f"{name}.present",
            "null_count": f"{name}.absent",
            "approx_median": f"{name}.middle",
        }
        for name in columns
    }
    return melt(summaries, [], "column_name", stat_exprs)


def exact_medians(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute the exact `<column>_median` of the non-null values per group, regardless of cardinality."""
    numeric_df = project(
        df, passthrough_columns(by) | {name: as_double(name) for name in columns}
    )
    values = numeric_df.unpivot(list(by), list(columns), "column_name", "value").filter(
        "value IS NOT NULL"
    )
    value_counts = values.groupBy(*by, "column_name", "value").agg(
        count("*").alias("weight")
    )
    ranked = running_totals(
        value_counts, ["value"], [*by, "column_name"], sums={"rows": "weight"}
    )
    median_rows = ranked.filter(
        "2 * rows_before <= rows_total AND 2 * (rows_before + weight) >= rows_total"
    )
    return median_rows.groupBy(*by).agg(
        *(
            expr(f"avg(value) FILTER (WHERE column_name = '{name}') AS {name}_median")
            for name in columns
        )
    )


def scaling_statistics(
    df: DataFrame, by: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute imputation and scaling statistics, as one materialized row per group.

    Each amount and numeric column gets `<name>_nulls`, `_clipped`, `_fill`, `_mean`, `_std_population`
    and `_std_sample`. Means and standard deviations describe the data after imputation, but need only
    one scan because the moments are adjusted for the fill value afterwards. A second pass is needed
    only for numeric columns whose exact median cannot be computed in bounded memory.
    """
    dtypes = dict(df.dtypes)
    all_integral = all(
        dtypes[name] in ("tinyint", "smallint", "int", "bigint") for name in NUMERICS
    )
    numeric_df = project(
        df,
        passthrough_columns(by) | {name: as_double(name) for name in SCALED_FEATURE_OF},
    )
    inputs = numeric_df.withColumns(
        {f"{name}_input": expr(_moment_input(name)) for name in SCALED_FEATURE_OF}
    )

    aggregates = ["count(*) AS row_count"]
    for name in SCALED_FEATURE_OF:
        aggregates += [
            f"count(*) - count({name}) AS {name}_nulls",
            f"coalesce(avg({name}_input), 0) AS {name}_average",
            # Merging partial aggregates can leave a tiny nonzero variance in a constant column.
            f"IF(min({name}_input) < max({name}_input), var_pop({name}_input), 0) AS {name}_variance",
        ]
    aggregates += [f"count_if({name} < 0) AS {name}_clipped" for name in AMOUNTS]
    aggregates += [
        f"{_single_pass_median_expr(name, exact, all_integral)} AS {name}_median"
        for name in NUMERICS
    ]
    moments = inputs.groupBy(*by).agg(*map(expr, aggregates))
    moments = (
        materialize(moments)
        if by
        else df.sparkSession.createDataFrame(moments.toArrow())
    )

    median_missing = " OR ".join(
        f"({name}_median IS NULL AND {name}_nulls < row_count)" for name in NUMERICS
    )
    if exact and not moments.filter(median_missing).isEmpty():
        moments = _with_exact_medians(moments, df, by)

    columns = passthrough_columns(by)
    for name in SCALED_FEATURE_OF:
        columns |= _imputed_moment_exprs(name)
    return project(moments, columns)


def _moment_input(name: str) -> str:
    return scaler_input(name, "0D") if name in AMOUNTS else name


def _single_pass_median_expr(name: str, exact: bool, is_integral: bool) -> str:
    """Build a bounded-memory median aggregate, which yields NULL when a single pass is not enough."""
    if not exact:
        return f"percentile_approx({name}, 0.5, {RANK_ACCURACY})"
    if not is_integral:
        return "CAST(NULL AS DOUBLE)"
    # Clipping outliers preserves the median as long as they make up less than half of the values.
    limit = _MAX_COUNTED_MAGNITUDE
    clipped = f"IF(abs({name}) > {limit}, sign({name}) * {limit}, {name})"
    return f"IF(2 * count_if(abs({name}) > {limit}) < count({name}), median({clipped}), NULL)"


def _with_exact_medians(
    moments: DataFrame, df: DataFrame, by: Sequence[str]
) -> DataFrame:
    medians = exact_medians(df, NUMERICS, by)
    if by:
        return materialize(
            null_safe_join(
                moments.drop(*(f"{name}_median" for name in NUMERICS)), medians, by
            )
        )
    return moments.withColumns(
        {
            name: lit(value).cast("double")
            for name, value in medians.first().asDict().items()
        }
    )


def _imputed_moment_exprs(name: str) -> dict[str, str]:
    """Build expressions that pool the moments of the non-null values with those of the imputed values."""
    is_amount = name in AMOUNTS
    fill_value = "0D" if is_amount else f"coalesce({name}_median, 0)"
    imputed_fraction = (
        "0D" if is_amount else f"coalesce(try_divide({name}_nulls, row_count), 0)"
    )
    delta = f"({fill_value} - {name}_average)"
    variance = f"(1 - {imputed_fraction}) * ({name}_variance + {imputed_fraction} * {delta} * {delta})"
    variance = f"IF({name}_variance > 0, {variance}, 0D)"
    return {
        f"{name}_nulls": f"{name}_nulls",
        f"{name}_clipped": f"{name}_clipped" if is_amount else "0L",
        f"{name}_fill": fill_value,
        f"{name}_mean": f"{name}_average + {imputed_fraction} * {delta}",
        f"{name}_std_population": f"sqrt({variance})",
        f"{name}_std_sample": f"sqrt({variance} * row_count / greatest(row_count - 1, 1))",
    }
