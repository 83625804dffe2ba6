"""Schema inference for CSV files that have no declared schema."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from itertools import chain, count
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from ebbwatch.functions.encoding import missing_as_null
from ebbwatch.functions.numbers import parse_number, parse_whole_number
from ebbwatch.functions.quoting import identifier
from ebbwatch.operators.columns import MAX_COLUMNS, project, create_summary_table
from ebbwatch.operators.customers import (
    count_header_names,
    split_csv_files,
    well_formed_records,
)
from ebbwatch.schema import DOUBLE
from ebbwatch.session import stored

# Cell parser for each candidate type, ordered from narrowest to widest.
_PARSERS_BY_TYPE = {
    "bigint": parse_whole_number,
    "double": lambda cell: parse_number(cell, DOUBLE),
    "string": missing_as_null,
}


class InferredColumn(NamedTuple):
    header: str
    # The header, with a numeric suffix if it collides case-insensitively with an earlier one.
    name: str
    data_type: str
    files: int


def infer_table(
    files: DataFrame, include: Collection[str] | None = None
) -> tuple[DataFrame, list[InferredColumn]]:
    """Parse each file's `content` into one table with a column per distinct header name, or per name in `include`.

    A column gets the narrowest of bigint, double and string that fits all its values, or string if it has
    none. Missing-value tokens and absent cells become NULL. Records with more cells than their header are dropped.
    """
    header_counts = count_header_names(files)
    header_counts = (
        header_counts
        if include is None
        else header_counts.filter(F.col("column_name").isin(*include))
    )
    file_counts = dict(sorted(header_counts.take(MAX_COLUMNS + 1)))
    if len(file_counts) > MAX_COLUMNS:
        raise ValueError(
            f"The files have more than {MAX_COLUMNS} different columns; name the ones to load"
        )
    if missing_columns := sorted(set(include or ()) - file_counts.keys()):
        raise ValueError(f"No file has the columns {missing_columns}")

    headers = {f"cell_{index}": header for index, header in enumerate(file_counts)}
    cells = stored(
        well_formed_records(
            split_csv_files(files.select("content"), headers, position="place")
        )
    )
    values = cells.selectExpr(
        f"posexplode(CAST(array({', '.join(headers)}) AS ARRAY<STRING>)) AS (place, cell)"
    )
    cases = " ".join(
        f"WHEN {parse('cell')} IS NOT NULL THEN {rank}"
        for rank, parse in enumerate(_PARSERS_BY_TYPE.values())
    )
    type_ranks = dict(
        values.groupBy("place")
        .agg(expr(f"max(CASE {cases} END) AS width"))
        .dropna()
        .collect()
    )
    types = [
        list(_PARSERS_BY_TYPE)[type_ranks.get(index, -1)]
        for index in range(len(headers))
    ]

    columns = list(
        map(
            InferredColumn,
            file_counts,
            _distinct_names(file_counts),
            types,
            file_counts.values(),
        )
    )
    return (
        project(
            cells,
            {
                col.name: _PARSERS_BY_TYPE[col.data_type](cell)
                for cell, col in zip(headers, columns)
            },
        ),
        columns,
    )


def describe_columns(df: DataFrame, columns: Sequence[InferredColumn]) -> DataFrame:
    """Profile each inferred column: type, file count, null, non-null and distinct counts, and numeric min and max."""

    def entry_expr(column: InferredColumn) -> str:
        name = identifier(column.name)
        # Adding zero normalizes -0.0 to 0.0.
        text, number = (
            (name, "NULL")
            if column.data_type == "string"
            else (f"string({name} + 0)", f"{name} + 0")
        )
        return f"named_struct('text', {text}, 'number', double({number}))"

    entries = f"CAST(array({', '.join(map(entry_expr, columns))}) AS ARRAY<STRUCT<text: STRING, number: DOUBLE>>)"
    values = df.selectExpr(f"posexplode({entries}) AS (place, entry)").select(
        "place", "entry.*"
    )
    stats = (
        values.groupBy("place", "text", "number")
        .count()
        .groupBy("place")
        .agg(
            expr("sum(count) FILTER (WHERE text IS NULL) AS null_count"),
            expr("sum(count) FILTER (WHERE text IS NOT NULL) AS value_count"),
            F.count("text").alias("distinct_values"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
        )
    )
    metadata = [
        (index, col.header, col.data_type, col.files)
        for index, col in enumerate(columns)
    ]
    schema_ddl = (
        "place int, column_name string, inferred_type string, file_count bigint"
    )
    profile = (
        create_summary_table(df.sparkSession, metadata, schema_ddl)
        .join(stats, "place", "left")
        .drop("place")
    )
    return profile.fillna(0, ["null_count", "value_count", "distinct_values"])


def _distinct_names(headers: Iterable[str]) -> list[str]:
    names = {}
    for header in headers:
        candidates = chain([header], (f"{header} ({suffix})" for suffix in count(2)))
        name = next(
            candidate for candidate in candidates if candidate.lower() not in names
        )
        names[name.lower()] = name
    return list(names.values())
