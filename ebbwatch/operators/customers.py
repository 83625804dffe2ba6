"""Parse customer CSV files into string columns and cast them to typed records."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ebbwatch.functions.encoding import missing_as_null
from ebbwatch.functions.numbers import parse_number
from ebbwatch.functions.quoting import literal
from ebbwatch.operators.columns import (
    with_pushdown_barrier,
    project,
    passthrough_columns,
)
from ebbwatch.schema import CUSTOMER_FIELDS
from ebbwatch.session import shuffle_partitions

_RECORDS_PER_BUNDLE = 250
_CUSTOMER_HEADERS = {field.name: field.display_name for field in CUSTOMER_FIELDS}

# A cell may start with a quoted section, in which commas and line breaks are not delimiters.
_CELL = r'(?:"(?:[^"]++|"")*+"?+)?+(?:[^,\r\n]++|\r(?!\n))*+'
_NEXT_RECORD = literal(
    rf'\G(?:\A\ufeff)?+(?:\r?\n)*+(?!\z)([^"\r\n]++(?=\r?\n|\z)|{_CELL}(?:,{_CELL})*+)'
)
_NEXT_CELL = literal(rf"\G({_CELL}),")
_QUOTED_PART = literal(r'\A"((?:[^"]++|"")*+)"?+')


def split_csv_files(
    files_df: DataFrame,
    column_headers: Mapping[str, str] = _CUSTOMER_HEADERS,
    position: str | None = None,
) -> DataFrame:
    """Parse each `content` value (a full CSV file with a header) into one row of strings per record.

    Spark's CSV reader applies one header to all files by position. This resolves each file against its
    own header: `column_headers` maps output columns to header names, unmapped columns are ignored, and
    missing columns and cells are NULL. `record` holds the raw text and `extra_cells` counts cells beyond
    the header width. If set, `position` names a column for the record's zero-based index in its file.
    """
    passthrough_exprs = passthrough_columns(
        name for name in files_df.columns if name != "content"
    )
    headers_sql = f"CAST(array({', '.join(map(literal, column_headers.values()))}) AS ARRAY<STRING>)"
    num_partitions = shuffle_partitions(files_df.sparkSession)

    file_records_df = project(
        files_df,
        {
            **passthrough_exprs,
            "records": f"regexp_extract_all(content, {_NEXT_RECORD})",
        },
    )
    with_header_df = with_pushdown_barrier(file_records_df).selectExpr(
        "*", f"{_split_record('get(records, 0)')} AS header"
    )
    resolved_df = with_pushdown_barrier(with_header_df).selectExpr(
        *passthrough_exprs.values(),
        "records",
        "size(header) AS width",
        f"transform({headers_sql}, name -> CAST(array_position(header, name) AS INT) - 1) AS places",
    )
    # Finding record boundaries takes one task per file. Repartition the records in chunks for
    # the remaining work, so one very large file does not become a straggler.
    chunk_starts_sql = f"sequence(2, greatest(size(records), 2), {_RECORDS_PER_BUNDLE})"
    chunks_sql = f"posexplode(transform({chunk_starts_sql}, start -> slice(records, start, {_RECORDS_PER_BUNDLE})))"
    chunks_df = resolved_df.selectExpr(
        "* EXCEPT (records)", f"{chunks_sql} AS (bundle_no, bundle)"
    ).repartition(num_partitions)
    records_df = chunks_df.selectExpr(
        "* EXCEPT (bundle)", "posexplode(bundle) AS (place, record)"
    )
    parsed_df = with_pushdown_barrier(
        records_df.selectExpr("*", f"{_split_record('record')} AS cells")
    )
    position_exprs = (
        {position: f"bundle_no * {_RECORDS_PER_BUNDLE}L + place"} if position else {}
    )
    cell_exprs = {
        name: f"get(cells, places[{index}])"
        for index, name in enumerate(column_headers)
    }
    validation_exprs = {
        "record": "record",
        "extra_cells": "greatest(size(cells) - width, 0)",
    }
    return project(
        parsed_df, passthrough_exprs | position_exprs | cell_exprs | validation_exprs
    )


def count_header_names(files_df: DataFrame) -> DataFrame:
    """Return each non-empty `column_name` found in the CSV headers of `content`, with its `file_count`."""
    headers_df = with_pushdown_barrier(
        files_df.selectExpr(f"regexp_extract(content, {_NEXT_RECORD}) AS header")
    )
    names_df = headers_df.selectExpr(
        f"explode(array_distinct({_split_record('header')})) AS column_name"
    )
    return (
        names_df.filter("column_name != ''")
        .groupBy("column_name")
        .count()
        .withColumnRenamed("count", "file_count")
    )


def _split_record(record_expr: str) -> str:
    unquote_expr = f"""IF(startswith(cell, '"'), replace(regexp_replace(cell, {_QUOTED_PART}, '$1'), '""', '"'), cell)"""
    quoted_split_expr = f"transform(regexp_extract_all(concat({record_expr}, ','), {_NEXT_CELL}), cell -> {unquote_expr})"
    return f"""IF(contains({record_expr}, '"'), {quoted_split_expr}, split({record_expr}, ','))"""


def well_formed_records(parsed_df: DataFrame) -> DataFrame:
    """Return the parsed records that have no more cells than their header."""
    return parsed_df.filter("extra_cells = 0").drop("record", "extra_cells")


def overlong_records(parsed_df: DataFrame) -> DataFrame:
    """Return the raw records that have more cells than their header and so cannot be mapped to columns."""
    return parsed_df.filter("extra_cells > 0").drop(
        *(field.name for field in CUSTOMER_FIELDS)
    )


def cast_cells(raw_df: DataFrame) -> DataFrame:
    """Cast customer fields to their schema types. Missing and unparseable values become NULL."""
    return project(raw_df, _build_cast_expressions(raw_df))


def cast_and_validate_cells(raw_df: DataFrame) -> DataFrame:
    """Cast as in `cast_cells` and add `unreadable_columns`, listing the numeric fields that failed to parse."""
    cast_exprs = _build_cast_expressions(raw_df)
    numeric_columns = [
        field.name
        for field in CUSTOMER_FIELDS
        if not field.is_text and field.name in cast_exprs
    ]
    presence_exprs = {
        f"{name}_given": f"{missing_as_null(name)} IS NOT NULL"
        for name in numeric_columns
    }
    parse_failures_sql = (
        ", ".join(
            f"IF({name}_given AND {name} IS NULL, '{name}', NULL)"
            for name in numeric_columns
        )
        or "NULL"
    )
    validation_exprs = {
        "unreadable_columns": f"nullif(concat_ws(',', {parse_failures_sql}), '')"
    }
    return project(
        project(raw_df, cast_exprs | presence_exprs),
        passthrough_columns(cast_exprs) | validation_exprs,
    )


def _build_cast_expressions(raw_df: DataFrame) -> dict[str, str]:
    columns = passthrough_columns(raw_df.columns)
    return columns | {
        field.name: (
            missing_as_null(field.name)
            if field.is_text
            else parse_number(field.name, field.data_type)
        )
        for field in CUSTOMER_FIELDS
        if field.name in columns
    }
