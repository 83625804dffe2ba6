"""Helpers for comparing Spark results with DuckDB and building small test DataFrames."""

import math
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema

from ebbwatch.operators.joins import BROADCAST_SETTING

# Disable partition coalescing and broadcast joins so that small inputs exercise the large-data code paths.
LARGE_DATA_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_SETTING: "-1",
}


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def utc(text):
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(rows, schema):
    """Build an Arrow table from dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(list(rows), to_arrow_schema(schema))


def create_df(spark, rows, schema):
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def records(df):
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def run_sql(sql, data_dir):
    """Run a DuckDB query over the Parquet tables in `data_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return pa.table(connection.sql(sql))


def assert_same_rows(actual, expected):
    """Assert that two lists of row dictionaries are equal, ignoring order, with a tolerance for doubles only."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        assert actual_row.keys() == expected_row.keys()
        mismatches = {
            name: (actual_row[name], expected_row[name])
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        }
        assert not mismatches, f"(actual, expected) {mismatches} in {expected_row}"


def assert_matches_sql(result_df, sql, data_dir, unstated=()):
    """Assert that the DataFrame, excluding the `unstated` columns, matches the SQL's columns, types and rows."""
    actual = result_df.drop(*unstated).toArrow()
    expected = run_sql(sql, data_dir)
    assert [(field.name, _type_name(field.type)) for field in actual.schema] == [
        (field.name, _type_name(field.type)) for field in expected.schema
    ]
    assert_same_rows(actual.to_pylist(), expected.to_pylist())


def pairwise_auc(labels, scores):
    """Compute the exact AUC by comparing every positive-negative pair."""
    labels = pa.array(labels).to_numpy()
    scores = pa.array(scores).to_numpy()
    positives = scores[labels == 1]
    negatives = scores[labels == 0]
    if not len(positives) or not len(negatives):
        return None
    u_statistic = sum(
        (score > negatives).sum() + (score == negatives).sum() / 2
        for score in positives
    )
    return u_statistic / len(positives) / len(negatives)


def physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def _type_name(arrow_type):
    if pa.types.is_timestamp(arrow_type):
        return "timestamp"
    return (
        f"list of {arrow_type.value_type}"
        if pa.types.is_list(arrow_type)
        else str(arrow_type)
    )


def _sort_key(row):
    values = [row[name] for name in sorted(row)]
    doubles = [
        -math.inf if math.isnan(value) else round(value, 7)
        for value in values
        if isinstance(value, float)
    ]
    non_doubles = (value for value in values if not isinstance(value, float))
    return (
        repr(
            [
                value.timestamp() if isinstance(value, datetime) else value
                for value in non_doubles
            ]
        ),
        doubles,
    )


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected
