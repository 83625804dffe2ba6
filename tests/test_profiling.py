"""Tests that sketches and resampling stay within their documented error bounds."""

import itertools
import math
from collections import Counter

import pytest

from ebbwatch import schema
from ebbwatch.operators.customers import cast_cells
from ebbwatch.operators.joins import BROADCAST_SETTING
from ebbwatch.operators.sampling import resample_marginals
from ebbwatch.queries import monitoring
from ebbwatch.sources.warehouse import Dataset
from tests import made_up
from tests.support import assert_same_rows, create_df, records, settings


def make_edge_case_df(spark, num_rows):
    return spark.range(num_rows, numPartitions=11).selectExpr(
        "id AS unique",
        "CAST(NULL AS INT) AS absent",
        "IF(id % 83 = 0, 7, id) AS faint_mode",
        "IF(id % 9 = 0, NULL, CAST(exp(id % 1013 / 100) - 50 AS DECIMAL(10, 2))) AS flat",
        "CAST(100000 / (id + 1) AS INT) AS long_tail",
    )


def assert_medians_within_a_percent(medians, rows):
    for stats in medians:
        values = sorted(
            float(row[stats["column_name"]])
            for row in rows
            if row[stats["column_name"]] is not None
        )
        assert (stats["value_count"], stats["null_count"]) == (
            len(values),
            len(rows) - len(values),
        )
        ranks = [
            rank
            for rank, value in enumerate(values, 1)
            if value == stats["approx_median"]
        ]
        within_tolerance = any(
            abs(rank - len(values) / 2) <= 0.01 * len(values) + 1 for rank in ranks
        )
        assert within_tolerance if values else stats["approx_median"] is None


def assert_profile_within_bounds(profile, rows):
    for stats in profile:
        counts = Counter(
            str(row[stats["column_name"]])
            for row in rows
            if row[stats["column_name"]] is not None
        )
        non_null_count = counts.total()
        assert (stats["value_count"], stats["null_count"]) == (
            non_null_count,
            len(rows) - non_null_count,
        )
        assert abs(stats["approx_distinct"] - len(counts)) <= (
            max(2, 0.05 * len(counts)) if non_null_count else 0
        )
        if non_null_count:
            assert counts[stats["common_value"]] >= max(
                1, max(counts.values()) - 0.01 * non_null_count
            )
            assert (
                abs(stats["approx_count"] - counts[stats["common_value"]])
                <= 0.01 * non_null_count
            )
        else:
            assert stats["common_value"] is None and stats["approx_count"] is None


def test_sample_event_sketches_are_within_error_bounds(spark, data_dir):
    events = records(Dataset(spark, data_dir).read("raw_events"))
    medians = records(monitoring.approx_medians(spark, data_dir))
    profile = records(monitoring.approx_column_profile(spark, data_dir))
    assert (len(medians), len(profile)) == (11, 31)
    assert_medians_within_a_percent(medians, events)
    assert_profile_within_bounds(profile, events)


def test_resampled_columns_match_marginals_and_are_independent(spark, data_dir):
    customers = records(cast_cells(Dataset(spark, data_dir).read("customer_snapshot")))
    samples = records(monitoring.resample_marginals(spark, data_dir))
    size = len(customers)
    assert sorted(row["sample_no"] for row in samples) == list(range(size))
    value_counts = {
        name: Counter(row[name] for row in customers) for name in schema.ATTRIBUTE_NAMES
    }
    for columns in [
        *zip(schema.ATTRIBUTE_NAMES),
        *itertools.combinations(schema.TEXT_ATTRIBUTES, 2),
    ]:
        observed_counts = Counter(
            tuple(row[name] for name in columns) for row in samples
        )
        for values in itertools.product(*(value_counts[name] for name in columns)):
            expected = size * math.prod(
                value_counts[name][value] / size for name, value in zip(columns, values)
            )
            assert (
                abs(observed_counts.pop(values, 0) - expected)
                <= 6 * math.sqrt(expected) + 8
            )
        assert not observed_counts


def test_resampling_is_deterministic_for_same_records_and_seed(spark):
    rows = made_up.edge_case_events()
    columns = ["gender", "age", "offer", "total_charges"]
    events_df = create_df(spark, rows, schema.EVENT_SCHEMA)
    expected = records(resample_marginals(events_df, columns, size=400))
    shuffled_df = create_df(spark, reversed(rows), schema.EVENT_SCHEMA).repartition(5)
    for broadcast_threshold in ("-1", "1000", "1000000"):
        with settings(spark, {BROADCAST_SETTING: broadcast_threshold}):
            assert_same_rows(
                records(resample_marginals(shuffled_df, columns, size=400)), expected
            )
    assert records(resample_marginals(events_df, columns, size=400, seed=1)) != expected


def test_resampling_empty_input_returns_no_rows_and_rejects_positive_size(spark):
    empty_df = create_df(spark, [], schema.EVENT_SCHEMA)
    assert resample_marginals(empty_df, schema.ATTRIBUTE_NAMES).collect() == []
    with pytest.raises(ValueError, match="empty"):
        resample_marginals(empty_df, schema.ATTRIBUTE_NAMES, size=1)
