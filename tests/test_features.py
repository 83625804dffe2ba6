"""Tests for fitting, encoding and decoding features."""

import json
import statistics

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from ebbwatch import schema
from ebbwatch.functions.quoting import identifier, literal
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.operators.features import (
    encode_features,
    pack_features,
    require_features,
    unpack_features,
)
from ebbwatch.operators.statistics import exact_medians, scaling_statistics
from tests import made_up
from tests.support import assert_same_rows, create_df, records, utc


def make_events_df(spark, column, values):
    return create_df(
        spark,
        (made_up.make_event(n, **{column: value}) for n, value in enumerate(values)),
        schema.EVENT_SCHEMA,
    )


def collect_column(df, column):
    return [row[column] for row in records(df.orderBy("event_id"))]


@pytest.mark.parametrize(
    "value",
    [
        "it's",
        "back\\slash\\",
        "${spark.app.name}",
        "`tick`",
        "a\nb\0",
        "%_",
        0.1 + 0.2,
        -1e-320,
    ],
)
def test_sql_quoting_preserves_values(spark, value):
    quoted_df = spark.range(1).selectExpr(f"{literal(value)} AS {identifier('a.`b')}")
    assert records(quoted_df) == [{"a.`b": value}]


def test_binary_encoding_requires_exact_match(spark):
    encoded_df = encode_features(
        make_events_df(spark, "married", ["Yes", "No", "yes", "Yes ", None]),
        made_up.SPEC,
    )
    assert collect_column(encoded_df, "married") == [1, 0, 0, 0, 0]
    assert encoded_df.columns == schema.FEATURE_SCHEMA.names


def test_one_hot_encoding_flags_nulls_and_ignores_unknown_categories(spark):
    encoded_df = encode_features(
        make_events_df(spark, "offer", ["Offer B", None, "Offer Z", "nan"]),
        made_up.SPEC,
    )
    flags = [
        [name for name in schema.FLAGS[:6] if row[name]]
        for row in records(encoded_df.orderBy("event_id"))
    ]
    assert flags == [["offer_offer_b"], ["offer_nan"], [], []]


def test_missing_and_negative_amounts_are_treated_as_zero(spark):
    amounts = expr("array(NULL, double('NaN'), -5D, 0D)[event_id]")
    events_df = make_events_df(spark, "age", [1] * 4).withColumn(
        "monthly_charge", amounts
    )
    assert set(
        collect_column(
            encode_features(events_df, made_up.SPEC), "monthly_charge_log_scaled"
        )
    ) == {-3.25 / 1.5}


@pytest.mark.parametrize("sample, expected", [(True, 1.0), (False, 1.224745)])
def test_sample_and_population_scaling(spark, sample, expected):
    events_df = make_events_df(spark, "age", [1, 2, 3])
    encoded_df = encode_features(
        events_df, FeatureSpec.fit(events_df, sample_deviation=sample)
    )
    assert collect_column(encoded_df, "age_scaled") == pytest.approx(
        [-expected, 0, expected]
    )


@pytest.mark.parametrize("count", [1, 1000])
def test_zero_variance_columns_scale_to_zero(spark, count):
    events_df = make_events_df(spark, "age", [37] * count).repartition(7)
    encoded_df = encode_features(
        events_df, FeatureSpec.fit(events_df, sample_deviation=True)
    )
    assert {
        row[name] for row in records(encoded_df) for name in schema.SCALED_FEATURES
    } == {0.0}


@pytest.mark.parametrize(
    "ages",
    [
        [1, 2, 3, 4, None],
        [None, None],
        [-3, 2**31 - 1, 5, None],
        [10, 50_000, None],
        [-(2**31), -9000, -8000, 4, None, None],
        [2**31 - 1, 2**31 - 2, None],
    ],
)
def test_statistics_are_computed_after_imputation(spark, ages):
    median = statistics.median([age for age in ages if age is not None] or [0])
    imputed_ages = [median if age is None else age for age in ages]
    age_stats = FeatureSpec.fit(make_events_df(spark, "age", ages)).statistics["age"]
    assert (age_stats.fill_value, age_stats.null_count) == (median, ages.count(None))
    expected = (
        statistics.mean(imputed_ages),
        statistics.pstdev(imputed_ages),
        statistics.stdev(imputed_ages),
    )
    assert (
        age_stats.mean_value,
        age_stats.std_population,
        age_stats.std_sample,
    ) == pytest.approx(expected)


def test_grouped_medians_are_exact_for_high_cardinality_values(spark):
    ages = [
        None if n % 11 == 0 else (n * 7919) % 100_003 - (0 if n % 3 else 90_000)
        for n in range(1500)
    ]
    events_df = make_events_df(spark, "age", ages).withColumn(
        "part", expr("nullif(event_id % 3, 0)")
    )
    expected = {
        group
        or None: statistics.median(age for age in ages[group::3] if age is not None)
        for group in range(3)
    }
    assert dict(exact_medians(events_df, ["age"], ["part"]).collect()) == expected
    assert (
        dict(
            scaling_statistics(events_df, ["part"]).select("part", "age_fill").collect()
        )
        == expected
    )


def test_spec_round_trips_through_json_and_rejects_reordered_features(spark):
    spec = FeatureSpec.fit(
        create_df(spark, made_up.edge_case_events(), schema.EVENT_SCHEMA)
    )
    assert FeatureSpec.from_json(spec.to_json()) == spec
    assert FeatureSpec.from_json(made_up.SPEC.to_json()) == made_up.SPEC
    spec_dict = json.loads(spec.to_json())
    with pytest.raises(ValueError, match="features"):
        FeatureSpec.from_json(
            json.dumps(spec_dict | {"features": spec_dict["features"][::-1]})
        )


def test_rejects_incomplete_scaler_constants(spark):
    constants_df = create_df(
        spark, made_up.edge_case_tables()["scaler_constants"][1:], schema.SCALER_SCHEMA
    )
    with pytest.raises(ValueError, match="each scaled feature"):
        FeatureSpec.from_constants(constants_df)


def test_pack_and_unpack_features_round_trip(spark):
    features_df = create_df(spark, made_up.edge_case_features(), schema.FEATURE_SCHEMA)
    unpacked_df = unpack_features(pack_features(features_df))
    assert unpacked_df.dtypes == features_df.dtypes
    assert_same_rows(records(unpacked_df), records(features_df))


def test_require_features_reports_missing_columns_and_type_mismatches(spark):
    features_df = (
        create_df(spark, [], schema.FEATURE_SCHEMA)
        .drop("gender")
        .withColumn("age_scaled", lit("x"))
    )
    with pytest.raises(
        ValueError,
        match="gender must be int but is absent; age_scaled must be double but is string",
    ):
        require_features(features_df)
