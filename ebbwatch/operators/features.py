"""Encode typed records as model features."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ebbwatch import schema
from ebbwatch.functions.encoding import encode_indicator, scaler_input, z_score
from ebbwatch.functions.quoting import identifier, literal
from ebbwatch.functions.times import window_start
from ebbwatch.operators.columns import replace_columns
from ebbwatch.operators.customers import cast_cells
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.operators.joins import lookup_join
from ebbwatch.operators.statistics import scaling_statistics

TRANSFORM_INTERVAL = timedelta(minutes=5)

# Upper bound on floating-point error in the z-score of a value equal to its batch mean.
_EPSILON = 1e-9


def encode_features(df: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Replace the attribute columns with the 42 features and the 0/1 label.

    This is a single projection with constant scaling parameters, so it supports streaming and a
    record's features never depend on other records.
    """
    scaled_exprs = {
        name: z_score(
            scaler_input(name, literal(scaler.fill_value)),
            literal(scaler.mean),
            literal(scaler.deviation),
        )
        for name, scaler in spec.scalers.items()
    }
    return _encode(df, scaled_exprs)


def encode_each_batch(
    events_df: DataFrame, interval: timedelta = TRANSFORM_INTERVAL
) -> DataFrame:
    """Encode each event-time window using its own medians, means and sample standard deviations.

    This backfills, in one job, the output of a scheduled job that refits on every run. Events without
    a timestamp form one batch. Statistics are aggregated and joined back, so no task holds a whole batch.
    """
    batched_df = events_df.withColumn(
        "batch_start", expr(window_start("event_timestamp", interval))
    )
    stats_columns = [
        f"{name}_{suffix}"
        for name in schema.SCALED_FEATURE_OF
        for suffix in ("fill", "mean", "std_sample")
    ]
    stats_df = scaling_statistics(batched_df, by=["batch_start"]).select(
        "batch_start", *stats_columns
    )
    scaled_exprs = {
        name: z_score(
            scaler_input(name, f"{name}_fill"), f"{name}_mean", f"{name}_std_sample"
        )
        for name in schema.SCALED_FEATURE_OF
    }
    encoded_df = _encode(
        lookup_join(batched_df, stats_df, ["batch_start"]), scaled_exprs
    ).drop(*stats_columns)
    return encoded_df.withColumns(
        {
            name: expr(f"IF(abs({name}) <= {literal(_EPSILON)}, 0D, {name})")
            for name in schema.SCALED_FEATURES
        }
    )


def _encode(df: DataFrame, scaled_exprs: Mapping[str, str]) -> DataFrame:
    exprs = {
        name: encode_indicator(name, labels[1])
        for name, labels in schema.BINARY_LABELS.items()
    }
    exprs[schema.DEPENDENTS] = f"coalesce({schema.DEPENDENTS}, 0)"
    for category, levels in schema.CATEGORY_LEVELS.items():
        exprs |= {
            schema.flag_feature(category, level): encode_indicator(category, level)
            for level in levels
        }
    exprs |= {
        feature: scaled_exprs[name]
        for name, feature in schema.SCALED_FEATURE_OF.items()
    }
    exprs[schema.LABEL] = encode_indicator(schema.LABEL, schema.CHURNED)
    ordered_exprs = {name: exprs[name] for name in (*schema.FEATURES, schema.LABEL)}
    return replace_columns(df, schema.ATTRIBUTE_NAMES, ordered_exprs)


def build_training_set(raw_df: DataFrame) -> tuple[DataFrame, FeatureSpec]:
    """Encode raw customer records as features and a label, and return them with the fitted spec.

    Drops identity and location columns, as well as churn reasons, which would leak the label.
    """
    unused_columns = [
        field.name for field in schema.CUSTOMER_FIELDS if field not in schema.ATTRIBUTES
    ]
    typed_df = cast_cells(raw_df.drop(*unused_columns))
    spec = FeatureSpec.fit(typed_df)
    return encode_features(typed_df, spec), spec


def require_features(df: DataFrame) -> None:
    """Raise ValueError if any of the 42 feature columns is missing or has the wrong type."""
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = [
        f"{name} must be {expected_type.simpleString()} but is {actual_types[name].simpleString() if name in actual_types else 'absent'}"
        for name, expected_type in schema.FEATURE_TYPES.items()
        if actual_types.get(name) != expected_type
    ]
    if errors:
        raise ValueError("; ".join(errors))


def feature_array(feature_names: Sequence[str] = schema.FEATURES) -> str:
    """Return a SQL expression that combines the given columns into an array of doubles."""
    return f"CAST(array({', '.join(map(identifier, feature_names))}) AS ARRAY<DOUBLE>)"


def pack_features(
    df: DataFrame, feature_names: Sequence[str] = schema.FEATURES
) -> DataFrame:
    """Replace the feature columns with a `features` array, storing their names in its column metadata."""
    packed_df = replace_columns(
        df, feature_names, {"features": feature_array(feature_names)}
    )
    return packed_df.withMetadata("features", {"feature_names": list(feature_names)})


def unpack_features(df: DataFrame) -> DataFrame:
    """Expand the `features` array into named columns with their schema types. Inverse of `pack_features`."""
    feature_names = df.schema["features"].metadata.get("feature_names", schema.FEATURES)
    exprs = {
        name: f"CAST(features[{index}] AS {schema.FEATURE_TYPES.get(name, schema.DOUBLE).simpleString()})"
        for index, name in enumerate(feature_names)
    }
    return replace_columns(df, ["features"], exprs)
