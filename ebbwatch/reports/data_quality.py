"""Feature quality checks and drift detection between live events and the training data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from ebbwatch import schema
from ebbwatch.functions.numbers import deviation
from ebbwatch.functions.times import utc_day
from ebbwatch.operators.columns import (
    melt_as_text,
    project,
    passthrough_columns,
    fill_missing_keys,
)
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.operators.features import encode_features, require_features
from ebbwatch.operators.gold import decoded_attributes
from ebbwatch.operators.ordering import running_totals

# A scaled value is an outlier if it lies more than this many standard deviations from the fitted mean.
OUTLIER_STDDEV_THRESHOLD = 4


def find_feature_violations(features: DataFrame) -> DataFrame:
    """Count `bad_rows` per event and `problem`. Raises if a feature column is missing or has the wrong type."""
    require_features(features)
    active_flag_counts = [
        " + ".join(
            f"CAST({schema.flag_feature(category, level)} <=> 1 AS INT)"
            for level in levels
        )
        for category, levels in schema.CATEGORY_LEVELS.items()
    ]
    binary_columns = ", ".join((*schema.BINARIES, *schema.FLAGS))
    checks = {
        "bad_code": f"least({binary_columns}) < 0 OR greatest({binary_columns}) > 1",
        "no_flag": f"least({', '.join(active_flag_counts)}) = 0",
        "many_flags": f"greatest({', '.join(active_flag_counts)}) > 1",
        "flat_scaling": " AND ".join(f"{name} = 0" for name in schema.SCALED_FEATURES),
        "undated": "event_timestamp IS NULL",
    }
    violation_counts = features.groupBy("event_id").agg(
        *(
            F.expr(f"count_if({check}) AS {problem}")
            for problem, check in checks.items()
        ),
        F.expr("IF(count(*) > 1, count(*), 0) AS repeated_event"),
    )
    return violation_counts.unpivot("event_id", None, "problem", "bad_rows").filter(
        "bad_rows > 0"
    )


def round_trip_changes(events: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Count the values per attribute that are unchanged, imputed, nulled or altered after encoding and decoding."""
    decoders = decoded_attributes(spec)
    originals = {f"{name}_given": name for name in decoders}
    features = encode_features(
        project(events, originals | passthrough_columns(schema.ATTRIBUTE_NAMES)), spec
    )
    outcome_exprs = {
        name: f"CASE WHEN {name} <=> {name}_given THEN 0 WHEN {name}_given IS NULL THEN 1"
        f" WHEN {name} IS NULL THEN 2 ELSE 3 END"
        for name in decoders
    }
    outcomes = project(
        project(features, passthrough_columns(originals) | decoders), outcome_exprs
    )
    outcome_names = ("unchanged", "null_filled", "made_null", "altered")
    by_column = outcomes.unpivot([], None, "column_name", "outcome").groupBy(
        "column_name"
    )
    counts = by_column.agg(
        *(
            F.expr(f"count_if(outcome = {code}) AS {name}")
            for code, name in enumerate(outcome_names)
        )
    )
    return fill_missing_keys(counts, "column_name", list(decoders)).fillna(0)


def text_drift(training: DataFrame, events: DataFrame) -> DataFrame:
    """Count levels unseen in training and compute the total variation `distance` for each text attribute."""
    unpivoted = melt_as_text(
        _union_with_source_flag(training, events),
        schema.TEXT_ATTRIBUTES,
        keep=["is_event"],
    )
    frequency_diff = f"try_divide(in_training, {training.count()}L) - try_divide(in_events, {events.count()}L)"
    metrics = {
        "training_levels": "count_if(in_training > 0)",
        "event_levels": "count_if(in_events > 0)",
        "unseen_levels": "count_if(in_training = 0)",
        "unseen_rows": "sum(IF(in_training = 0, in_events, 0))",
        "distance": f"sum(abs({frequency_diff})) / 2",
    }
    by_column = _count_by_source(unpivoted, "value_text").groupBy("column_name")
    drift = by_column.agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in metrics.items())
    )
    return fill_missing_keys(drift, "column_name", schema.TEXT_ATTRIBUTES).fillna(
        0, list(metrics.keys() - {"distance"})
    )


def number_drift(training: DataFrame, events: DataFrame) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov `distance` per numeric attribute and the smallest value attaining it.

    The distance is the maximum absolute difference between the empirical CDFs of the two tables,
    ignoring nulls. It is NULL if one table has no values, and the attribute is omitted if neither has any.
    """
    cast_exprs = {name: f"CAST({name} AS DOUBLE)" for name in schema.NUMBER_ATTRIBUTES}
    combined = project(
        _union_with_source_flag(training, events),
        {"is_event": "is_event", **cast_exprs},
    )
    value_counts = _count_by_source(
        combined.unpivot("is_event", None, "column_name", "value").dropna(), "value"
    )
    sums = {"training": "in_training", "events": "in_events"}
    cumulative_counts = running_totals(value_counts, ["value"], ["column_name"], sums)
    # Cross-multiply to keep the CDF differences as integers, so ties compare exactly.
    gap_expr = (
        "abs(CAST(training_before + in_training AS DECIMAL(18, 0)) * CAST(events_total AS DECIMAL(18, 0))"
        " - CAST(events_before + in_events AS DECIMAL(18, 0)) * CAST(training_total AS DECIMAL(18, 0))) AS gap"
    )
    sample_sizes = [
        col("training_total").alias("training_values"),
        col("events_total").alias("event_values"),
    ]
    gaps_by_column = cumulative_counts.selectExpr("*", gap_expr).groupBy(
        "column_name", *sample_sizes
    )
    return gaps_by_column.agg(
        F.expr("max(struct(gap, -value, value)) AS widest")
    ).selectExpr(
        "* EXCEPT (widest)",
        "try_divide(double(widest.gap), double(training_values) * event_values) AS distance",
        "IF(distance IS NULL, NULL, widest.value) AS widest_at",
    )


def _union_with_source_flag(training: DataFrame, events: DataFrame) -> DataFrame:
    columns = schema.ATTRIBUTE_NAMES
    return training.selectExpr("false AS is_event", *columns).union(
        events.selectExpr("true", *columns)
    )


def _count_by_source(unpivoted: DataFrame, value_column: str) -> DataFrame:
    return unpivoted.groupBy("column_name", value_column).agg(
        F.expr("count_if(NOT is_event) AS in_training"),
        F.expr("count_if(is_event) AS in_events"),
    )


def scaler_drift_by_day(events: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute each scaled feature's mean (expected 0), stddev (expected 1) and outlier count per UTC day."""
    summary_exprs = (
        f"struct(avg({name}) AS mean_shift, {deviation(name)} AS spread_ratio,"
        f" count_if(abs({name}) > {OUTLIER_STDDEV_THRESHOLD}) AS outliers) AS {name}"
        for name in schema.SCALED_FEATURES
    )
    by_day = encode_features(events, spec).groupBy(
        F.expr(f"{utc_day('event_timestamp')} AS event_date")
    )
    by_day = by_day.agg(count("*").alias("row_count"), *map(F.expr, summary_exprs))
    per_feature = by_day.unpivot(
        ["event_date", "row_count"], None, "feature_name", "summary"
    )
    return per_feature.select("event_date", "feature_name", "row_count", "summary.*")
