"""Running aggregates for streaming or batch DataFrames. Write streaming results with `StreamRun.upsert`.

None uses a watermark, since that would drop late rows. State is one small row per group, and each
task performs partial aggregation before the shuffle.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ebbwatch import schema
from ebbwatch.functions.encoding import scaler_input
from ebbwatch.functions.numbers import deviation, nan_as_null
from ebbwatch.functions.quoting import literal
from ebbwatch.functions.times import to_micros, window_start
from ebbwatch.operators.columns import melt, melt_as_text, project, passthrough_columns
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.operators.features import TRANSFORM_INTERVAL
from ebbwatch.operators.messages import parse_messages


def running_value_counts(events: DataFrame) -> DataFrame:
    """Compute the count and first and last event times per (column_name, value_text) of the text attributes."""
    melted_df = melt_as_text(events, schema.TEXT_ATTRIBUTES, keep=["event_timestamp"])
    return melted_df.groupBy("column_name", "value_text").agg(
        count("*").alias("weight"),
        F.min("event_timestamp").alias("first_seen"),
        F.max("event_timestamp").alias("last_seen"),
    )


def running_scaler_statistics(events: DataFrame, spec: FeatureSpec) -> DataFrame:
    """Compute the mean and standard deviations per `feature_name`, as if refitting on all events so far."""
    inputs = {
        f"{name}_input": scaler_input(name, literal(scaler.fill_value))
        for name, scaler in spec.scalers.items()
    }
    summaries = [
        f"struct(count_if({name} IS NULL) AS null_count, avg({name}_input) AS mean_value,"
        f" {deviation(f'{name}_input')} AS std_population,"
        f" {deviation(f'{name}_input', sample=True)} AS std_sample) AS {feature}"
        for name, feature in schema.SCALED_FEATURE_OF.items()
    ]
    totals = project(events, passthrough_columns(spec.scalers) | inputs).selectExpr(
        "count(*) AS row_count", *summaries
    )
    value_columns = {
        feature: {"summary": feature} for feature in schema.SCALED_FEATURES
    }
    per_feature = melt(
        totals.filter("row_count > 0"), ["row_count"], "feature_name", value_columns
    )
    return per_feature.select("feature_name", "row_count", "summary.*")


def ingest_health(
    messages: DataFrame, window: timedelta = TRANSFORM_INTERVAL
) -> DataFrame:
    """Compute message counts, rejection counts and accepted-message lag per arrival `window_start`."""
    arrivals = parse_messages(messages).selectExpr(
        f"{window_start('appended_at', window)} AS window_start",
        "reason IS NULL AS sound",
        "IF(reason IS NULL, unix_micros(appended_at) - unix_micros(event_timestamp), NULL) AS delay",
    )
    return arrivals.groupBy("window_start").agg(
        expr("count(*) AS message_count"),
        expr("count_if(sound) AS accepted"),
        expr("count_if(NOT sound) AS rejected"),
        expr("count_if(sound AND delay IS NULL) AS undated"),
        expr(f"count_if(delay > {to_micros(window)}L) AS late"),
        expr("count_if(delay < 0) AS ahead"),
        expr("max(delay) AS max_delay_micros"),
    )


def risk_by_window(
    predictions: DataFrame, length: str = "1 hour", slide: str = "20 minutes"
) -> DataFrame:
    """Compute the predicted churner count and the mean and max churn probability per sliding event-time window."""
    probability = nan_as_null(schema.CHURN_PROBABILITY)
    windows = predictions.groupBy(F.window("uploaded_date", length, slide)).agg(
        expr("count(*) AS row_count"),
        expr(f"count_if({schema.PREDICTION} = 1) AS predicted_churners"),
        expr(f"avg({probability}) AS mean_probability"),
        expr(f"max({probability}) AS max_probability"),
    )
    return windows.selectExpr(
        "window.start AS window_start", "window.end AS window_end", "* EXCEPT (window)"
    )
