"""Incremental filtering, upserts and deduplication for event history tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from ebbwatch import schema
from ebbwatch.functions.numbers import nan_as_null
from ebbwatch.functions.quoting import identifier
from ebbwatch.functions.times import timestamp_literal
from ebbwatch.operators.columns import project
from ebbwatch.operators.joins import filter_by_keys, lookup_join
from ebbwatch.session import materialize


def filter_after_watermark(
    df: DataFrame, watermark: datetime | None, column: str = "event_timestamp"
) -> DataFrame:
    """Return rows strictly after the watermark, or all rows if it is None. The filter is pushed down to the source."""
    return (
        df
        if watermark is None
        else df.filter(f"{column} > {timestamp_literal(watermark)}")
    )


def start_of_day(timestamp: datetime | None) -> datetime | None:
    """Truncate the timestamp to midnight UTC."""
    return timestamp and timestamp.astimezone(timezone.utc).replace(
        hour=0, minute=0, second=0, microsecond=0
    )


def filter_new_events(events: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the events whose `event_id` is not in `existing`.

    The anti join shuffles only IDs. Full rows are not shuffled as long as the new IDs fit in a broadcast.
    """
    incoming_ids, existing_ids = (
        df.select("event_id").distinct() for df in (events, existing)
    )
    return filter_by_keys(
        events, materialize(incoming_ids.join(existing_ids, "event_id", "left_anti"))
    )


def upsert_by_keys(keys: Sequence[str]) -> Callable[[DataFrame, DataFrame], DataFrame]:
    """Return a merge function in which an incoming row replaces all existing rows with the same key."""

    def upsert(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        return lookup_join(
            existing, incoming.select(*keys), keys, "left_anti"
        ).unionByName(incoming)

    return upsert


def keep_max_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with NULL sorting lowest.

    Uses an aggregate so that hot keys are reduced map-side, before the shuffle.
    """
    value_columns = ", ".join(
        identifier(name) for name in df.columns if name not in keys
    )
    max_rows = df.groupBy(*keys).agg(
        expr(f"max_by(struct({value_columns}), struct({', '.join(order_by)})) AS _kept")
    )
    return project(
        max_rows,
        {
            name: ("" if name in keys else "_kept.") + identifier(name)
            for name in df.columns
        },
    )


def latest_per_event(predictions: DataFrame) -> DataFrame:
    """Return the most recently written prediction for each event."""
    return keep_max_per_key(predictions, ["event_id"], ["row_id"])


def deduplicate_features(features: DataFrame) -> DataFrame:
    """Deduplicate by event, adding its row count as `copies` and its distinct row count as `versions`.

    The latest version is kept. Timestamp ties are broken by the smallest values, column by column,
    so the result never depends on row order.
    """
    value_columns = [
        name for name in features.columns if name not in ("event_id", "event_timestamp")
    ]
    sort_key = (
        "struct(event_timestamp IS NULL AS undated, -unix_micros(event_timestamp) AS earliness,"
        f" {', '.join(map(identifier, value_columns))}, event_timestamp)"
    )
    versions = features.groupBy(*features.columns).agg(count("*").alias("copies"))
    events = versions.groupBy("event_id").agg(
        expr(f"min({sort_key}) AS kept"),
        F.sum("copies").alias("copies"),
        count("*").alias("versions"),
    )
    output_exprs = (
        name if name == "event_id" else f"kept.{identifier(name)}"
        for name in features.columns
    )
    return events.selectExpr(*output_exprs, "copies", "versions")


def attach_predictions(features: DataFrame, predictions: DataFrame) -> DataFrame:
    """Left join each feature row to the `row_id` and scores of its event's latest prediction."""
    score_exprs = {
        "event_id": "event_id",
        "row_id": "row_id",
        schema.PREDICTION: schema.PREDICTION,
    }
    score_exprs |= {
        name: nan_as_null(name)
        for name in (schema.STAY_PROBABILITY, schema.CHURN_PROBABILITY)
    }
    return lookup_join(
        features,
        materialize(latest_per_event(project(predictions, score_exprs))),
        ["event_id"],
    )
