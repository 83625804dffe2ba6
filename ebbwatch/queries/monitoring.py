"""Data profiling and table monitoring queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.operators import profiling, sampling
from ebbwatch.operators.customers import cast_cells
from ebbwatch.operators.statistics import approximate_medians
from ebbwatch.queries.inputs import load_feature_spec
from ebbwatch.reports import data_quality, progress
from ebbwatch.schema import AMOUNTS, ATTRIBUTE_NAMES, NUMERICS
from ebbwatch.sources.warehouse import Dataset, Warehouse
from ebbwatch.streaming.monitors import running_scaler_statistics, running_value_counts
from ebbwatch.streaming.run import StreamRun


def _load_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_cells(Dataset(spark, data_dir).read("customer_snapshot", spread=True))


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each attribute in the customer snapshot."""
    return profiling.value_frequencies(
        _load_customers(spark, data_dir), ATTRIBUTE_NAMES
    )


def resample_marginals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one synthetic record per customer, sampling each attribute from its marginal distribution."""
    return sampling.resample_marginals(
        _load_customers(spark, data_dir), ATTRIBUTE_NAMES
    )


def approx_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate medians of the amount and numeric columns in the raw events."""
    return approximate_medians(
        Dataset(spark, data_dir).read("raw_events"), AMOUNTS + NUMERICS
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw event attribute using sketches: null count, distinct count and most frequent value."""
    return profiling.sketch_columns(
        Dataset(spark, data_dir).read("raw_events", spread=True), ATTRIBUTE_NAMES
    )


def stream_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert running counts and first/last seen timestamps for each text value in the raw event stream."""
    warehouse = Warehouse.scratch(spark)
    counts_table = warehouse.table("value_counts")
    counts_stream = running_value_counts(Dataset(spark, data_dir).stream("raw_events"))
    StreamRun(warehouse.checkpoint("values")).upsert(
        counts_stream, counts_table, ["column_name", "value_text"]
    )
    return counts_table.read()


def stream_scaler_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the running mean and standard deviation of each scaler input in the raw event stream."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    stats_table = warehouse.table("scaler_statistics")
    stats_stream = running_scaler_statistics(
        dataset.stream("raw_events"), load_feature_spec(dataset)
    )
    StreamRun(warehouse.checkpoint("statistics")).upsert(
        stats_stream, stats_table, ["feature_name"]
    )
    return stats_table.read()


def stage_high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water mark and pending row count of the raw, feature and prediction tables."""
    dataset = Dataset(spark, data_dir)
    predictions = dataset.read("event_predictions").withColumnRenamed(
        "uploaded_date", "event_timestamp"
    )
    return progress.stage_progress(
        {
            "raw": dataset.read("raw_events"),
            "features": dataset.read("event_features"),
            "predictions": predictions,
        }
    )


def late_event_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw events that a strict timestamp cursor could skip, with their delays."""
    return progress.out_of_order_events(Dataset(spark, data_dir).read("raw_events"))


def cursor_loss_by_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the topic messages that a timestamp cursor would ingest or miss in each five-minute run."""
    return progress.cursor_losses(
        Dataset(spark, data_dir).read("event_messages", spread=True)
    )


def validate_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the on-disk schema of the feature files and return the events that fail data quality checks."""
    return data_quality.find_feature_violations(
        spark.read.parquet(Dataset(spark, data_dir).path("event_features"))
    )


def round_trip_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw values of each attribute that would differ in the gold table after encoding and decoding."""
    dataset = Dataset(spark, data_dir)
    return data_quality.round_trip_changes(
        dataset.read("raw_events", spread=True), load_feature_spec(dataset)
    )


def category_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in text attributes between the customer snapshot and the raw events."""
    dataset = Dataset(spark, data_dir)
    return data_quality.text_drift(
        cast_cells(dataset.read("customer_snapshot")), dataset.read("raw_events")
    )


def number_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift in numeric attributes between the customer snapshot and the raw events."""
    return data_quality.number_drift(
        _load_customers(spark, data_dir), Dataset(spark, data_dir).read("raw_events")
    )


def daily_scaler_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the saved scalers standardize each day's events."""
    dataset = Dataset(spark, data_dir)
    return data_quality.scaler_drift_by_day(
        dataset.read("raw_events"), load_feature_spec(dataset)
    )
