"""Model evaluation queries for the stored scores and the saved forest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ebbwatch.queries.inputs import load_forest
from ebbwatch.reports import model_quality
from ebbwatch.sources.warehouse import Dataset


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact AUC of the stored scores, overall and per category level."""
    return model_quality.auc_by_segment(
        Dataset(spark, data_dir).read("event_predictions")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC curve of the stored scores, with true and false positives at every threshold."""
    return model_quality.threshold_curve(
        Dataset(spark, data_dir).read("event_predictions")
    )


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and an approximate AUC for each day of stored predictions."""
    return model_quality.quality_by_day(
        Dataset(spark, data_dir).read("event_predictions")
    )


def risk_decile_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute predicted and observed churn per decile of the scored events, highest risk first."""
    return model_quality.decile_lift(Dataset(spark, data_dir).read("event_predictions"))


def forest_size_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the saved forest on the stored events at increasing tree counts, up to the full forest."""
    dataset = Dataset(spark, data_dir)
    return model_quality.quality_by_forest_size(
        dataset.read("event_features", spread=True), load_forest(dataset)
    )


def compare_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize where the saved forest agrees and disagrees with the stored predictions."""
    dataset = Dataset(spark, data_dir)
    return model_quality.changed_decisions(
        dataset.read("event_predictions", spread=True), load_forest(dataset)
    )


def feature_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's univariate AUC against the churn label."""
    return model_quality.auc_by_feature(
        Dataset(spark, data_dir).read("event_features", spread=True)
    )
