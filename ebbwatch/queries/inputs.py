"""Shared helpers for loading the saved model from a query's input directory."""

from __future__ import annotations

from ebbwatch.model.forest import Forest
from ebbwatch.model.registry import ChurnModel
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.sources.warehouse import Dataset


def load_feature_spec(dataset: Dataset) -> FeatureSpec:
    """Load the scaling parameters saved with the forest."""
    return FeatureSpec.from_constants(dataset.read("scaler_constants"))


def load_forest(dataset: Dataset) -> Forest:
    """Load the saved forest."""
    return Forest(dataset.read("forest_nodes"))


def load_model(dataset: Dataset) -> ChurnModel:
    """Load the saved forest and its scaling parameters."""
    return ChurnModel(load_forest(dataset), load_feature_spec(dataset))
