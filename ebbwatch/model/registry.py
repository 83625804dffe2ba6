"""Versioned model storage that tracks which version is promoted for scoring."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

from ebbwatch.model.forest import Forest
from ebbwatch.operators.feature_spec import FeatureSpec
from ebbwatch.schema import FEATURES, NODE_SCHEMA
from ebbwatch.sources.files import HadoopPath


@dataclass(frozen=True)
class ChurnModel:
    """A forest with its feature spec, if known, and training metadata."""

    forest: Forest
    spec: FeatureSpec | None = None
    notes: Mapping[str, object] = field(default_factory=dict)


class ModelRegistry:
    """A directory of versioned models. Both models and promotions are append-only."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = HadoopPath(spark, path)

    def save(self, model: ChurnModel, promote: bool = False) -> int:
        """Save the model as a new version and return the version number."""
        version = (self.root / "versions").highest_number() + 1
        version_dir = self._folder(version)
        model.forest.nodes.select(*NODE_SCHEMA.names).write.parquet(
            str(version_dir / "nodes")
        )
        if model.spec:
            (version_dir / "feature_spec.json").write_text(model.spec.to_json())
        # Write model.json last because it acts as the commit marker.
        (version_dir / "model.json").publish_text(
            json.dumps({"features": FEATURES, "notes": model.notes}, indent=2)
        )
        if promote:
            self.promote(version)
        return version

    def promote(self, version: int) -> None:
        """Promote a version for scoring. To roll back, promote an earlier version."""
        self._description(version)
        promotions_dir = self.root / "promotions"
        (promotions_dir / f"{promotions_dir.highest_number() + 1:06d}").publish_text(
            str(version)
        )

    def promoted_version(self) -> int | None:
        """Return the currently promoted version, or None if there is none."""
        latest_promotion = (self.root / "promotions").highest_number()
        return (
            int((self.root / f"promotions/{latest_promotion:06d}").read_text())
            if latest_promotion
            else None
        )

    def load(self, version: int | None = None) -> ChurnModel:
        """Load a model version, defaulting to the promoted one."""
        version = version or self.promoted_version()
        if version is None:
            raise FileNotFoundError(f"No model has been promoted in {self.root}")
        notes = self._description(version)["notes"]
        version_dir = self._folder(version)
        spec_path = version_dir / "feature_spec.json"
        spec = (
            FeatureSpec.from_json(spec_path.read_text()) if spec_path.exists() else None
        )
        return ChurnModel(
            Forest(
                self.spark.read.schema(NODE_SCHEMA).parquet(str(version_dir / "nodes"))
            ),
            spec,
            notes,
        )

    def _folder(self, version: int) -> HadoopPath:
        return self.root / f"versions/{version:06d}"

    def _description(self, version: int) -> dict:
        metadata_path = self._folder(version) / "model.json"
        if not metadata_path.exists():
            raise FileNotFoundError(f"There is no model {version} in {self.root}")
        return json.loads(metadata_path.read_text())
