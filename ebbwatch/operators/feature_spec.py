"""Fitted scaling parameters, shared by training, scoring and decoding to keep them consistent."""

from __future__ import annotations

import hashlib
import json
from collections.abc import Mapping
from dataclasses import asdict, astuple, dataclass

from pyspark.sql import DataFrame, SparkSession

from ebbwatch import schema
from ebbwatch.operators.columns import create_summary_table
from ebbwatch.operators.statistics import scaling_statistics

_FEATURE_LAYOUT = {
    "features": list(schema.FEATURES),
    "levels": {name: list(levels) for name, levels in schema.CATEGORY_LEVELS.items()},
    "binary_labels": {
        name: list(labels) for name, labels in schema.BINARY_LABELS.items()
    },
}
_DESCRIPTION_SCHEMA = (
    "feature_name string, source_column string, null_count bigint, clipped_count bigint,"
    " fill_value double, mean_value double, std_population double, std_sample double"
)


@dataclass(frozen=True)
class Scaler:
    """Imputation and scaling parameters for an amount or numeric column. Amounts use the moments of ln(1 + x)."""

    mean: float
    deviation: float
    fill_value: float = 0.0


@dataclass(frozen=True)
class ColumnStatistics:
    """Statistics computed for an amount or numeric column during fitting."""

    null_count: int
    clipped_count: int
    fill_value: float
    mean_value: float
    std_population: float
    std_sample: float


@dataclass(frozen=True)
class FeatureSpec:
    """One scaler per attribute, plus the underlying statistics if the spec was produced by `fit`."""

    scalers: Mapping[str, Scaler]
    statistics: Mapping[str, ColumnStatistics] | None = None

    @classmethod
    def fit(
        cls, df: DataFrame, sample_deviation: bool = False, exact_medians: bool = True
    ) -> FeatureSpec:
        """Fit a spec on typed records. Numeric columns are imputed with their median, amounts with 0."""
        stats_row = scaling_statistics(df, exact=exact_medians).first()
        suffixes = ("nulls", "clipped", "fill", "mean", "std_population", "std_sample")
        stats_by_column = {
            name: ColumnStatistics(
                *(stats_row[f"{name}_{suffix}"] for suffix in suffixes)
            )
            for name in schema.SCALED_FEATURE_OF
        }
        scalers = {
            name: Scaler(
                stats.mean_value,
                stats.std_sample if sample_deviation else stats.std_population,
                stats.fill_value,
            )
            for name, stats in stats_by_column.items()
        }
        return cls(scalers, stats_by_column)

    @classmethod
    def from_constants(cls, constants_df: DataFrame) -> FeatureSpec:
        """Build a spec from a table of fill_value, mean_value and std_value, with one row per scaled feature."""
        rows = constants_df.take(len(schema.SCALED_FEATURES) + 1)
        if sorted(row.feature_name for row in rows) != sorted(schema.SCALED_FEATURES):
            raise ValueError(
                "The scaler constants must hold exactly one row for each scaled feature"
            )
        scalers = {
            row.feature_name: Scaler(row.mean_value, row.std_value, row.fill_value)
            for row in rows
        }
        return cls(
            {
                name: scalers[feature]
                for name, feature in schema.SCALED_FEATURE_OF.items()
            }
        )

    @classmethod
    def from_json(cls, text: str) -> FeatureSpec:
        """Deserialize `to_json` output, rejecting specs saved with different features, levels or binary labels."""
        payload = json.loads(text)
        mismatched_keys = [
            key for key, expected in _FEATURE_LAYOUT.items() if payload[key] != expected
        ]
        if mismatched_keys:
            raise ValueError(
                f"The saved spec differs from this library in its {' and '.join(mismatched_keys)}"
            )
        stats_by_column = {
            name: ColumnStatistics(**fields)
            for name, fields in (payload["statistics"] or {}).items()
        }
        return cls(
            {name: Scaler(**fields) for name, fields in payload["scalers"].items()},
            stats_by_column or None,
        )

    def to_json(self) -> str:
        """Serialize the spec along with the feature order, category levels and binary labels."""
        return json.dumps(_FEATURE_LAYOUT | asdict(self), indent=2)

    @property
    def fingerprint(self) -> int:
        """A 64-bit hash of the feature layout and scalers, used to detect encoding differences."""
        scalers = sorted(
            (name, *map(float, astuple(scaler)))
            for name, scaler in self.scalers.items()
        )
        return int.from_bytes(
            hashlib.sha256(json.dumps([_FEATURE_LAYOUT, scalers]).encode()).digest()[
                :8
            ],
            signed=True,
        )

    def describe(self, spark: SparkSession) -> DataFrame:
        """Return the statistics of a fitted spec, with one row per scaled feature."""
        if self.statistics is None:
            raise ValueError("Only a fitted spec has statistics")
        rows = [
            (schema.SCALED_FEATURE_OF[name], name, *astuple(stats))
            for name, stats in self.statistics.items()
        ]
        return create_summary_table(spark, rows, _DESCRIPTION_SCHEMA)
