"""Logistic calibration (Platt scaling) of model scores against observed churn."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from ebbwatch.functions.numbers import nan_as_null
from ebbwatch.functions.quoting import literal
from ebbwatch.session import materialize

_MAX_STEPS = 200
_TOLERANCE = 1e-7


@dataclass(frozen=True)
class Calibration:
    """Linear mapping from score to churn log odds. Both coefficients are None if no unique finite fit exists."""

    slope: float | None = None
    intercept: float | None = None

    def probability(self, score_expr: str) -> str:
        """Return a SQL expression that converts a score to a calibrated probability."""
        log_odds = f"{literal(self.intercept)} + {literal(self.slope)} * {nan_as_null(score_expr)}"
        return f"1 / (1 + exp(-({log_odds})))"


def fit_calibration(counts_df: DataFrame) -> Calibration:
    """Fit an unregularized logistic regression to per-score class counts using Newton's method.

    Each iteration runs one aggregation over the distinct scores. A few iterations reach full precision.
    """
    counts_df = materialize(counts_df)
    stats = counts_df.selectExpr(
        "sum(positives) AS positives",
        "sum(negatives) AS negatives",
        "min(score) AS lowest",
        "max(score) - min(score) AS span",
        "min(score) FILTER (WHERE positives > 0) < max(score) FILTER (WHERE negatives > 0)"
        " AND min(score) FILTER (WHERE negatives > 0) < max(score) FILTER (WHERE positives > 0) AS overlap",
    ).first()
    # Separable classes have no finite fit: a steeper slope always increases the likelihood.
    if not stats.overlap:
        return Calibration()

    scaled_df = counts_df.selectExpr(
        "*", f"(score - {literal(stats.lowest)}) / {literal(stats.span)} AS x"
    )
    coefficients = np.array([math.log(stats.positives / stats.negatives), 0.0])
    step = np.zeros(2)
    best_log_likelihood = -math.inf
    for _ in range(_MAX_STEPS):
        log_likelihood, gradient, neg_hessian = _derivatives(
            scaled_df, *(coefficients + step)
        )
        if log_likelihood < best_log_likelihood - 1e-12 * abs(best_log_likelihood):
            step /= 2
            continue
        coefficients = coefficients + step
        step = np.linalg.solve(neg_hessian, gradient)
        best_log_likelihood = log_likelihood
        if np.all(np.abs(step) <= _TOLERANCE * (1 + np.abs(coefficients))):
            intercept, scaled_slope = coefficients + step
            return Calibration(
                float(scaled_slope / stats.span),
                float(intercept - scaled_slope * stats.lowest / stats.span),
            )
    raise ArithmeticError(f"The calibration did not converge in {_MAX_STEPS} steps")


def _derivatives(
    scaled_df: DataFrame, intercept: float, slope: float
) -> tuple[float, np.ndarray, np.ndarray]:
    """Return the log likelihood, gradient and negative Hessian at the given coefficients."""
    fitted_df = scaled_df.selectExpr(
        "x",
        f"{literal(intercept)} + {literal(slope)} * x AS z",
        "1 / (1 + exp(-z)) AS p",
        "positives - (positives + negatives) * p AS residual",
        "(positives + negatives) * p / (1 + exp(z)) AS weight",
        "positives * z - (positives + negatives) * (greatest(z, 0) + log1p(exp(-abs(z)))) AS likelihood",
    )
    terms = (
        "likelihood",
        "residual",
        "residual * x",
        "weight",
        "weight * x",
        "weight * x",
        "weight * x * x",
    )
    log_likelihood, *sums = fitted_df.selectExpr(
        *(f"sum({term})" for term in terms)
    ).first()
    return log_likelihood, np.array(sums[:2]), np.reshape(sums[2:], (2, 2))
