"""Tests of AUC and calibration against their mathematical definitions."""

import random

import numpy as np
import pytest

from ebbwatch import schema
from ebbwatch.queries.evaluation import daily_model_quality
from ebbwatch.queries.evaluation_sql import EXACT_DAILY_AUCS
from tests.support import run_sql


def test_approx_daily_auc_is_close_to_exact_auc(spark, data_dir):
    exact_auc_by_date = {
        row["event_date"]: row["auc"]
        for row in run_sql(EXACT_DAILY_AUCS, data_dir).to_pylist()
    }
    for daily_metrics in daily_model_quality(spark, data_dir).collect():
        assert daily_metrics.approx_auc == pytest.approx(
            exact_auc_by_date.get(daily_metrics.event_date), abs=0.004
        )


def assert_maximum_likelihood(calibration, labels, scores):
    """Assert that a further Newton step is negligible, which implies a maximum as the log-likelihood is concave."""
    labels = np.array(labels)
    scores = np.array(scores)
    fitted = np.exp(
        -np.logaddexp(0, -(calibration.intercept + calibration.slope * scores))
    )
    design = np.column_stack(
        [np.ones(len(scores)), (scores - scores.mean()) / scores.std()]
    )
    newton_step = np.linalg.solve(
        design.T * (fitted * (1 - fitted)) @ design, design.T @ (labels - fitted)
    )
    assert np.abs(newton_step).max() < 1e-7 * (
        1 + abs(calibration.slope) * scores.std()
    )
    assert fitted.mean() == pytest.approx(labels.mean(), abs=1e-8)
