"""Tests that approximate jobs stay within their documented error bounds and compute all other statistics exactly."""

import numpy as np
import pytest

from millwatch.columns import MEASURES
from millwatch.operators.gold import FEATURES
from millwatch.plans import drift, monitoring, profiling
from tests.support import run_sql


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(values, quantiles, probabilities, rank_error=0.001):
    assert list(quantiles) == sorted(quantiles)
    for quantile, probability in zip(quantiles, probabilities, strict=True):
        assert (values == quantile).any()
        assert (values < quantile).mean() <= probability + rank_error and (
            values <= quantile
        ).mean() >= probability - rank_error


def test_approximate_profiles(spark, folder):
    long_pdf = (
        run_sql("SELECT * FROM sensor_readings", folder)
        .to_pandas()
        .melt("circuit_id", list(MEASURES))
    )
    groups = (
        long_pdf[np.isfinite(long_pdf.value)].groupby(["circuit_id", "variable"]).value
    )
    profiles = profiling.describe_approx(spark, folder).collect()
    assert len(profiles) == groups.ngroups
    for row in profiles:
        values = groups.get_group(row[:2]).to_numpy()
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert row.mean_value == pytest.approx(values.mean())
        assert_quantiles(values, (row.p25, row.p50, row.p75), (0.25, 0.5, 0.75))


def test_approximate_latency_percentiles(spark, folder):
    predictions_sql = "SELECT DISTINCT *, prediction_time::DATE AS day FROM prediction_log WHERE isfinite(latency_ms)"
    rollup_sql = f"SELECT model_version, day, list(latency_ms) AS ms FROM ({predictions_sql}) GROUP BY model_version, ROLLUP (day)"
    groups = {
        (row["model_version"], row["day"]): np.array(row["ms"])
        for row in run_sql(rollup_sql, folder).to_pylist()
    }
    report = monitoring.latency_percentiles_approx(spark, folder).collect()
    assert len(report) == len(groups)
    for row in report:
        values = groups[row[:2]]
        assert (row.n_predictions, row.n_over_limit, row.max_ms) == (
            len(values),
            (values > 100).sum(),
            values.max(),
        )
        assert_quantiles(
            values, (row.p50_ms, row.p95_ms, row.p99_ms), (0.5, 0.95, 0.99)
        )
