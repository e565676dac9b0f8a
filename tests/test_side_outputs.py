"""Tests for the side output tables that jobs write in addition to their main result."""

import numpy as np
import pytest

from millwatch.columns import TARGETS
from millwatch.operators.gold import FEATURES
from millwatch.plans import monitoring, profiling, scoring
from millwatch.sources.store import Output
from millwatch.streaming import labels, statistics
from tests.support import assert_same_rows, run_sql, get_sql_by_job

SQL_BY_JOB = get_sql_by_job()


def stored(spark, out_dir, table_name):
    return Output(spark, out_dir).table(table_name).read()


def test_eda_report_writes_statistics_histograms_and_baseline(spark, odd_dir, tmp_path):
    report_pdf = profiling.eda_report(spark, odd_dir, tmp_path).toPandas()
    job_by_table = {
        "measure_statistics": "describe_measures",
        "interval_statistics": "sampling_intervals",
        "histograms": "sensor_histograms",
        "mean_baseline": "naive_baseline",
    }
    for table, job in job_by_table.items():
        assert_same_rows(
            stored(spark, tmp_path, table).toArrow(), run_sql(SQL_BY_JOB[job], odd_dir)
        )
    assert stored(spark, tmp_path, "fresh_targets").count() == report_pdf.n_fresh.sum()


def test_residual_spc_writes_residuals_and_signals_for_both_targets(
    spark, odd_dir, tmp_path
):
    scoring.residual_spc(spark, odd_dir, tmp_path)
    assert {
        row.target_name for row in stored(spark, tmp_path, "residuals").collect()
    } == set(TARGETS)
    signals_df = stored(spark, tmp_path, "residual_signals")
    assert_same_rows(
        signals_df.toArrow(), run_sql(SQL_BY_JOB["residual_spc_summary"], odd_dir)
    )


def test_alert_thresholds_are_configurable(spark, odd_dir, tmp_path):
    monitoring.monitor_alerts(
        spark, odd_dir, tmp_path, latency_limit_ms=1.0, psi_limit=1e9
    )
    alert_counts_df = (
        stored(spark, tmp_path, "alerts").groupBy("kind", "threshold").count()
    )
    assert alert_counts_df.collect() == [("latency", 1.0, 12)]


@pytest.mark.parametrize(
    "job, table, rule",
    [
        (
            statistics.stream_sliding_stats,
            "set_aside",
            "WHERE ts IS NULL OR received_at > ts + INTERVAL 2 HOUR",
        ),
        (
            labels.stream_fresh_labels,
            "out_of_order",
            "QUALIFY ts < max(ts) OVER (PARTITION BY circuit_id ORDER BY received_at, reading_id)",
        ),
    ],
    ids=["late", "out of order"],
)
def test_streams_quarantine_late_and_out_of_order_readings(
    spark, odd_dir, tmp_path, job, table, rule
):
    job(spark, odd_dir, tmp_path, n_batches=2)
    expected = run_sql(
        f"SELECT DISTINCT reading_id FROM sensor_readings {rule}", odd_dir
    )
    assert len(expected)
    assert_same_rows(
        stored(spark, tmp_path, table).select("reading_id").toArrow(), expected
    )
