"""Tests for drift detection between arbitrary tables, checked against a NumPy reference implementation."""

from datetime import date

import numpy as np
import pytest

from millwatch.functions.drift import kolmogorov_sf, psi_band
from millwatch.operators.drift import drift_report, drift_summary
from millwatch.operators.past_drift import compare_with_history
from millwatch.plans import drift as drift_jobs
from millwatch.session import create_small_df
from millwatch.sources.store import Output


def table(spark, **columns):
    return create_small_df(
        spark, zip(*columns.values()), ", ".join(f"{name} double" for name in columns)
    )


def reference_ks_and_psi(reference, current):
    points = np.concatenate([reference, current])[:, None]
    ks_stat = np.abs(
        (reference <= points).mean(axis=1) - (current <= points).mean(axis=1)
    ).max()
    bin_edges = np.unique(np.percentile(reference, range(0, 101, 10)).round(9))
    counts = np.array(
        [np.histogram(sample, bin_edges)[0] + 1 for sample in (reference, current)]
    )
    reference_probs, current_probs = counts / np.maximum(
        counts.sum(axis=1, keepdims=True), 1
    )
    return ks_stat, (current_probs - reference_probs) @ np.log(
        current_probs / reference_probs
    )


def test_statistics_match_numpy_and_only_shifted_columns_are_flagged(either_way):
    rng = np.random.default_rng(0)
    reference = {name: rng.normal(0, 1, 600) for name in ("same", "shifted", "outside")}
    current = {
        name: rng.normal(shift, 1, 400) for name, shift in zip(reference, (0, 2, 50))
    }
    reference |= {"constant": np.full(600, 7.1), "two_values": np.arange(600) // 590.0}
    current |= {"constant": np.full(400, 7.1), "two_values": np.arange(400) // 100.0}
    report_df = drift_report(
        table(either_way, **reference), table(either_way, **current)
    )
    rows = {row.measure_name: row for row in report_df.collect()}
    for name in reference:
        assert (rows[name].ks_stat, rows[name].psi) == pytest.approx(
            reference_ks_and_psi(reference[name], current[name])
        )
    assert (
        rows["same"].psi < 0.05
        and rows["shifted"].psi > 0.5
        and rows["constant"].ks_p == 1
    )
    assert {name for name, row in rows.items() if row.drift} == {
        "shifted",
        "outside",
        "two_values",
    }
    assert drift_summary(report_df).collect() == [(5, 3, 0.6)]


def test_compares_only_shared_numeric_columns_with_at_least_ten_values(spark):
    values = np.arange(20.0)
    sparse = [*np.arange(9.0), np.inf, *[np.nan, None] * 5]
    reference_df = table(spark, shared=values, sparse=sparse, own=values).selectExpr(
        "*", "'1' AS note", "1 AS whole"
    )
    current_df = table(spark, shared=values, sparse=values).selectExpr(
        "*", "'1' AS note", "1 AS whole"
    )
    assert sorted(
        row.measure_name for row in drift_report(reference_df, current_df).collect()
    ) == ["shared", "whole"]
    with pytest.raises(ValueError, match="share no column"):
        drift_report(reference_df, current_df, ["own"])


def test_compares_each_period_with_all_previous_periods(either_way):
    rng = np.random.default_rng(1)
    weeks = [
        rng.normal(shift, 1, n).round(1)
        for shift, n in ((0, 60), (0, 5), (1, 90), (-9, 40))
    ]
    rows = [
        (date(2024, 1, 1 + 7 * week_index), value)
        for week_index, values in enumerate(weeks)
        for value in values
    ]
    comparison_df = compare_with_history(
        create_small_df(either_way, rows, "week date, x double"), ["x"], "week", "name"
    )
    stats_by_week = {
        row.week.day // 7: (row.ks_stat, row.psi, row.ref_mean)
        for row in comparison_df.collect()
    }
    assert sorted(stats_by_week) == [2, 3]
    for week_index, stats in stats_by_week.items():
        history = np.concatenate(weeks[:week_index])
        assert stats == pytest.approx(
            (*reference_ks_and_psi(history, weeks[week_index]), history.mean())
        )


def test_summary_includes_tables_that_share_only_id_columns(spark, tmp_path):
    values = np.arange(20.0)
    output = Output(spark, tmp_path)
    tables = {
        "moved": table(spark, x=values + 50, row_id=values),
        "unrelated": table(spark, row_id=values, X=values),
    }
    report_df = drift_jobs.compare_tables(
        table(spark, row_id=values, x=values), tables, output
    )
    assert report_df.select("current_table", "column_name", "ks_stat").collect() == [
        ("moved", "x", 1.0)
    ]
    assert sorted(output.table("table_drift").read().collect()) == [
        ("moved", 1, 1, 1.0),
        ("unrelated", 0, 0, 0.0),
    ]


def test_kolmogorov_sf_matches_published_critical_values(spark):
    expected = {
        0.0: 1.0,
        0.03: 1.0,
        0.82757: 0.5,
        1.22385: 0.1,
        1.35810: 0.05,
        1.62762: 0.01,
        30.0: 0.0,
    }
    actual_df = table(spark, x=list(expected)).selectExpr("x", kolmogorov_sf("x"))
    assert dict(actual_df.collect()) == pytest.approx(expected, abs=1e-5)


def test_moderate_psi_band_includes_both_bounds(spark):
    bands_df = table(spark, psi=[0.099, 0.1, 0.25, 0.251]).selectExpr(psi_band("psi"))
    assert [band for (band,) in bands_df.collect()] == [
        "none",
        "moderate",
        "moderate",
        "significant",
    ]


def test_drift_report_job_returns_report_and_writes_summary(spark, odd_dir, tmp_path):
    report_df = drift_jobs.drift_report(
        spark, odd_dir, tmp_path, ["ore_pulp_density", "flot_col_01_level"]
    )
    assert dict(report_df.select("measure_name", "drift").collect()) == {
        "ore_pulp_density": True,
        "flot_col_01_level": False,
    }
    assert Output(spark, tmp_path).table("drift_summary").read().collect() == [
        (2, 1, 0.5)
    ]
