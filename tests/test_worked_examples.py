"""Test jobs on small synthetic plant datasets whose expected results can be calculated by hand."""

import pytest

from millwatch.columns import (
    AMINA_COL,
    DENSITY_COL,
    IRON_COL,
    MEASURES,
    PH_COL,
    SILICA_COL,
)
from millwatch.plans import charts, drift, profiling, registry, scoring, whatif
from tests import plant
from tests.plant import at, make_stump

# Baseline readings with a mean of 10 and a sample standard deviation of exactly 1.
BASELINE = [10.0] * 86 + [
    10 + sign * offset
    for offset in (2.5, 2.5, 2.5, 2.5, 3, 3, 6.5**0.5)
    for sign in (1, -1)
]


def write(data_dir, hours_apart=1.0, trees=None, **measures):
    """Write a single-circuit dataset with an iron model per alias in ``trees``; omitted measures default to 1."""
    rows = [
        dict.fromkeys(MEASURES, 1.0)
        | dict(zip(measures, values), reading_id=i, circuit_id=1)
        | dict.fromkeys(("ts", "received_at"), at(i * hours_apart))
        for i, values in enumerate(zip(*measures.values()))
    ]
    runs = list(enumerate((trees or {}).items()))
    return plant.write(
        data_dir,
        sensor_readings=rows,
        model_aliases=[
            (run_id, IRON_COL, alias, run_id, at(0)) for run_id, (alias, _) in runs
        ],
        model_trees=[
            (100 * run_id + i, run_id, i, nodes)
            for run_id, (_, run_trees) in runs
            for i, nodes in enumerate(run_trees)
        ],
    )


def constant(value):
    return [{"leaf_value": value}]


def test_spike_triggers_sudden_alert_and_small_shift_triggers_slow_alert(
    spark, tmp_path
):
    data_dir = write(
        tmp_path, **{PH_COL: BASELINE + [10.0] * 10 + [14.0] + [10.0] * 10 + [8.0] * 5}
    )
    alerts_df = charts.operator_alerts(spark, data_dir).drop(
        "circuit_id", "sensor", "started_at", "ended_at"
    )
    assert sorted(alerts_df.collect()) == [
        ("slow", "down", 123, 3, True),
        ("sudden", "up", 110, 1, False),
    ]


def test_parameter_sweep_counts_signals_after_shift_per_setting(spark, tmp_path):
    sweep_df = charts.chart_parameter_sweep(
        spark, write(tmp_path, **{PH_COL: BASELINE + [10.0] * 50 + [12.0] * 10})
    )
    signal_counts = {
        (row.chart_type, row.sensitivity, row.width): row.n_later_signals
        for row in sweep_df.collect()
    }
    assert [
        signal_counts["cusum", *setting] for setting in ((1, 4), (1, 6), (3, 3), (3, 5))
    ] == [8, 6, 4, 0]
    assert [signal_counts["ewma", 0.5, width] for width in (2, 3, 4)] == [
        9,
        8,
        0,
    ] and len(signal_counts) == 92


def test_early_stopping_triggers_after_thirty_trees_without_improvement(
    spark, tmp_path
):
    trees = [constant(value) for value in (1.0, 2.0, *[0.0] * 30, 1.0)]
    curve_df = registry.early_stopping_curve(
        spark, write(tmp_path, trees={"production": trees}, **{IRON_COL: [4.0] * 700})
    )
    expected = [
        (3, True, False),
        (1, True, True),
        *[(1, True, False)] * 30,
        (0, False, False),
    ]
    assert [row[2:] for row in sorted(curve_df.collect())] == expected


def test_wasserstein_distance_measures_distribution_shift(spark, tmp_path):
    data_dir = write(tmp_path, **{PH_COL: [8.0, 12.0] * 35 + [0.0] * 15 + [11.0] * 15})
    distances = {
        row.measure_name: row[1:]
        for row in drift.wasserstein_drift(spark, data_dir).collect()
    }
    assert distances[PH_COL] == (70, 15, 2.0, 1.0) and distances[AMINA_COL] == (
        70,
        15,
        0.0,
        None,
    )


def test_target_drift_compares_each_week_with_all_previous_weeks(spark, tmp_path):
    iron_values = [1.0, 2.0] * 7 + [2.0, 3.0] * 7 + [4.0, 5.0] * 7
    data_dir = write(
        tmp_path, hours_apart=12, **{IRON_COL: iron_values, SILICA_COL: range(42)}
    )
    weekly_drift_df = drift.target_drift_weekly(spark, data_dir).filter(
        f"target_name = '{IRON_COL}'"
    )
    assert [row[2:7] for row in sorted(weekly_drift_df.collect())] == [
        (14, 14, 1.5, 2.5, 0.5),
        (28, 14, 2.0, 4.5, 1.0),
    ]


def test_switches_to_fallback_model_after_two_hours_of_prior_signals(spark, tmp_path):
    trees = {"production": [constant(10.0)], "fallback": [constant(20.0)]}
    data_dir = write(
        tmp_path, trees=trees, **{IRON_COL: BASELINE + [20.0] * 4 + [None, 10.0]}
    )
    predictions = scoring.fallback_model_switch(spark, data_dir).collect()
    assert sorted(row.reading_id for row in predictions if row.signal) == [
        100,
        101,
        102,
        103,
    ]
    assert sorted(row.reading_id for row in predictions if row.predicted == 20) == [
        103,
        104,
    ]


def test_setpoint_grid_selects_lowest_setpoint_that_maximizes_iron(spark, tmp_path):
    trees = {
        "production": [
            make_stump(PH_COL, 10.25, 60.0, 63.0),
            make_stump(DENSITY_COL, 1.62, 0.0, 0.5),
        ]
    }
    best_setpoint_df = whatif.whatif_setpoint_grid(
        spark, write(tmp_path, trees=trees, **{PH_COL: [9.0] * 541})
    )
    assert best_setpoint_df.collect() == [
        (1, IRON_COL, 540, 60.0, 10.3, 1.65, 63.5, 3.5)
    ]


def test_quick_rule_is_inaccurate_when_changed_reading_was_rolling_minimum(
    spark, tmp_path
):
    trees = {"production": [make_stump(f"{PH_COL}_min_30", 8.9, 60.0, 62.0)]}
    errors_df = whatif.whatif_quick_rule_error(
        spark, write(tmp_path, trees=trees, **{PH_COL: [9.0] * 543 + [8.75]})
    )
    assert errors_df.collect() == [(1, IRON_COL, 4, 1, 0.0, 0.5, 0.5, 2.0)]


def test_top_correlated_features_preserve_correlation_sign(spark, tmp_path):
    measures = {
        IRON_COL: [1.0, 3.0, 2.0, 4.0],
        PH_COL: [4.0, 2.0, 3.0, 1.0],
        AMINA_COL: [1.0, 3.0, 2.0, None],
    }
    top_features = sorted(
        profiling.top_correlated_features(spark, write(tmp_path, **measures)).collect()
    )
    assert [row[2:] for row in top_features[:2]] == [
        (AMINA_COL, pytest.approx(1), 3),
        (PH_COL, pytest.approx(-1), 4),
    ]
    assert len(top_features) == 10 and {row.target_name for row in top_features} == {
        IRON_COL
    }
