"""Tests for rolling, lag and calendar features, label freshness and train/validation/test splits."""

import statistics
from datetime import datetime

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.columns import IRON_COL, SILICA_COL
from millwatch.operators import gold
from millwatch.operators.features import (
    Feature,
    FeatureConfig,
    add_calendar_features,
    build_features,
    numeric_columns,
)
from millwatch.operators.rolling import SlidingWindow
from millwatch.operators.series import SeriesSpec
from millwatch.operators.splits import SplitBoundaries, SplitFractions
from millwatch.session import create_small_df
from millwatch.sources.tables import read_timed_readings
from tests.plant import at

SPEC_BY_TIME = SeriesSpec((), ("ts",))
VALUES_STRATEGY = st.lists(
    st.sampled_from([np.nan, 450.1, 450.1, 450.1001, -3.0, 1e9]),
    min_size=1,
    max_size=40,
)


def make_sample_df(spark, n_rows=20):
    rows = [
        (at(index), float(index), 9.5, 55.0, 64.0) for index in reversed(range(n_rows))
    ]
    return create_small_df(
        spark,
        rows,
        "ts timestamp_ntz, x double, ph double, feed double, quality double",
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(VALUES_STRATEGY, st.integers(1, 12), st.booleans())
def test_sliding_window_statistics_match_naive_computation(
    values, window_size, override_latest
):
    latest_values = values[::-1] if override_latest else values
    window = SlidingWindow(
        np.array(values),
        window_size,
        np.array(latest_values) if override_latest else None,
    )
    actual = np.column_stack([window.mean(), window.std(), window.min(), window.max()])
    for index, row in enumerate(actual):
        window_values = [
            x
            for x in [
                *values[max(index - window_size + 1, 0) : index],
                latest_values[index],
            ]
            if x == x
        ] or [np.nan]
        expected_std = (
            statistics.stdev(window_values) if len(window_values) > 1 else 0.0
        )
        np.testing.assert_allclose(
            row,
            [
                statistics.fmean(window_values),
                expected_std,
                min(window_values),
                max(window_values),
            ],
            rtol=1e-8,
        )


def test_two_sensors_and_two_windows_produce_sixteen_rolling_columns(spark):
    config = FeatureConfig(
        sensors=("x", "ph"), windows=(5, 15), lags=(), calendar=False
    )
    rows = sorted(build_features(make_sample_df(spark), config, SPEC_BY_TIME).collect())
    assert len(rows[0]) == 5 + 16
    assert (rows[0].x_mean_5, rows[0].x_std_5) == (0.0, 0.0)
    assert (rows[9].x_mean_5, rows[9].x_min_5, rows[9].x_max_15, rows[9].ph_std_15) == (
        7.0,
        5.0,
        9.0,
        0.0,
    )


def test_lags_are_null_at_series_start(spark):
    config = FeatureConfig(sensors=("x",), windows=(), lags=(2,))
    rows = sorted(
        build_features(make_sample_df(spark, 6), config, SPEC_BY_TIME).collect()
    )
    assert [row.x_lag_2 for row in rows] == [None, None, 0, 1, 2, 3]


def test_skipped_sensors_keep_raw_column_and_feeds_can_be_excluded(spark):
    config = FeatureConfig(
        ("x", "ph"),
        ("feed", "absent"),
        (),
        (1,),
        calendar=False,
        include_feeds=False,
        skip=("ph",),
    )
    assert build_features(make_sample_df(spark), config, SPEC_BY_TIME).columns == [
        "ts",
        "x",
        "ph",
        "quality",
        "x_lag_1",
    ]


def test_weeks_start_on_monday(spark):
    df = create_small_df(
        spark,
        [(datetime(2024, 5, 6, 10),), (datetime(2024, 5, 11, 23),)],
        "ts timestamp_ntz",
    )
    assert [row[1:] for row in add_calendar_features(df).collect()] == [
        (10, 0, 0),
        (23, 5, 1),
    ]


def test_model_inputs_are_numeric_columns_excluding_targets(spark):
    df = add_calendar_features(make_sample_df(spark)).selectExpr(
        "*", "'a' AS note", "true AS flag"
    )
    assert numeric_columns(df, ["quality"]) == [
        "x",
        "ph",
        "feed",
        "hour_of_day",
        "day_of_week",
        "is_weekend",
    ]


@pytest.mark.parametrize(
    "name", ["ph", "ph_mean", "ph_mean_0", "ph_mean_x", "ph_median_3", "ph_mean_3 "]
)
def test_parse_returns_none_for_invalid_feature_names(name):
    assert Feature.parse(name) is None
    assert Feature.parse(f"{name}_max_30") == Feature(name, "max", 30)


def test_row_is_complete_iff_all_309_features_are_non_null(small_blocks, odd_dir):
    gold_pdf = (
        gold.build_gold_rows(read_timed_readings(small_blocks, odd_dir))
        .toArrow()
        .to_pandas()
    )
    assert len(set(gold.FEATURES)) == 309
    assert 0 < gold_pdf.is_complete.mean() < 1
    assert gold_pdf.is_complete.equals(
        gold_pdf[list(gold.FEATURES)].notna().all(axis=1)
    )


def test_label_is_fresh_when_target_changes(spark):
    iron_values = [60.0] * 10 + [62.0] * 3 + [None, 61.0] + [63.0] * 4 + [63.0 + 1e-10]
    rows = [
        (index, 1, at(index), value, 10.0) for index, value in enumerate(iron_values)
    ]
    schema = f"reading_id bigint, circuit_id bigint, ts timestamp_ntz, {IRON_COL} double, {SILICA_COL} double"
    fresh_df = gold.compute_freshness_flags(create_small_df(spark, rows, schema)).where(
        "is_fresh"
    )
    assert sorted(row.reading_id for row in fresh_df.collect()) == [0, 10, 15]


@pytest.mark.parametrize(
    "n, fractions, sizes",
    [
        (200, SplitFractions(), (140, 30, 30)),
        (1, SplitFractions(), (1, 0, 0)),
        (10, SplitFractions(0.25, 0.5), (2, 6, 2)),
    ],
)
def test_splits_by_row_position_even_with_tied_timestamps(
    either_way, n, fractions, sizes
):
    df = create_small_df(
        either_way,
        [(at(index // 190), index) for index in range(n)] * 2,
        "ts timestamp_ntz, reading_id bigint",
    )
    labelled_rows = sorted(
        SplitBoundaries.of(df, fractions).label(df).distinct().collect()
    )
    assert [row.split for row in labelled_rows] == ["train"] * sizes[0] + [
        "val"
    ] * sizes[1] + ["test"] * sizes[2]
