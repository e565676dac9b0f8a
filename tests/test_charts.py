"""Control charts on hand-made series, and against plain loops."""

from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millwatch.operators import charts, regimes
from millwatch.operators.charts import (
    ChartSettings,
    run_charts_with_limits,
    add_chart_columns,
)
from millwatch.operators.limits import (
    Baseline,
    build_limits_table,
    fit_trimmed_limits,
    with_limits,
)
from millwatch.operators.recurrences import INITIAL_CHART_STATE, Chart, advance_state
from millwatch.operators.regimes import RegimeSettings, regime_segments
from millwatch.operators.series import Series, SeriesSpec
from millwatch.operators.tracks import Tracks
from millwatch.plans.charts import chart_on_demand, csv_chart_files
from millwatch.session import create_small_df
from millwatch.sources.store import Output
from tests.plant import at

SPEC_BY_NAME = SeriesSpec(("name",), ("id",))
VALUES_STRATEGY = st.lists(
    st.one_of(st.floats(-4, 4).map(lambda x: round(x, 2) + 0.001), st.just(np.nan)),
    max_size=60,
)


def table(spark, **series):
    rows = [
        (name, index, at(index), value)
        for name, values in series.items()
        for index, value in enumerate(values)
    ]
    return create_small_df(
        spark, rows, "name string, id bigint, ts timestamp_ntz, x double"
    )


def make_tracks(spark, **series):
    return Tracks.of(
        Series.of(table(spark, **series), SPEC_BY_NAME),
        ["x"],
        ["id", "ts"],
        drop_missing=True,
    )


def chart(values, **given):
    block = {"value": np.array(values, dtype=float), "center": 0.0, "sigma": 1.0}
    return Chart(block | vars(ChartSettings()) | given)


@pytest.mark.parametrize(
    "rule, values, flagged",
    [
        ("rule_1", [0, 3, 5, 0.2, -3.5], [2, 4]),
        ("rule_2", [0.1, 0.2, 2.5, 0.3, 2.6], [4]),
        ("rule_2", [2.5, 2.5, 0, -2.5, 2.5], [2]),
        ("rule_3", [-1.5, -1.5, -1.5, -1.5, np.nan, -1.5, 1.5], [4, 5]),
        ("rule_4", [0.5] * 8 + [-0.1], [7]),
        ("rule_4", [0.5] * 7 + [0.0] + [0.5] * 7, []),
    ],
)
def test_western_electric_rules(rule, values, flagged):
    assert np.flatnonzero(chart(values).column(rule)).tolist() == flagged


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(VALUES_STRATEGY, st.sampled_from([0.001, 0.2, 1.0]))
def test_scans_equal_the_recurrences(values, weight):
    expected, (cu, cl, z) = [], (0.0, 0.0, 0.0)
    for t, x in enumerate(values, start=1):
        cu = max(0.0, cu + x - 0.5)
        cl = max(0.0, cl - x - 0.5)
        z = weight * x + (1 - weight) * z
        expected.append(
            (
                cu,
                cl,
                z,
                3 * (weight / (2 - weight) * (1 - (1 - weight) ** (2 * t))) ** 0.5,
            )
        )
    whole = chart(values, ewma_lambda=weight)
    actual = np.column_stack([whole.cu, whole.cl, whole.z, whole.ucl])
    np.testing.assert_allclose(actual, np.reshape(expected, (-1, 4)), atol=1e-12)


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(VALUES_STRATEGY, min_size=1, max_size=4))
def test_blocks_compose_to_the_whole_chart(blocks):
    parts, state = [], INITIAL_CHART_STATE
    for values in blocks:
        parts.append(chart(values, state=state))
        state = advance_state(state, parts[-1].effect())
    for name in ("t", "cu", "cl", "z", "ucl", *charts.SHEWHART_COLUMNS):
        joined = np.concatenate([part.column(name) for part in parts])
        np.testing.assert_allclose(
            joined, chart(sum(blocks, [])).column(name), atol=1e-12
        )


def test_shifts_signal_in_their_direction_and_noise_rarely_does(either_way):
    noise = np.random.default_rng(0).normal(0, 1, 500)
    rows = table(
        either_way,
        up=[0.0] * 100 + [2.0] * 100,
        down=[0.0] * 100 + [-2.0] * 100,
        noise=noise,
    )
    charted = (
        add_chart_columns(
            rows,
            "x",
            charts.CUSUM_COLUMNS + charts.EWMA_COLUMNS,
            SPEC_BY_NAME,
            limits=(0, 1),
        )
        .toPandas()
        .sort_values("id")
    )
    up, down, noise = (
        charted[charted.name == name] for name in ("up", "down", "noise")
    )
    assert (
        up[up.x_signal_up].id.tolist()
        == down[down.x_signal_down].id.tolist()
        == list(range(102, 200))
    )
    assert not up.x_signal_down.any() and not down.x_signal_up.any()
    assert up[up.x_ewma_signal].id.min() == 103 and up.x_z.iloc[100] == pytest.approx(
        0.4
    )
    assert noise.x_cusum_signal.mean() < 0.05 and noise.x_ewma_signal.mean() < 0.05


def test_annotating_keeps_every_row_and_treats_nan_as_missing(either_way):
    rows = table(either_way, constant=[450.1, np.nan, np.inf] * 50, single=[1.0])
    charted = add_chart_columns(rows, "x", spec=SPEC_BY_NAME)
    assert charted.columns == [
        *rows.columns,
        *(f"x_{name}" for name in charts.ALL_CHART_COLUMNS),
    ]
    signals = charted.groupBy(
        "name", "x_rule_1", "x_cusum_signal", "x_ewma_signal"
    ).count()
    assert sorted(signals.collect()) == [
        ("constant", False, False, False, 150),
        ("single", None, None, None, 1),
    ]


def test_limit_lines_lie_at_whole_sigmas(either_way):
    limits = build_limits_table(
        with_limits(
            make_tracks(either_way, a=[8.0, None, 10.0, 12.0, 99.0]),
            Baseline(at_least=3),
        )
    )
    assert limits.collect() == [("a", "x", 4, 3, 10, 2, 8, 12, 6, 14, 4, 16)]


def test_trimming_removes_outliers_layer_by_layer(either_way):
    layered = [1.0, -1.0] * 100 + [1000.0, 50.0, 4.0]
    limits = fit_trimmed_limits(
        make_tracks(either_way, layered=layered, stuck=[450.1] * 150 + [9e3]),
        Baseline(percent="100"),
    )
    layered, stuck = sorted(
        limits.select("name", "n_kept", "n_rounds", "center", "sigma").collect()
    )
    assert layered[1:] == (200, 3, 0, pytest.approx((200 / 199) ** 0.5))
    assert stuck[1:] == (150, 1, 450.1, 0)


def reference_regimes(values, baseline, persistence):
    found, start = [], 0
    while start < len(values):
        head = values[start : start + baseline]
        end = start + baseline
        streak = 0
        cu = 0
        cl = 0
        while end < len(values) and streak < persistence:
            deviation = values[end] - np.mean(head)
            sigma = np.std(head, ddof=1)
            cu = max(0, cu + deviation - sigma / 2)
            cl = max(0, cl - deviation - sigma / 2)
            end = end + 1
            streak = streak + 1 if max(cu, cl) > 4 * sigma else 0
        found.append((len(values[start:end]), streak == persistence))
        start = end
    return found


def test_regimes_equal_a_plain_walk_even_when_they_span_many_blocks(either_way):
    random = np.random.default_rng(3)
    series = {
        "stepping": (random.normal(0, 1, 600) + np.repeat([0, 5, -2, 9], 150)).tolist(),
        "quiet": [1.0, -1.0] * 1500 + [9.0] * 20,
        "gappy": [None] * 130
        + [1.0, -1.0] * 20
        + [None] * 130
        + [1.0, -1.0] * 20
        + [7.0] * 25,
    }
    segments = sorted(
        regime_segments(
            make_tracks(either_way, **series), "id", "ts", RegimeSettings(50, 20)
        ).collect()
    )
    for name, values in series.items():
        expected = reference_regimes([x for x in values if x is not None], 50, 20)
        assert [
            (row.n_values, row.shifted) for row in segments if row.name == name
        ] == expected


def test_a_drifting_sensor_takes_few_passes_however_many_blocks_it_has(
    tiny_blocks, monkeypatch
):
    guesses, guess = [], regimes._better_guesses
    monkeypatch.setattr(
        regimes,
        "_better_guesses",
        lambda *arguments: guesses.append(1) or guess(*arguments),
    )
    ramp = (np.random.default_rng(4).normal(0, 1, 2000) + np.arange(2000) / 5).tolist()
    segments = sorted(
        regime_segments(
            make_tracks(tiny_blocks, ramp=ramp), "id", "ts", RegimeSettings(17, 6)
        ).collect()
    )
    assert [(row.n_values, row.shifted) for row in segments] == reference_regimes(
        ramp, 17, 6
    )
    assert len(guesses) <= 3


@pytest.mark.parametrize("step", [1000, 0], ids=["steps_between", "flat_between"])
def test_separate_drifts_of_one_track_are_followed_in_separate_tasks(
    tiny_blocks, monkeypatch, step
):
    frames = type(tiny_blocks.range(0))
    followed, map_in_arrow = [], frames.mapInArrow

    def watched(blocks, work, schema):
        if work.__name__ == "follow":
            followed.append(blocks)
        return map_in_arrow(blocks, work, schema)

    monkeypatch.setattr(frames, "mapInArrow", watched)
    rises = np.tile([*[0.2] * 400, *[0] * 200, step, *[0] * 199], 6)
    noise = np.where(
        rises,
        np.random.default_rng(5).normal(0, 1, len(rises)),
        np.resize([1, -1], len(rises)),
    )
    values = (rises.cumsum() + noise).tolist()
    segments = sorted(
        regime_segments(
            make_tracks(tiny_blocks, drifts=values), "id", "ts", RegimeSettings(17, 6)
        ).collect()
    )
    assert [(row.n_values, row.shifted) for row in segments] == reference_regimes(
        values, 17, 6
    )
    assert followed[0].selectExpr("spark_partition_id()").distinct().count() > 1
    n_runs = [blocks.select("run").distinct().count() for blocks in followed]
    assert (
        n_runs[0] >= 6
        and len(n_runs) > 1
        and all(2 * later <= earlier for earlier, later in pairwise(n_runs))
    )


def test_known_limits_are_used_as_given_and_values_without_any_get_nulls(spark):
    values = [("a", 1, 12.0), ("a", 2, None), ("a", 3, 17.0), ("b", 1, 5.0)]
    rows = create_small_df(spark, values, "k string, i int, x double")
    known = create_small_df(
        spark,
        [("a", "x", 10.0, 2.0)],
        "k string, sensor string, center double, sigma double",
    )
    charted = run_charts_with_limits(
        rows,
        ["x"],
        known,
        SeriesSpec(("k",), ("i",)),
        ChartSettings(h_sigma=3, ewma_lambda=0.5),
    )
    assert sorted(
        charted.select("k", "i", "rule_1", "cu", "cusum_signal", "z").collect()
    ) == [
        ("a", 1, False, 1.0, False, 11.0),
        ("a", 3, True, 7.0, True, 14.0),
        ("b", 1, None, None, None, None),
    ]


def test_every_numeric_column_of_any_csv_file_is_charted(spark, tmp_path):
    levels = [*["9", "11"] * 20, "", "99"]
    (tmp_path / "tank.csv").write_text(
        "\n".join(["note,level,level", *(f"x,{level},5" for level in levels)])
    )
    (tmp_path / "short.csv").write_text("n\n1\n2")
    (tmp_path / "words.csv").write_text("word\nhello")
    found = csv_chart_files(spark, f"{tmp_path}/*.csv", tmp_path / "out").drop(
        "file_id", "sigma"
    )
    assert sorted(found.collect()) == [
        (0, "n", 2, "short_baseline", None, None, None, None),
        (1, "level", 42, "ok", 10.0, 1, 1, 0),
        (2, "level", 42, "ok", 5.0, 0, 0, 0),
    ]
    output = Output(spark, tmp_path / "out")
    assert output.table("column_chart_points").read().count() == 2 * 3 * 42
    assert [
        row.file_name for row in output.table("unchartable_files").read().collect()
    ] == ["words.csv"]


def test_requested_charts_are_stored_with_their_limits(spark, odd_dir, tmp_path):
    answers = (
        chart_on_demand(spark, odd_dir, tmp_path)
        .where("status = 'ok'")
        .toPandas()
        .set_index("chart_id")
    )
    points = Output(spark, tmp_path).table("chart_points").read().toArrow().to_pandas()
    assert points.groupby("chart_id").t.max().to_dict() == answers.n_points.to_dict()
    outside = (
        (points.statistic > points.ucl)
        | (points.statistic < points.lcl)
        | (points.lower_statistic < points.lcl)
    )
    by_limits_alone = points.chart_id % 4 != 0
    assert points.signal[outside].all() and points.signal[by_limits_alone].equals(
        outside[by_limits_alone]
    )


def test_an_impossible_ewma_weight_is_refused():
    with pytest.raises(ValueError, match="weight"):
        ChartSettings(ewma_lambda=0)
