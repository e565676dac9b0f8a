"""Shewhart, CUSUM and EWMA control charts over series of any length."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from millwatch.functions.scalars import (
    double,
    finite_or_null,
    named_columns,
    quoted,
    text,
)
from millwatch.operators.joins import null_safe_join, unpivot_cases
from millwatch.operators.limits import Baseline, with_limits
from millwatch.operators.recurrences import (
    INITIAL_CHART_STATE,
    RULES,
    CHART_STATE_SCHEMA,
    Chart,
    advance_state,
)
from millwatch.operators.series import BLOCK, CIRCUIT_SPEC, Series, SeriesSpec
from millwatch.operators.tracks import Tracks

SHEWHART_COLUMNS = (*RULES, "any_violation")
CUSUM_COLUMNS = ("cu", "cl", "signal_up", "signal_down", "cusum_signal")
EWMA_COLUMNS = ("z", "lcl", "ucl", "ewma_signal")
ALL_CHART_COLUMNS = (*RULES, "cu", "cl", "cusum_signal", "z", "ewma_signal")
SIGNAL_COLUMN_BY_METHOD = {
    "shewhart": "any_violation",
    "cusum": "cusum_signal",
    "ewma": "ewma_signal",
}

_NUMERIC_COLUMN_TYPES = {"t": "bigint"} | dict.fromkeys(
    ("value", "cu", "cl", "z", "lcl", "ucl"), "double"
)


@dataclass(frozen=True)
class ChartSettings:
    """Chart parameters: CUSUM shift size and decision threshold (in sigmas), EWMA weight and control limit width."""

    delta_sigma: float = 1.0
    h_sigma: float = 4.0
    ewma_lambda: float = 0.2
    limit_width: float = 3.0

    def __post_init__(self) -> None:
        if not 0 < self.ewma_lambda <= 1:
            raise ValueError("The EWMA weight must be above 0 and at most 1.")


CHART_INPUTS = (
    "value",
    "center",
    "sigma",
    "state",
    *(field.name for field in fields(ChartSettings)),
)


def init_charts(tracks: Tracks, settings: ChartSettings = ChartSettings()) -> Tracks:
    """Add the chart settings and the initial ``state`` to each block of fitted tracks.

    Non-null values in a column named after a setting override that setting. An existing ``state`` column
    resumes the charts from a previous run.
    """
    columns = {name: double(value) for name, value in asdict(settings).items()} | {
        "state": f"CAST(NULL AS {CHART_STATE_SCHEMA})"
    }
    for name in columns.keys() & set(tracks.blocks.columns):
        columns[name] = f"nvl({name}, {columns[name]})"
    tracks = tracks.with_columns(**columns)
    if not tracks.split:
        return tracks
    start_states = compute_block_states(tracks).selectExpr(
        *tracks.keys, BLOCK, "entering AS state"
    )
    return tracks.with_blocks(tracks.blocks.drop("state")).with_facts(start_states)


def compute_block_states(tracks: Tracks) -> DataFrame:
    """Compute each block's start (``entering``) and end (``leaving``) state by scanning small per-block summaries."""

    def summarise_block(block: dict[str, Any]) -> dict[str, list]:
        return {name: [value] for name, value in Chart(block).effect().items()}

    block_keys = [*tracks.keys, BLOCK]
    summaries = tracks.map(
        summarise_block, CHART_INPUTS, Chart.EFFECT, repeat=[BLOCK, "state"]
    )
    schema = StructType(
        [
            *summaries.select(*block_keys).schema,
            *StructType.fromDDL(
                f"entering {CHART_STATE_SCHEMA}, leaving {CHART_STATE_SCHEMA}"
            ),
        ]
    )
    output_cols = schema.names
    state_type = to_arrow_type(schema["entering"].dataType)

    def propagate_states(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = INITIAL_CHART_STATE
        for batch in batches:
            start_states, end_states = [], []
            for summary in batch.to_pylist():
                if summary[BLOCK] == 0:
                    state = summary["state"] or INITIAL_CHART_STATE
                start_states.append(state)
                state = advance_state(state, summary)
                end_states.append(state)
            state_arrays = [
                pa.array(states, state_type, from_pandas=True)
                for states in (start_states, end_states)
            ]
            yield pa.record_batch(
                [*batch.select(block_keys).columns, *state_arrays], names=output_cols
            )

    return (
        summaries.repartition(*tracks.keys)
        .sortWithinPartitions(*block_keys)
        .mapInArrow(propagate_states, schema)
    )


def fit_charts(
    df: DataFrame,
    measures: Sequence[str],
    spec: SeriesSpec = CIRCUIT_SPEC,
    keep: Sequence[str] = (),
    drop_missing: bool = False,
    baseline: Baseline = Baseline(),
    settings: ChartSettings = ChartSettings(),
) -> Tracks:
    """Build ordered series, fit each measure's control limits on its baseline, and initialise its charts."""
    required_cols = dict.fromkeys([*spec.keys, *spec.order, *keep, *measures])
    series = Series.of(df.selectExpr(*map(quoted, required_cols)), spec, distinct=True)
    return init_charts(
        with_limits(Tracks.of(series, measures, keep, drop_missing), baseline), settings
    )


def chart_points(
    charts: Tracks, columns: Sequence[str], repeat: Sequence[str] = ()
) -> DataFrame:
    """Return one row per charted value, with the track keys, passthrough columns and requested chart ``columns``."""
    passthrough_cols = charts.kept
    schema = charts.point_schema(
        ", ".join(
            f"{name} {_NUMERIC_COLUMN_TYPES.get(name, 'boolean')}" for name in columns
        )
    )

    def compute_points(block: dict[str, Any]) -> dict[str, Any]:
        chart = Chart(block)
        return {name: block[name] for name in passthrough_cols} | {
            name: chart.column(name) for name in columns
        }

    return charts.map(
        compute_points, [*CHART_INPUTS, *passthrough_cols], schema, repeat
    )


def summarise_signals(charts: Tracks, methods: Mapping[str, str]) -> DataFrame:
    """Count signals per track and method. ``methods`` maps each ``method`` value to the signal column to count."""

    def count_signals(block: dict[str, Any]) -> dict[str, list]:
        chart = Chart(block)
        return {
            "method": list(methods),
            "n_signals": [int(chart.column(flag).sum()) for flag in methods.values()],
        }

    block_counts = charts.map(
        count_signals,
        CHART_INPUTS,
        "method string, n_signals bigint",
        repeat=["n_rows"],
    )
    aggs = named_columns(
        n_points="sum(n_rows)",
        n_signals="sum(n_signals)",
        signal_pct="100 * sum(n_signals) / sum(n_rows)",
    )
    return block_counts.groupBy(*charts.keys, "method").agg(*aggs)


def summarise_fleet_signals(
    points: DataFrame, group_cols: Sequence[str], methods: Mapping[str, str]
) -> DataFrame:
    """Count signals, and circuits with at least one signal, per group and method."""
    signal_aggs = [F.expr(f"count_if({flag}) AS {flag}") for flag in methods.values()]
    circuit_counts = points.groupBy(*group_cols, "circuit_id").agg(
        F.expr("count(*) AS n"), *signal_aggs
    )
    method_counts = unpivot_cases(
        circuit_counts,
        [*group_cols, "n"],
        "method",
        {name: {"hits": flag} for name, flag in methods.items()},
    )
    aggs = named_columns(
        n_points="sum(n)",
        n_signals="sum(hits)",
        signal_pct="100 * sum(hits) / sum(n)",
        n_circuits="count_if(hits > 0)",
    )
    return method_counts.groupBy(*group_cols, "method").agg(*aggs)


def sweep_settings(
    tracks: Tracks, grid: Mapping[str, tuple[Sequence[float], Sequence[float]]]
) -> DataFrame:
    """Count each fitted track's signals during and after its baseline, for every combination in a parameter grid.

    ``grid`` maps ``cusum`` and ``ewma`` to the sensitivities and limit widths to evaluate. The recurrence
    runs once per sensitivity, since the width only affects the control limit and not the statistic.
    """
    variants = [
        f"named_struct('chart_type', {text(chart_type)}, 'sensitivity', {double(sensitivity)})"
        for chart_type, (sensitivities, _) in grid.items()
        for sensitivity in sensitivities
    ]
    variant_tracks = tracks.for_each(
        f"array({', '.join(variants)})", ["chart_type", "sensitivity"], len(variants)
    )
    charts = init_charts(
        variant_tracks.with_columns(
            delta_sigma="IF(chart_type = 'cusum', sensitivity, NULL)",
            ewma_lambda="IF(chart_type = 'ewma', sensitivity, NULL)",
        )
    )

    def count_signals(block: dict[str, Any]) -> dict[str, Any]:
        chart = Chart(block)
        _, widths = grid[block["chart_type"]]
        baseline_counts, post_baseline_counts = [], []
        for width in widths:
            chart.width, chart.threshold = width, width * chart.sigma
            signals = chart.column(SIGNAL_COLUMN_BY_METHOD[block["chart_type"]])
            baseline_counts.append(np.count_nonzero(signals[: block["in_baseline"]]))
            post_baseline_counts.append(
                np.count_nonzero(signals[block["in_baseline"] :])
            )
        return {
            "width": widths,
            "inside": baseline_counts,
            "after": post_baseline_counts,
        }

    block_counts = charts.map(
        count_signals,
        [*CHART_INPUTS, "chart_type", "in_baseline"],
        "width double, inside long, after long",
    )
    aggs = named_columns(n_baseline_signals="sum(inside)", n_later_signals="sum(after)")
    return block_counts.groupBy(*charts.keys, "width").agg(*aggs)


def get_plot_points(charts: Tracks) -> DataFrame:
    """Return the statistic, control limits and signal needed to plot each track's ``chart_type``.

    CUSUM is plotted two-sided: ``statistic`` is the upper sum and ``lower_statistic`` is the negated lower sum.
    """
    passthrough_cols = charts.kept
    schema = charts.point_schema(
        "t bigint, value double, statistic double, lower_statistic double, lcl double, ucl double, signal boolean"
    )

    def compute_plot_points(block: dict[str, Any]) -> dict[str, Any]:
        chart = Chart(block)
        chart_type = block["chart_type"]
        if chart_type == "cusum":
            lines = chart.cu, -chart.cl, -chart.threshold, chart.threshold
        elif chart_type == "ewma":
            lines = chart.z, np.nan, chart.lcl, chart.ucl
        else:
            lines = (
                chart.value,
                np.nan,
                chart.center - 3 * chart.sigma,
                chart.center + 3 * chart.sigma,
            )
        line_arrays = (np.full(len(chart.value), line) for line in lines)
        points = dict(zip(("statistic", "lower_statistic", "lcl", "ucl"), line_arrays))
        points |= {
            "t": chart.t,
            "value": chart.value,
            "signal": chart.column(SIGNAL_COLUMN_BY_METHOD[chart_type]),
        }
        return points | {name: block[name] for name in passthrough_cols}

    return charts.map(
        compute_plot_points, [*CHART_INPUTS, "chart_type", *passthrough_cols], schema
    )


def run_charts_with_limits(
    df: DataFrame,
    measures: Sequence[str],
    limits: DataFrame,
    spec: SeriesSpec = CIRCUIT_SPEC,
    settings: ChartSettings = ChartSettings(),
) -> DataFrame:
    """Run all charts over the non-null values of a materialised table, using precomputed control limits.

    ``limits`` is a materialised table of ``center`` and ``sigma`` per series and ``sensor``. Chart columns are
    null for values that have no limits.
    """
    series = Series.of(
        df.selectExpr(*map(quoted, [*spec.keys, *spec.order, *measures])),
        spec,
        distinct=True,
    )
    tracks = Tracks.of(series, measures, spec.order, drop_missing=True)
    track_limits = limits.select(*tracks.keys, "center", "sigma")
    tracks = tracks.with_blocks(
        null_safe_join(tracks.blocks, track_limits, tracks.keys, "left", limits.count())
    )
    columns = list(dict.fromkeys([*SHEWHART_COLUMNS, *ALL_CHART_COLUMNS]))
    points = chart_points(
        init_charts(tracks, settings), ["value", *columns], repeat=["center", "sigma"]
    )
    chart_exprs = (
        f"IF(center + sigma IS NULL, NULL, {name}) AS {name}" for name in columns
    )
    return points.selectExpr(
        *map(quoted, [*spec.keys, *spec.order]),
        "sensor",
        "value",
        "center",
        "sigma",
        *chart_exprs,
    )


def add_chart_columns(
    df: DataFrame,
    measure: str,
    columns: Sequence[str] = ALL_CHART_COLUMNS,
    spec: SeriesSpec = CIRCUIT_SPEC,
    limits: Baseline | tuple[float, float] = Baseline(),
    settings: ChartSettings = ChartSettings(),
) -> DataFrame:
    """Run control charts on a numeric column, adding ``{measure}_{column}`` for each chart column.

    ``limits`` is either a fixed ``(center, sigma)`` pair or the baseline used to fit them per series. Pass
    ``SHEWHART_COLUMNS``, ``CUSUM_COLUMNS`` or ``EWMA_COLUMNS`` as ``columns`` to select a single chart.
    The added columns are null for series that are too short to fit.
    """
    join_keys = [*spec.keys, *spec.order]
    measure_df = df.selectExpr(
        *map(quoted, join_keys),
        f"{finite_or_null(f'double({quoted(measure)})')} AS _measure",
    )
    tracks = Tracks.of(
        Series.of(measure_df, spec, distinct=True),
        ["_measure"],
        keep=spec.order,
        label="_of",
    )
    if isinstance(limits, Baseline):
        tracks = with_limits(tracks, limits)
    else:
        tracks = tracks.with_columns(center=double(limits[0]), sigma=double(limits[1]))
    points = chart_points(init_charts(tracks, settings), columns)
    prefixed_df = points.selectExpr(
        *join_keys, *(f"{name} AS {quoted(f'{measure}_{name}')}" for name in columns)
    )
    return null_safe_join(df, prefixed_df, join_keys, "left")
