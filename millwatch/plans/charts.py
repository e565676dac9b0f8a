"""Control chart jobs for plant measurements."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from millwatch.columns import KEY_SENSORS, MEASURES, PH_COL, SENSORS
from millwatch.functions.scalars import is_in, named_columns, text
from millwatch.operators import charts, limits, regimes
from millwatch.operators.charts import (
    ALL_CHART_COLUMNS,
    SHEWHART_COLUMNS,
    SIGNAL_COLUMN_BY_METHOD,
    ChartSettings,
    chart_points,
    fit_charts,
)
from millwatch.operators.episodes import signal_runs
from millwatch.operators.layers import silver_rows
from millwatch.operators.limits import Baseline, with_limits
from millwatch.operators.recurrences import RULES
from millwatch.operators.series import BLOCK, CIRCUIT_SPEC, Series, SeriesSpec
from millwatch.operators.tracks import Tracks
from millwatch.session import checkpoint, run_concurrently
from millwatch.sources import exports
from millwatch.sources.store import Output
from millwatch.sources.tables import (
    CHART_REQUESTS,
    EXPORT_LINES,
    PREDICTIONS,
    read_timed_readings,
)

# The (sensitivities, limit widths) that plant operators can select for each chart type.
SWEEP_PARAMETER_GRID = {
    "cusum": ([step / 2 for step in range(1, 7)], [step / 2 for step in range(6, 13)]),
    "ewma": ([step / 20 for step in range(1, 11)], [step / 2 for step in range(4, 9)]),
}
REQUESTED_BASELINE = Baseline(
    at_least=30, percent="nvl(baseline_pct, 20)", by_rows=True, min_values=30
)

_POINT_COLUMNS = ("reading_id", "sensor", "circuit_id")


def _tracks(
    spark: SparkSession,
    data_dir: str,
    sensors: tuple[str, ...],
    extra_cols: tuple[str, ...] = (),
) -> Tracks:
    series = Series.of(
        read_timed_readings(spark, data_dir, sensors), CIRCUIT_SPEC, distinct=True
    )
    return Tracks.of(series, sensors, extra_cols, drop_missing=True)


def control_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a center line and limits at one, two and three sigma on the baseline of every circuit and sensor."""
    return limits.build_limits_table(with_limits(_tracks(spark, data_dir, SENSORS)))


def control_limits_trimmed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit in-control limits by iteratively removing baseline values beyond three sigma."""
    return limits.fit_trimmed_limits(_tracks(spark, data_dir, SENSORS))


def western_electric_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag every key sensor reading that completes a Western Electric pattern. Nulls are treated as in control."""
    fitted = fit_charts(
        read_timed_readings(spark, data_dir), KEY_SENSORS, keep=["reading_id"]
    )
    return chart_points(fitted, ["value", *SHEWHART_COLUMNS]).select(
        *_POINT_COLUMNS, "value", *SHEWHART_COLUMNS
    )


def cusum_chart(
    spark: SparkSession, data_dir: str, delta_sigma: float = 1.0, h_sigma: float = 4.0
) -> DataFrame:
    """Run a two-sided CUSUM over each circuit's key sensors to detect small sustained shifts. A null resets the sums."""
    settings = ChartSettings(delta_sigma=delta_sigma, h_sigma=h_sigma)
    fitted = fit_charts(
        read_timed_readings(spark, data_dir),
        KEY_SENSORS,
        keep=["reading_id"],
        settings=settings,
    )
    points = chart_points(fitted, ["value", *charts.CUSUM_COLUMNS])
    return points.select(
        *_POINT_COLUMNS, "value", *charts.CUSUM_COLUMNS
    ).withColumnRenamed("cusum_signal", "signal")


def ewma_chart(
    spark: SparkSession,
    data_dir: str,
    ewma_lambda: float = 0.2,
    limit_width: float = 3.0,
) -> DataFrame:
    """Run an exponentially weighted moving average chart over the non-null values of each circuit's key sensors."""
    settings = ChartSettings(ewma_lambda=ewma_lambda, limit_width=limit_width)
    readings = read_timed_readings(spark, data_dir)
    fitted = fit_charts(
        readings, KEY_SENSORS, keep=["reading_id"], drop_missing=True, settings=settings
    )
    points = chart_points(fitted, ["t", "value", *charts.EWMA_COLUMNS])
    return points.select(
        *_POINT_COLUMNS, "t", "value", *charts.EWMA_COLUMNS
    ).withColumnRenamed("ewma_signal", "signal")


def sensor_spc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the signal rate of each chart method for every circuit and sensor."""
    signal_col_by_method = {rule: rule for rule in RULES} | {
        "any_rule": "any_violation",
        "cusum": "cusum_signal",
        "ewma": "ewma_signal",
    }
    return charts.summarise_signals(
        fit_charts(read_timed_readings(spark, data_dir), SENSORS, drop_missing=True),
        signal_col_by_method,
    )


def single_series_charts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all three charts over the prediction service's latency, a single long series with no partition key."""
    predictions = PREDICTIONS.read(spark, data_dir).filter("latency_ms IS NOT NULL")
    global_spec = SeriesSpec((), ("prediction_time", "prediction_id"))
    fitted = fit_charts(
        predictions, ["latency_ms"], global_spec, keep=["prediction_id"]
    )
    points = chart_points(fitted, ["t", "value", *ALL_CHART_COLUMNS])
    return points.selectExpr(
        "prediction_id", "t", "value AS latency_ms", *ALL_CHART_COLUMNS
    )


def chart_parameter_sweep(
    spark: SparkSession, data_dir: str, sensor: str = PH_COL
) -> DataFrame:
    """Count a sensor's signals per circuit for every CUSUM and EWMA setting in ``SWEEP_PARAMETER_GRID``."""
    return charts.sweep_settings(
        with_limits(_tracks(spark, data_dir, (sensor,))), SWEEP_PARAMETER_GRID
    ).drop("sensor")


def chart_on_demand(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute a chart for each request, using its circuit, measure, chart type and settings. Writes ``chart_points``.

    The status is ``unknown`` for an unrecognised measure or chart type, and ``short_baseline`` when there are
    fewer than 30 baseline values.
    """
    requests = CHART_REQUESTS.read(spark, data_dir)
    is_known = f"{is_in('measure_name', MEASURES)} AND {is_in('chart_type', SIGNAL_COLUMN_BY_METHOD)}"
    requested_readings = read_timed_readings(spark, data_dir).join(
        requests.filter(is_known), "circuit_id", "left_semi"
    )
    series = Series.of(requested_readings, CIRCUIT_SPEC, distinct=True)
    extra_cols = ["reading_id", "ts"]
    tracks = Tracks.for_requests(
        series,
        MEASURES,
        extra_cols,
        requests.filter(is_known),
        "chart_id",
        "measure_name",
    )
    fitted = with_limits(tracks, REQUESTED_BASELINE)

    # Charts for the same block are consecutive and repeat its readings; a Shewhart chart's statistic equals the value.
    repeated_cols = [*extra_cols, "t", "value", "statistic", "lower_statistic"]
    plot_points = charts.get_plot_points(charts.init_charts(fitted))
    points = Output(spark, out_dir).publish("chart_points", plot_points, repeated_cols)
    counts = points.groupBy("chart_id").agg(
        *named_columns(n_points="count(*)", n_signals="count_if(signal)")
    )
    chart_stats = (
        fitted.blocks.filter(f"{BLOCK} = 0")
        .select("chart_id", "center", "sigma")
        .join(counts, "chart_id")
    )
    status_sql = f"CASE WHEN NOT ({is_known}) THEN 'unknown' WHEN n_points IS NULL THEN 'short_baseline' ELSE 'ok' END"
    results = requests.join(chart_stats, "chart_id", "left")
    return results.selectExpr(
        "chart_id",
        f"{status_sql} AS status",
        "n_points",
        "center",
        "sigma",
        "n_signals",
    )


def known_limit_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: ChartSettings = ChartSettings(),
) -> DataFrame:
    """Chart the exported readings against limits fitted on historian data. Writes the limits to ``control_limits``."""
    historian_limits, export_readings = run_concurrently(
        spark,
        lambda: Output(spark, out_dir).publish(
            "control_limits", control_limits(spark, data_dir)
        ),
        lambda: checkpoint(
            silver_rows(exports.typed_lines(EXPORT_LINES.read(spark, data_dir)))
        ),
    )
    return charts.run_charts_with_limits(
        export_readings,
        SENSORS,
        historian_limits,
        SeriesSpec(CIRCUIT_SPEC.keys, ("ts",)),
        settings,
    )


def _chart_numeric_columns(
    lines: DataFrame, output: Output, baseline_pct: int, settings: ChartSettings
) -> DataFrame:
    keys = ["file_id", "position"]
    numeric_columns = checkpoint(
        exports.infer_columns(lines)
        .filter("inferred_type = 'double'")
        .select(*keys, "column_name")
    )
    series = Series.of(
        checkpoint(exports.column_values(lines, numeric_columns)),
        SeriesSpec(tuple(keys), ("line_no",)),
    )
    baseline = replace(REQUESTED_BASELINE, percent=str(int(baseline_pct)), min_values=0)
    fitted = with_limits(
        Tracks.of(series, ["value"], ["line_no"], label="_of"), baseline
    )
    blocks = checkpoint(fitted.blocks.drop("baseline"))

    has_min_baseline = f"n_baseline >= {REQUESTED_BASELINE.min_values}"
    chart_types_sql = f"array({', '.join(f'struct({text(chart_type)} AS chart_type)' for chart_type in SIGNAL_COLUMN_BY_METHOD)})"
    chart_tracks = fitted.with_blocks(blocks.filter(has_min_baseline)).for_each(
        chart_types_sql, ["chart_type"], len(SIGNAL_COLUMN_BY_METHOD)
    )
    points = output.publish_all(
        column_chart_points=charts.get_plot_points(
            charts.init_charts(chart_tracks, settings)
        ).drop("_of"),
        unchartable_files=lines.select("file_id", "file_name")
        .distinct()
        .join(numeric_columns, "file_id", "left_anti"),
    )["column_chart_points"]

    signal_counts = named_columns(
        **{
            f"n_{chart_type}": f"count_if(signal AND chart_type = {text(chart_type)})"
            for chart_type in SIGNAL_COLUMN_BY_METHOD
        }
    )
    summary_cols = named_columns(
        n_points="n_total",
        status=f"IF({has_min_baseline}, 'ok', 'short_baseline')",
        center=f"IF({has_min_baseline}, center, NULL)",
        sigma=f"IF({has_min_baseline}, sigma, NULL)",
    )
    summaries = blocks.filter(f"{BLOCK} = 0").select(*keys, *summary_cols)
    return numeric_columns.join(summaries, keys).join(
        points.groupBy(keys).agg(*signal_counts), keys, "left"
    )


def csv_column_charts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    baseline_pct: int = 20,
    settings: ChartSettings = ChartSettings(),
) -> DataFrame:
    """Run all three charts on every numeric column of every export, regardless of schema, and count the signals.

    Writes ``column_chart_points``, and lists the files without a numeric column in ``unchartable_files``.
    """
    return _chart_numeric_columns(
        EXPORT_LINES.read(spark, data_dir),
        Output(spark, out_dir),
        baseline_pct,
        settings,
    )


def csv_chart_files(
    spark: SparkSession,
    csv_path: str,
    out_dir: str | None = None,
    baseline_pct: int = 20,
    settings: ChartSettings = ChartSettings(),
) -> DataFrame:
    """Run the same charts as :func:`csv_column_charts` on the CSV files at ``csv_path``."""
    lines = checkpoint(exports.read_csv_lines(spark, csv_path))
    return _chart_numeric_columns(lines, Output(spark, out_dir), baseline_pct, settings)


def operator_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each sensor's consecutive signals into alerts: ``sudden`` beyond three sigma, ``slow`` for CUSUM signals."""
    fitted = fit_charts(
        read_timed_readings(spark, data_dir),
        SENSORS,
        keep=["reading_id", "ts"],
        drop_missing=True,
    )
    runs = signal_runs(
        fitted,
        ["spike_up", "spike_down", "signal_up", "signal_down"],
        "reading_id",
        "ts",
    )
    return runs.selectExpr(
        "circuit_id",
        "sensor",
        "IF(startswith(flag, 'spike'), 'sudden', 'slow') AS kind",
        "IF(endswith(flag, 'up'), 'up', 'down') AS direction",
        "first_id AS first_reading_id",
        "started_at",
        "ended_at",
        "n_points",
        "is_open",
    )


def regime_segments(
    spark: SparkSession, data_dir: str, baseline: int = 100, persistence: int = 180
) -> DataFrame:
    """Segment each key sensor's history into regimes, fitting a new baseline whenever a CUSUM signal persists."""
    tracks = _tracks(spark, data_dir, KEY_SENSORS, ("reading_id", "ts"))
    segments = regimes.regime_segments(
        tracks, "reading_id", "ts", regimes.RegimeSettings(baseline, persistence)
    )
    return segments.withColumnRenamed("first_id", "first_reading_id")
