"""Monitoring jobs for the prediction service: error against lab results, input drift and latency."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import (
    ACTUAL_COLUMNS,
    IRON_COL,
    KEY_SENSORS,
    PREDICTED_COLUMNS,
    TARGETS,
)
from millwatch.functions.drift import PSI_SIGNIFICANT
from millwatch.functions.metrics import mae, r2, rmse
from millwatch.functions.scalars import double, named_columns, round_stat
from millwatch.functions.times import interval_literal
from millwatch.operators import drift
from millwatch.operators.charts import fit_charts
from millwatch.operators.episodes import persistent_episodes
from millwatch.operators.joins import unpivot_cases
from millwatch.operators.labels import (
    LABEL_VALIDITY,
    PREDICTION_ORDER,
    label_predictions,
)
from millwatch.operators.profiling import approximate_quantiles
from millwatch.operators.quantiles import describe
from millwatch.operators.splits import get_train_readings
from millwatch.session import checkpoint, run_concurrently
from millwatch.sources.arrivals import DEFAULT_BATCHES, arrival_batches
from millwatch.sources.store import Output
from millwatch.sources.tables import ASSAYS, PREDICTIONS, read_timed_readings

LATENCY_LIMIT_MS = 100.0

_PREDICTION_COLUMNS = (
    "prediction_id",
    "circuit_id",
    "prediction_time",
    "model_version",
    *PREDICTED_COLUMNS.values(),
)
_DAY_VERSION_KEYS = ["day", "model_version"]


def _get_affected_days(predictions: DataFrame, assays: DataFrame) -> set[date]:
    """Return the days covered by the predictions or by the assays' label validity windows."""
    validity_bounds = assays.selectExpr(
        f"explode(array(sampled_at, sampled_at + {interval_literal(LABEL_VALIDITY)})) AS at"
    )
    timestamps = validity_bounds.union(predictions.select("prediction_time")).filter(
        "at IS NOT NULL"
    )
    return {day for (day,) in timestamps.selectExpr("date(at)").distinct().collect()}


def _with_previous_days(days: Collection[date]) -> set[date]:
    """Add each day's previous day, since assays sampled before midnight can label predictions made after it."""
    return {*days, *(day - timedelta(days=1) for day in days)}


def _is_on_days(time_column: str, days: Collection[date]) -> Column:
    """Build a filter for timestamps on the given days; the range condition enables Parquet predicate pushdown."""
    date_literals = ", ".join(f"DATE '{day}'" for day in sorted(days))
    return F.expr(
        f"{time_column} >= '{min(days)}' AND {time_column} < '{max(days) + timedelta(days=1)}' AND date({time_column}) IN ({date_literals})"
    )


def backfill_labels(
    output: Output, predictions: DataFrame, assays: DataFrame, batch_id: str = ""
) -> None:
    """Merge one batch of predictions and assays into ``labelled_predictions``, relabelling only the affected days."""
    assays_table = output.daily("assays", "sampled_at")
    labelled_table = output.daily("labelled_predictions", "prediction_time")
    predictions = predictions.select(*_PREDICTION_COLUMNS)
    days, _ = run_concurrently(
        output.spark,
        lambda: _get_affected_days(predictions, assays),
        lambda: assays_table.append(assays.filter("sampled_at IS NOT NULL"), batch_id),
    )
    existing_df = labelled_table.read_days(days, empty_as=predictions.schema).select(
        *_PREDICTION_COLUMNS
    )
    relabelled_df = label_predictions(
        existing_df.union(predictions),
        assays_table.read_days(_with_previous_days(days)),
    )
    labelled_table.replace_parts(relabelled_df, batch_id)


def label_backfill(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Incrementally update ``labelled_predictions`` with new predictions, lab results and retests, and return it."""
    output = Output(spark, out_dir)
    labelled_table = output.daily("labelled_predictions", "prediction_time")
    for batch_id, batch in arrival_batches(
        output.table("label_progress"), data_dir, [PREDICTIONS, ASSAYS], n_batches
    ):
        backfill_labels(output, *batch, batch_id)
    schema = ", ".join(
        [
            PREDICTIONS.schema,
            "assay_id bigint",
            *(f"{name} double" for name in ACTUAL_COLUMNS.values()),
        ]
    )
    return labelled_table.read(empty_as=schema).select(
        *_PREDICTION_COLUMNS, "assay_id", *ACTUAL_COLUMNS.values()
    )


def _compute_daily_errors(predictions: DataFrame, assays: DataFrame) -> DataFrame:
    labelled_df = label_predictions(
        predictions.select(*_PREDICTION_COLUMNS), assays
    ).withColumn("day", F.to_date("prediction_time"))
    columns_by_target = {
        target: {
            "predicted": PREDICTED_COLUMNS[target],
            "actual": ACTUAL_COLUMNS[target],
        }
        for target in TARGETS
    }
    metrics = named_columns(
        n_predictions="count(*)",
        n_labelled="count(actual)",
        bias=round_stat("avg(actual - predicted)"),
        mae=mae("actual", "predicted"),
        rmse=rmse("actual", "predicted"),
        r2=r2("actual", "predicted"),
    )
    unpivoted_df = unpivot_cases(
        labelled_df, _DAY_VERSION_KEYS, "target_name", columns_by_target
    ).filter("predicted IS NOT NULL")
    return unpivoted_df.groupBy(*_DAY_VERSION_KEYS, "target_name").agg(*metrics)


def inference_monitor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute prediction error against lab results per day, model version and target. Writes ``daily_metrics``.

    A rerun recomputes only the days affected by predictions and assays that arrived since the previous run.
    """
    output = Output(spark, out_dir)
    metrics_table = output.daily("daily_metrics", "day")
    predictions = PREDICTIONS.read(spark, data_dir)
    assays = ASSAYS.read(spark, data_dir)
    for batch_id, batch in arrival_batches(
        output.table("metrics_progress"), data_dir, [PREDICTIONS, ASSAYS], 1
    ):
        if days := _get_affected_days(*batch):
            affected_df = predictions.filter(_is_on_days("prediction_time", days))
            metrics_table.replace_parts(
                _compute_daily_errors(
                    affected_df,
                    assays.filter(_is_on_days("sampled_at", _with_previous_days(days))),
                ),
                batch_id,
            )
    return (
        metrics_table.read()
        if metrics_table.exists()
        else _compute_daily_errors(predictions, assays)
    )


def retrain_triggers(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, hours: float = 2.0
) -> DataFrame:
    """Find episodes of consecutive CUSUM signals in each circuit's logged iron prediction errors.

    An episode lasting at least ``hours`` triggers retraining and is appended to ``retraining_triggers`` exactly once.
    """
    labelled_df = label_predictions(
        PREDICTIONS.read(spark, data_dir).select(*_PREDICTION_COLUMNS),
        ASSAYS.read(spark, data_dir),
    )
    error_expr = f"{round_stat(f'{ACTUAL_COLUMNS[IRON_COL]} - {PREDICTED_COLUMNS[IRON_COL]}')} AS error"
    id_column = "prediction_id"
    time_column = "prediction_time"
    errors = checkpoint(
        labelled_df.selectExpr("circuit_id", id_column, time_column, error_expr).filter(
            "error IS NOT NULL"
        )
    )
    fitted_charts = fit_charts(
        errors, ["error"], PREDICTION_ORDER, keep=[id_column, time_column]
    )
    episodes = persistent_episodes(
        fitted_charts, id_column, time_column, timedelta(hours=hours)
    )
    episodes = checkpoint(
        episodes.drop("sensor").withColumnRenamed("first_id", "first_prediction_id")
    )
    triggers_table = Output(spark, out_dir).table("retraining_triggers")
    triggers_table.append_new(
        episodes.filter("triggered_at IS NOT NULL"), ["first_prediction_id"]
    )
    return episodes


def _read_distinct_predictions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    """Read deduplicated predictions with their ID, day, model version and the given columns."""
    predictions = PREDICTIONS.read(spark, data_dir)
    return predictions.selectExpr(
        "prediction_id", "date(prediction_time) AS day", "model_version", *columns
    ).distinct()


def _compute_input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    train_df = get_train_readings(read_timed_readings(spark, data_dir, KEY_SENSORS))
    serving_df = _read_distinct_predictions(spark, data_dir, *KEY_SENSORS)
    drift_results = drift.compare_with_shared_reference(
        train_df, serving_df, KEY_SENSORS, _DAY_VERSION_KEYS, "sensor"
    )
    return drift_results.select(*_DAY_VERSION_KEYS, "sensor", *drift.REPORT_COLUMNS)


def serving_drift_daily(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Test each model version's daily serving inputs for drift against the train period. Writes ``daily_drift``."""
    return Output(spark, out_dir).publish(
        "daily_drift", _compute_input_drift(spark, data_dir)
    )


def monitor_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    latency_limit_ms: float = LATENCY_LIMIT_MS,
    psi_limit: float = PSI_SIGNIFICANT,
) -> DataFrame:
    """Alert per day and model version on 95th percentile latency and on input drift. Writes ``alerts``."""
    latency_stats, drift_results = run_concurrently(
        spark,
        lambda: describe(
            _read_distinct_predictions(spark, data_dir, "latency_ms"),
            ["latency_ms"],
            {"p95": 0.95},
            _DAY_VERSION_KEYS,
        ),
        lambda: _compute_input_drift(spark, data_dir),
    )
    latency_alert_columns = named_columns(
        kind="'latency'",
        subject="measure_name",
        observed=round_stat("p95"),
        threshold=double(latency_limit_ms),
    )
    drift_alert_columns = named_columns(
        kind="'drift'", subject="sensor", observed="psi", threshold=double(psi_limit)
    )
    checks = latency_stats.select(
        *_DAY_VERSION_KEYS, *latency_alert_columns, "n_values"
    )
    checks = checks.union(
        drift_results.select(*_DAY_VERSION_KEYS, *drift_alert_columns, "n_cur")
    )
    return Output(spark, out_dir).publish(
        "alerts", checks.filter("observed > threshold")
    )


def latency_percentiles_approx(
    spark: SparkSession, data_dir: str, limit_ms: float = LATENCY_LIMIT_MS
) -> DataFrame:
    """Report approximate latency percentiles and limit breaches per model version, daily and overall (null ``day``)."""
    aggregates = named_columns(
        n_predictions="count(*)",
        n_over_limit=f"count_if(latency_ms > {double(limit_ms)})",
        ms=approximate_quantiles("latency_ms", (0.5, 0.95, 0.99)),
        max_ms="max(latency_ms)",
    )
    latencies = _read_distinct_predictions(spark, data_dir, "latency_ms").filter(
        "latency_ms IS NOT NULL"
    )
    grouped = latencies.groupingSets(
        [["model_version", "day"], ["model_version"]], "model_version", "day"
    )
    percentiles = ("ms[0] AS p50_ms", "ms[1] AS p95_ms", "ms[2] AS p99_ms")
    latency_stats = grouped.agg(*aggregates)
    return latency_stats.selectExpr(
        "model_version", "day", "n_predictions", "n_over_limit", *percentiles, "max_ms"
    )
