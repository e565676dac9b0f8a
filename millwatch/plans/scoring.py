"""Jobs that score readings and API requests with stored models, and build control charts of the residuals."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import IRON_COL, READING_KEYS, TARGETS
from millwatch.functions.scalars import NULL_DOUBLE, round_stat, text
from millwatch.functions.times import calendar, interval_literal
from millwatch.models.registry import (
    FALLBACK,
    PRODUCTION,
    ModelRegistry,
    filter_models_by_target,
)
from millwatch.models.scoring import (
    Model,
    get_required_features,
    predict_series,
    score_series,
    score_targets,
)
from millwatch.models.serving import PredictionService, rejected, run_id_map
from millwatch.operators.charts import (
    ALL_CHART_COLUMNS,
    chart_points,
    fit_charts,
    summarise_fleet_signals,
)
from millwatch.operators.episodes import cusum_episodes
from millwatch.operators.features import Feature
from millwatch.operators.gold import get_derived_features, fresh_rows, build_gold_series
from millwatch.operators.limits import Baseline
from millwatch.operators.recurrences import RULES
from millwatch.operators.series import CIRCUIT_SPEC, Series, SeriesSpec
from millwatch.operators.splits import IS_TEST
from millwatch.session import checkpoint, create_small_df
from millwatch.sources.requests import predict_requests
from millwatch.sources.store import Output
from millwatch.sources.tables import API_REQUESTS, read_timed_readings

log = logging.getLogger(__name__)

_RESIDUAL_METHODS = {
    **{rule: rule for rule in RULES},
    "cusum_up": "signal_up",
    "cusum_down": "signal_down",
    "cusum": "cusum_signal",
    "ewma": "ewma_signal",
}


def _resolve_serving_runs(
    spark: SparkSession, models: Mapping[str, Model], alias: str
) -> DataFrame:
    """Return the serving run for each standard target, logging a warning for targets without a model."""
    rows = [
        (target, alias, models[target].run_id if target in models else None)
        for target in TARGETS
    ]
    for target in TARGETS:
        if target not in models:
            log.warning(
                "Target %s has no model under the alias %r and gets no predictions.",
                target,
                alias,
            )
    return create_small_df(
        spark, rows, "target_name string, alias_name string, run_id bigint"
    )


def _prepare_model_inputs(
    readings: DataFrame, models: Mapping[str, Model]
) -> tuple[Series, list[Feature]]:
    """Return the ordered readings with calendar columns, and the derived features that the models require."""
    features = get_required_features(models.values())
    return build_gold_series(readings, features).with_columns(
        calendar("ts")
    ), get_derived_features(features)


def score_readings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Score every reading with each target's model.

    Writes ``predictions`` and ``models_used``, where ``run_id`` is null for targets without a model.
    """
    models = filter_models_by_target(ModelRegistry.read(spark, data_dir).models(alias))
    scored_df = score_series(
        *_prepare_model_inputs(read_timed_readings(spark, data_dir), models),
        models,
        READING_KEYS,
    )
    published = Output(spark, out_dir).publish_all(
        predictions=scored_df, models_used=_resolve_serving_runs(spark, models, alias)
    )
    return published["predictions"]


def score_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Validate prediction requests and score their feature rows.

    Writes ``request_predictions`` and ``rejected_requests``. A rejected request produces one row with status
    ``invalid``, ``empty``, ``no_model`` or ``missing_feature``.
    """
    service = PredictionService.of(ModelRegistry.read(spark, data_dir), alias)
    validated_df = service.check_predict(
        predict_requests(API_REQUESTS.read(spark, data_dir))
    )
    published = Output(spark, out_dir).publish_all(
        request_predictions=service.predict(validated_df),
        rejected_requests=rejected(validated_df),
    )
    return published["request_predictions"].unionByName(
        published["rejected_requests"].drop("body"), allowMissingColumns=True
    )


def request_signature_audit(
    spark: SparkSession, data_dir: str, alias: str = PRODUCTION
) -> DataFrame:
    """Check the feature names in prediction requests against each model's signature."""
    service = PredictionService.of(ModelRegistry.read(spark, data_dir), alias)
    return service.audit_signatures(
        predict_requests(API_REQUESTS.read(spark, data_dir))
    )


def _compute_test_residuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the fresh-label test rows with each target's latest model."""
    models = filter_models_by_target(
        ModelRegistry.read(spark, data_dir).latest_models()
    )
    fresh_df = fresh_rows(
        read_timed_readings(spark, data_dir), get_required_features(models.values())
    )
    return score_targets(fresh_df.filter(IS_TEST), models, READING_KEYS)


def _chart_residuals(residuals: DataFrame) -> DataFrame:
    series_spec = SeriesSpec(
        ("circuit_id", "target_name", "run_id"), CIRCUIT_SPEC.order
    )
    fitted_charts = fit_charts(
        residuals, ["residual"], series_spec, keep=["reading_id", "ts", "predicted"]
    )
    return chart_points(
        fitted_charts,
        ["value", *ALL_CHART_COLUMNS, "signal_up", "signal_down"],
        repeat=["center", "sigma"],
    )


def _summarise_residuals(points_df: DataFrame) -> DataFrame:
    summary_df = summarise_fleet_signals(
        points_df, ["target_name", "run_id"], _RESIDUAL_METHODS
    )
    return summary_df.select(
        "target_name",
        "method",
        "run_id",
        "n_points",
        "n_signals",
        "signal_pct",
        "n_circuits",
    )


def residual_spc(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    target: str = IRON_COL,
) -> DataFrame:
    """Build per-circuit control charts of the latest model's residuals on fresh-label test rows to detect model drift.

    Writes ``residuals`` and ``residual_signals`` for both targets.
    """
    output = Output(spark, out_dir)
    points_df = checkpoint(
        _chart_residuals(
            output.publish("residuals", _compute_test_residuals(spark, data_dir))
        )
    )
    output.publish("residual_signals", _summarise_residuals(points_df))
    target_points_df = points_df.filter(f"target_name = {text(target)}")
    return target_points_df.selectExpr(
        *READING_KEYS,
        "predicted",
        "value AS residual",
        "center",
        "sigma",
        *ALL_CHART_COLUMNS,
    )


def residual_spc_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fleet-wide signals on the test residuals, by target and control chart method."""
    return _summarise_residuals(
        _chart_residuals(checkpoint(_compute_test_residuals(spark, data_dir)))
    )


def fallback_model_switch(
    spark: SparkSession, data_dir: str, target: str = IRON_COL, hours: float = 2.0
) -> DataFrame:
    """Serve from the fallback model while the production model's residual CUSUM has been signalling for ``hours``.

    The model for each reading is selected from earlier rows only, and the CUSUM always tracks the production model.
    """
    aliased_models = ModelRegistry.read(spark, data_dir).aliased_models(
        [target], [PRODUCTION, FALLBACK]
    )
    models = {alias: model for (_, alias), model in aliased_models.items()}
    readings = read_timed_readings(spark, data_dir).filter(F.lit(PRODUCTION in models))
    predictions_df = predict_series(
        *_prepare_model_inputs(readings, models), models, [*READING_KEYS, target]
    )
    prediction_exprs = [
        alias if alias in models else f"{NULL_DOUBLE} AS {alias}"
        for alias in (PRODUCTION, FALLBACK)
    ]
    residual = round_stat(f"{target} - {PRODUCTION}")
    scored_df = predictions_df.selectExpr(
        *READING_KEYS, *prediction_exprs, f"{residual} AS residual"
    )

    passthrough_cols = ["reading_id", "ts", PRODUCTION, FALLBACK]
    fitted_charts = fit_charts(
        checkpoint(scored_df),
        ["residual"],
        keep=passthrough_cols,
        baseline=Baseline(min_values=0),
    )
    is_signal_sustained = f"cusum_signal_before AND previous_time >= onset.at + {interval_literal(timedelta(hours=hours))}"
    served_by = f"IF({FALLBACK in models} AND {is_signal_sustained}, {text(FALLBACK)}, {text(PRODUCTION)})"
    return cusum_episodes(fitted_charts, "reading_id", "ts").selectExpr(
        *READING_KEYS,
        "cusum_signal AS signal",
        f"{served_by} AS served_by",
        f"{run_id_map(models)}[{served_by}] AS run_id",
        f"IF({served_by} = {text(FALLBACK)}, {FALLBACK}, {PRODUCTION}) AS predicted",
    )
