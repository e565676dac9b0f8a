"""What-if jobs that predict quality under counterfactual sensor values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import (
    AMINA_COL,
    DENSITY_COL,
    IRON_COL,
    KEY_SENSORS,
    PH_COL,
    SENSORS,
    SILICA_COL,
)
from millwatch.functions.scalars import (
    double,
    is_in,
    map_literal,
    named_columns,
    round_stat,
    text,
    string_array_literal,
)
from millwatch.models.counterfactuals import approximate_inputs, recompute_inputs
from millwatch.models.registry import PRODUCTION, ModelRegistry, filter_models_by_target
from millwatch.models.scoring import (
    ModelInputs,
    Model,
    to_target_map,
    inputs_from_columns,
    get_required_features,
)
from millwatch.models.serving import (
    PredictionService,
    delta,
    rejected,
    with_predictions,
)
from millwatch.operators import gold
from millwatch.operators.features import ROLLING_STATS, Feature
from millwatch.operators.joins import unpivot_cases
from millwatch.operators.series import CIRCUIT_SPEC, Series
from millwatch.operators.whatif import (
    exact_inputs,
    get_latest_complete_rows,
    quick_inputs,
    join_recent_rows,
    summarise_history,
)
from millwatch.sources.requests import whatif_calls
from millwatch.sources.store import Output
from millwatch.sources.tables import API_REQUESTS, SCENARIOS, read_timed_readings

DEFAULT_HOLD_ROWS = 90

# Setpoints available to an operator, and whether each target is maximised (1) or minimised (-1).
PH_SETPOINTS = [step / 10 for step in range(80, 111)]
DENSITY_SETPOINTS = [step / 20 for step in range(30, 41)]
OPTIMISATION_DIRECTION = {IRON_COL: 1, SILICA_COL: -1}

_SENSOR_OVERRIDES = f"filter(overrides, each -> {is_in('each.sensor', SENSORS)})"
_SCENARIO_COLUMNS = ("scenario_id", "circuit_id", "as_of")


def _get_used_gold_features(models: Mapping[str, Model]) -> list[str]:
    """Return the gold features that the models use. Any other feature is treated as missing when scoring."""
    return [
        name for name in get_required_features(models.values()) if name in gold.FEATURES
    ]


def _build_current_states(
    spark: SparkSession, data_dir: str, feature_names: Sequence[str]
) -> DataFrame:
    """Summarise the history of each circuit's latest complete gold row."""
    history = get_latest_complete_rows(
        gold.build_gold_series(read_timed_readings(spark, data_dir), feature_names)
    )
    return summarise_history(
        history,
        ["circuit_id", "n_newer"],
        gold.get_source_measures(feature_names),
        gold.get_derived_features(feature_names),
    )


def _build_scenario_states(
    spark: SparkSession, data_dir: str, models: Mapping[str, Model], held: str = "1"
) -> DataFrame:
    """Summarise the history of each scenario with a model and an as-of reading, adding its target and ``overrides``."""
    feature_names = _get_used_gold_features(models)
    measures = tuple(gold.get_source_measures(feature_names))
    scenarios = SCENARIOS.read(spark, data_dir).filter(
        F.col("target_name").isin(list(models))
    )
    series = Series.of(
        read_timed_readings(spark, data_dir, measures), CIRCUIT_SPEC, distinct=True
    )
    history = join_recent_rows(
        series,
        scenarios.select(*_SCENARIO_COLUMNS, *named_columns(held=held)),
        gold.HISTORY_ROWS + 1,
    )
    states = summarise_history(
        history,
        ["scenario_id"],
        measures,
        gold.get_derived_features(feature_names),
        held="held",
    )
    overrides = named_columns(overrides=f"map_from_entries({_SENSOR_OVERRIDES})")
    return states.join(
        scenarios.select("scenario_id", "target_name", *overrides), "scenario_id"
    )


def _score_naive_and_exact(
    states: DataFrame, model_key_expr: str, models: Mapping[str, Model], *keep_cols: str
) -> DataFrame:
    """Score each row's ``overrides`` with the naive and exact methods. The SQL ``model_key_expr`` selects the model."""
    feature_names = _get_used_gold_features(models)
    scored = with_predictions(
        states,
        model_key_expr,
        models,
        baseline=inputs_from_columns(states),
        naive=quick_inputs(feature_names),
        exact=exact_inputs(feature_names),
    )
    prediction_cols = named_columns(
        naive_pred="naive",
        naive_delta=delta("naive"),
        exact_pred="exact",
        exact_delta=delta("exact"),
    )
    return scored.select(*keep_cols, "baseline", *prediction_cols)


def current_state(
    spark: SparkSession, data_dir: str, target: str = IRON_COL
) -> DataFrame:
    """Return each circuit's latest complete gold row, with the actual target and the latest model's prediction."""
    models = filter_models_by_target(
        ModelRegistry.read(spark, data_dir).latest_models(), [target]
    )
    sensor_cols = (PH_COL, DENSITY_COL, AMINA_COL)
    states = _build_current_states(
        spark, data_dir, [*_get_used_gold_features(models), *sensor_cols]
    )
    scored = with_predictions(
        states, text(target), models, predicted=inputs_from_columns(states)
    )
    return scored.selectExpr(
        "circuit_id",
        "reading_id",
        "ts",
        *sensor_cols,
        f"{target} AS actual",
        "predicted",
        "n_newer",
    )


def whatif_ph_sweep(
    spark: SparkSession, data_dir: str, target: str = IRON_COL
) -> DataFrame:
    """Sweep pH from 0.5 below to 0.5 above each circuit's current value and compare naive and exact predictions."""
    models = filter_models_by_target(
        ModelRegistry.read(spark, data_dir).latest_models(), [target]
    )
    steps = (
        _build_current_states(
            spark, data_dir, [*_get_used_gold_features(models), PH_COL]
        )
        .filter(F.lit(target in models))
        .withColumn("step", F.expr("explode(sequence(0, 10))"))
        .withColumn("delta_ph", F.expr("(step - 5) / 10"))
        .withColumn("new_ph", F.expr(f"{PH_COL} + delta_ph"))
        .withColumn("overrides", F.expr(map_literal({PH_COL: "new_ph"}, "double")))
    )
    return _score_naive_and_exact(
        steps,
        text(target),
        models,
        "circuit_id",
        "step",
        "reading_id",
        "delta_ph",
        "new_ph",
    )


def whatif_setpoint_grid(
    spark: SparkSession, data_dir: str, alias: str = PRODUCTION
) -> DataFrame:
    """Grid-search pH and density for the best predicted quality per circuit and target. Ties go to the lower values."""
    models = filter_models_by_target(ModelRegistry.read(spark, data_dir).models(alias))
    feature_names = _get_used_gold_features(models)
    states = _build_current_states(spark, data_dir, feature_names).withColumn(
        "target_name", F.explode(F.expr(string_array_literal(models)))
    )
    candidates = (
        with_predictions(
            states, "target_name", models, baseline=inputs_from_columns(states)
        )
        .withColumn("ph", F.explode(F.lit(PH_SETPOINTS)))
        .withColumn("density", F.explode(F.lit(DENSITY_SETPOINTS)))
        .withColumn(
            "overrides",
            F.expr(map_literal({PH_COL: "ph", DENSITY_COL: "density"}, "double")),
        )
    )
    scored = with_predictions(
        candidates, "target_name", models, predicted=quick_inputs(feature_names)
    )
    scored = scored.withColumns(
        {name: F.expr(round_stat(name)) for name in ("baseline", "predicted")}
    )

    group_keys = ("circuit_id", "target_name", "reading_id", "baseline")
    cost_expr = (
        f"-{map_literal(OPTIMISATION_DIRECTION, 'int')}[target_name] * predicted"
    )
    best = scored.groupBy(*group_keys).agg(
        *named_columns(best=f"min(struct({cost_expr}, ph, density, predicted))")
    )
    setpoint_cols = named_columns(
        best_ph="best.ph", best_density="best.density", best_pred="best.predicted"
    )
    return best.select(
        *group_keys, *setpoint_cols, *named_columns(delta="best.predicted - baseline")
    )


def recent_window(
    spark: SparkSession, data_dir: str, length: int = gold.HISTORY_ROWS
) -> DataFrame:
    """Return the last ``length`` raw readings of each scenario's circuit, up to its ``as_of`` time."""
    series = Series.of(
        read_timed_readings(spark, data_dir, KEY_SENSORS), CIRCUIT_SPEC, distinct=True
    )
    history = join_recent_rows(
        series, SCENARIOS.read(spark, data_dir).select(*_SCENARIO_COLUMNS), length
    )
    return history.select("scenario_id", "rows_back", "reading_id", "ts", *KEY_SENSORS)


def whatif_feature_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each overridden sensor's rolling features, by naive approximation and by exact recomputation."""
    windows = gold.DEFAULT_FEATURE_CONFIG.windows
    scenarios = SCENARIOS.read(spark, data_dir).select(
        *_SCENARIO_COLUMNS, *named_columns(overrides=_SENSOR_OVERRIDES)
    )
    series = Series.of(
        read_timed_readings(spark, data_dir, SENSORS), CIRCUIT_SPEC, distinct=True
    )
    sensor_value_expr = f"CASE sensor {' '.join(f'WHEN {text(name)} THEN {name}' for name in SENSORS)} END"
    history = (
        join_recent_rows(series, scenarios.filter("size(overrides) > 0"), max(windows))
        .selectExpr("*", "inline(overrides)")
        .withColumn("value", F.expr(sensor_value_expr))
    )
    features = [
        Feature("value", stat, window_rows)
        for window_rows in windows
        for stat in ROLLING_STATS
    ]
    states = summarise_history(
        history, ["scenario_id", "sensor", "new_value"], ["value"], features
    )
    states = states.withColumn(
        "overrides", F.expr(map_literal({"value": "new_value"}, "double"))
    )

    exprs_by_window = {window_rows: {} for window_rows in windows}
    for method, build_inputs in {"naive": quick_inputs, "exact": exact_inputs}.items():
        for feature in features:
            exprs_by_window[feature.rows][f"{method}_{feature.stat}"] = build_inputs(
                [feature.name]
            )[feature.name]
    unpivoted = unpivot_cases(
        states, ["scenario_id", "sensor", "reading_id"], "window_rows", exprs_by_window
    )
    return unpivoted.select(
        "scenario_id",
        "sensor",
        "window_rows",
        "reading_id",
        *exprs_by_window[windows[0]],
    )


def whatif_scenarios(
    spark: SparkSession, data_dir: str, alias: str = PRODUCTION
) -> DataFrame:
    """Score every scenario with the naive and exact methods, applying all of its overrides together."""
    models = ModelRegistry.read(spark, data_dir).models(alias)
    scored = _score_naive_and_exact(
        _build_scenario_states(spark, data_dir, models),
        "target_name",
        models,
        "scenario_id",
        "reading_id",
    )
    unscored_reason = F.when(
        F.col("target_name").isin(list(models)), "no_reading"
    ).otherwise("no_model")
    status = (
        F.when(F.col("reading_id").isNull(), unscored_reason)
        .otherwise("ok")
        .alias("status")
    )
    joined = SCENARIOS.read(spark, data_dir).join(scored, "scenario_id", "left")
    return joined.select("scenario_id", status, *scored.columns[1:])


def whatif_sustained(
    spark: SparkSession, data_dir: str, alias: str = PRODUCTION
) -> DataFrame:
    """Predict quality with each scenario's overrides applied to its last ``hold_rows`` readings."""
    models = ModelRegistry.read(spark, data_dir).models(alias)
    states = _build_scenario_states(
        spark,
        data_dir,
        models,
        held=f"greatest(nvl(hold_rows, {DEFAULT_HOLD_ROWS}), 1)",
    )
    variants = {
        "baseline": inputs_from_columns(states),
        "counterfactual": exact_inputs(_get_used_gold_features(models)),
    }
    scored = with_predictions(states, "target_name", models, **variants)
    return scored.select(
        "scenario_id",
        "reading_id",
        "n_held",
        *variants,
        *named_columns(delta=delta("counterfactual")),
    )


def _compute_prediction_deltas(
    gold_df: DataFrame, models: Mapping[str, Model], **variants: ModelInputs
) -> DataFrame:
    """Return one row per gold row and target, with each input variant's prediction minus the baseline prediction."""
    baseline_inputs = inputs_from_columns(gold_df)
    delta_maps = {
        name: to_target_map(
            {
                target: model.predict(variant_inputs) - model.predict(baseline_inputs)
                for target, model in models.items()
            }
        )
        for name, variant_inputs in variants.items()
    }
    per_target = gold_df.withColumns(delta_maps).withColumn(
        "target_name", F.explode(F.expr(string_array_literal(models)))
    )
    delta_cols = named_columns(
        **{name: round_stat(f"{name}[target_name]") for name in variants}
    )
    return per_target.select("circuit_id", "target_name", *delta_cols)


def whatif_amina_history(
    spark: SparkSession, data_dir: str, factor: float = 1.1, alias: str = PRODUCTION
) -> DataFrame:
    """Estimate per circuit the effect on quality of scaling amine flow by ``factor``, one reading at a time."""
    models = filter_models_by_target(ModelRegistry.read(spark, data_dir).models(alias))
    feature_names = _get_used_gold_features(models)
    series = gold.build_gold_series(
        read_timed_readings(spark, data_dir), [*feature_names, AMINA_COL]
    )
    amine_override = {AMINA_COL: f"{double(factor)} * {AMINA_COL}"}
    gold_df, recomputed_inputs = recompute_inputs(
        series,
        gold.get_derived_features(feature_names),
        amine_override,
        where="is_complete",
    )
    delta_aggs = named_columns(
        n_rows="count(*)",
        n_raised="count_if(delta > 0)",
        n_lowered="count_if(delta < 0)",
        mean_delta="avg(delta)",
        min_delta="min(delta)",
        max_delta="max(delta)",
    )
    return (
        _compute_prediction_deltas(gold_df, models, delta=recomputed_inputs)
        .groupBy("circuit_id", "target_name")
        .agg(*delta_aggs)
    )


def whatif_quick_rule_error(
    spark: SparkSession, data_dir: str, delta_ph: float = 0.5, alias: str = PRODUCTION
) -> DataFrame:
    """Measure per circuit the error of the naive against the exact method for a pH change, over all complete rows."""
    models = filter_models_by_target(ModelRegistry.read(spark, data_dir).models(alias))
    feature_names = _get_used_gold_features(models)
    series = gold.build_gold_series(
        read_timed_readings(spark, data_dir), [*feature_names, PH_COL]
    )
    ph_override = {PH_COL: f"{PH_COL} + {double(delta_ph)}"}
    gold_df, recomputed_inputs = recompute_inputs(
        series,
        gold.get_derived_features(feature_names),
        ph_override,
        where="is_complete",
    )
    gold_df, naive_inputs = approximate_inputs(gold_df, feature_names, ph_override)
    error_aggs = named_columns(
        n_rows="count(*)",
        n_differing="count_if(quick <> exact)",
        mean_quick_delta="avg(quick)",
        mean_exact_delta="avg(exact)",
        mean_error="avg(abs(quick - exact))",
        max_error="max(abs(quick - exact))",
    )
    return (
        _compute_prediction_deltas(
            gold_df, models, quick=naive_inputs, exact=recomputed_inputs
        )
        .groupBy("circuit_id", "target_name")
        .agg(*error_aggs)
    )


def whatif_requests(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    alias: str = PRODUCTION,
) -> DataFrame:
    """Validate what-if requests and score them with the naive method. Writes ``whatif_answers`` and ``rejected_whatifs``."""
    service = PredictionService.of(ModelRegistry.read(spark, data_dir), alias)
    validated = service.check_whatif(whatif_calls(API_REQUESTS.read(spark, data_dir)))
    output = Output(spark, out_dir)
    published = output.publish_all(
        whatif_answers=service.whatif(validated), rejected_whatifs=rejected(validated)
    )
    responses = published["whatif_answers"].drop("overrides")
    return responses.unionByName(
        published["rejected_whatifs"].drop("body"), allowMissingColumns=True
    )
