"""Tests for scoring and what-if requests, using stub models and synthetic requests."""

import json

import pytest

from millwatch.columns import DENSITY_COL, IRON_COL, PH_COL, SILICA_COL
from millwatch.models.counterfactuals import (
    exact_counterfactual,
    approximate_counterfactual,
)
from millwatch.models.registry import ModelRegistry
from millwatch.models.scoring import LinearModel, PythonModel, inputs_from_columns
from millwatch.models.serving import PredictionService
from millwatch.operators.features import FeatureConfig, build_features
from millwatch.operators.series import CIRCUIT_SPEC, Series
from millwatch.operators.whatif import (
    exact_inputs,
    quick_inputs,
    join_recent_rows,
    summarise_history,
)
from millwatch.plans import scoring, whatif
from millwatch.session import create_small_df
from millwatch.sources.requests import predict_requests, whatif_calls
from millwatch.sources.store import Output
from millwatch.sources.tables import API_REQUESTS
from tests.plant import at

FEATURES = {PH_COL: 9.4, DENSITY_COL: 1.7}
SUM_MODEL = PythonModel(
    (PH_COL, DENSITY_COL), lambda pdf: pdf[PH_COL] + pdf[DENSITY_COL]
)
SERVICE = PredictionService({IRON_COL: SUM_MODEL, SILICA_COL: SUM_MODEL})


def make_requests_df(spark, endpoint, *bodies):
    return create_small_df(
        spark,
        [(n, at(0), endpoint, json.dumps(body)) for n, body in enumerate(bodies)],
        API_REQUESTS.schema,
    )


def test_predict_scores_both_targets_unless_one_is_specified(spark):
    rows = [{"features": FEATURES}]
    bodies = [
        {"rows": rows},
        {"rows": rows, "target": IRON_COL},
        {"rows": []},
        {"rows": rows, "target": "gold"},
    ]
    bodies += [
        {"rows": [{"features": {PH_COL: 9.4}}]},
        {"rows": [{"features": {PH_COL: "9.4"}}]},
    ]
    validated_df = SERVICE.check_predict(
        predict_requests(make_requests_df(spark, "predict", *bodies))
    )
    statuses = [
        status
        for _, status in sorted(validated_df.select("request_id", "status").collect())
    ]
    assert statuses == ["ok", "ok", "empty", "no_model", "missing_feature", "invalid"]
    predictions = sorted(
        SERVICE.predict(validated_df)
        .selectExpr("request_id", "target_name", "round(predicted, 9)")
        .collect()
    )
    assert predictions == [
        (0, IRON_COL, 11.1),
        (0, SILICA_COL, 11.1),
        (1, IRON_COL, 11.1),
    ]


@pytest.mark.parametrize(
    "endpoint, parse, body",
    [
        ("predict", predict_requests, {"rows": [{"features": FEATURES}]}),
        (
            "whatif",
            whatif_calls,
            {
                "current_features": FEATURES,
                "overrides": {PH_COL: 9.8},
                "target": IRON_COL,
            },
        ),
    ],
)
def test_only_whitespace_may_follow_json_body(spark, endpoint, parse, body):
    suffixes = [" \n", "]", "] junk", "],[{}", ",", ',""]', "}"]
    rows = [
        (n, at(0), endpoint, json.dumps(body) + suffix)
        for n, suffix in enumerate(suffixes)
    ]
    parsed_df = parse(create_small_df(spark, rows, API_REQUESTS.schema))
    assert [row.is_valid for row in parsed_df.orderBy("request_id").collect()] == [
        True
    ] + [False] * 6


def test_duplicate_json_keys_use_last_value(spark):
    body = json.dumps(
        {"rows": [{"features": {"first": 0.0, **FEATURES}}], "target": IRON_COL}
    ).replace("first", PH_COL)
    requests_df = create_small_df(
        spark, [(0, at(0), "predict", body)], API_REQUESTS.schema
    )
    assert SERVICE.predict(
        SERVICE.check_predict(predict_requests(requests_df))
    ).first().predicted == pytest.approx(11.1)


def test_whatif_returns_baseline_counterfactual_and_delta(spark):
    body = {
        "current_features": FEATURES,
        "overrides": {PH_COL: 9.8, "unknown": 1},
        "target": IRON_COL,
    }
    (result,) = SERVICE.whatif(
        SERVICE.check_whatif(whatif_calls(make_requests_df(spark, "whatif", body)))
    ).collect()
    assert (result.baseline, result.counterfactual, result.delta) == pytest.approx(
        (11.1, 11.5, 0.4)
    )
    assert result.overrides == body["overrides"]


def test_quick_inputs_adjust_rolling_mean_and_extend_min_max(spark):
    before = {
        "x": 9.4,
        "x_mean_30": 9.4,
        "x_min_30": 9.0,
        "x_max_30": 9.9,
        "x_std_30": 0.2,
        "x_lag_30": 9.1,
    }
    before |= {"x_max_180": None, "xx_mean_30": 5.0}
    df = create_small_df(
        spark, [before.values()], ", ".join(f"{name} double" for name in before)
    )
    after = (
        df.selectExpr("*", "map('x', 11D) AS overrides")
        .selectExpr(*quick_inputs(before).values())
        .first()
    )
    assert dict(zip(before, after)) == pytest.approx(
        before | {"x": 11, "x_mean_30": (29 * 9.4 + 11) / 30, "x_max_30": 11}
    )


def test_linear_model_is_scored_without_python_udf(spark):
    model = LinearModel({PH_COL: 2.0, DENSITY_COL: 0.1})
    df = create_small_df(
        spark,
        [(9.4, 1.7, {PH_COL: 9.8})],
        f"{PH_COL} double, {DENSITY_COL} double, overrides map<string, double>",
    )
    scored_df = df.select(
        model.predict(inputs_from_columns(df)),
        model.predict(quick_inputs(model.features)),
        model.predict({}),
    )
    assert tuple(scored_df.first()) == pytest.approx((18.97, 19.77, None))
    assert "Python" not in scored_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("held", [1, 4, 99])
def test_exact_inputs_match_features_recomputed_from_modified_history(spark, held):
    values = [3.0, None, 8.0, 1.0, 4.0, 4.0, 7.0, None]
    config = FeatureConfig(("x",), (), (1, 3, 20), (2, 5, 20))
    feature_names = [feature.name for feature in config.derived()]

    def make_readings_df(sensor_values):
        rows = [
            (1, at(index), index, value) for index, value in enumerate(sensor_values)
        ]
        return create_small_df(
            spark,
            rows,
            "circuit_id bigint, ts timestamp_ntz, reading_id bigint, x double",
        )

    scenario_df = create_small_df(
        spark,
        [(0, 1, at(7.5))],
        "scenario_id bigint, circuit_id bigint, as_of timestamp_ntz",
    )
    history_df = join_recent_rows(
        Series.of(make_readings_df([*values, 100.0]), CIRCUIT_SPEC), scenario_df, 21
    )
    summary_df = summarise_history(
        history_df, ["scenario_id"], ["x"], config.derived(), str(held)
    )
    actual = (
        summary_df.selectExpr("*", "map('x', 2.5D) AS overrides")
        .selectExpr(*exact_inputs(feature_names).values())
        .first()
    )
    modified_df = make_readings_df((values[:-held] + [2.5] * held)[: len(values)])
    assert tuple(actual) == pytest.approx(
        tuple(
            build_features(modified_df, config)
            .filter("reading_id = 7")
            .select(feature_names)
            .first()
        )
    )


def test_approximate_counterfactual_scores_every_feature_row(spark):
    features_df = create_small_df(
        spark, [(9.4, 1.7), (9.8, 1.7)], f"{PH_COL} double, {DENSITY_COL} double"
    )
    result_df = approximate_counterfactual(
        features_df,
        LinearModel({PH_COL: 2.0, DENSITY_COL: 0.1}),
        {PH_COL: 9.8, "absent": 1.0},
    )
    assert result_df.columns == [
        PH_COL,
        DENSITY_COL,
        "baseline",
        "counterfactual",
        "delta",
    ]
    assert sorted(result_df.select(PH_COL, "delta").collect()) == [
        (9.4, 0.8),
        (9.8, 0.0),
    ]


def test_exact_counterfactual_scores_every_reading(either_way):
    rows = [(1, at(index), index, float(index)) for index in range(200)]
    readings_df = create_small_df(
        either_way,
        rows,
        "circuit_id bigint, ts timestamp_ntz, reading_id bigint, x double",
    )
    model = PythonModel(
        ("x", "x_mean_4", "x_lag_1", "y_max_3"), lambda pdf: pdf.sum(axis=1)
    )
    result_df = exact_counterfactual(readings_df, model, {"x": "x + 12"}).select(
        "reading_id", "delta"
    )
    assert sorted(result_df.collect()) == [
        (index, 12 + 12 / min(index + 1, 4)) for index in range(200)
    ]


def test_registry_resolves_alias_then_latest_model_or_raises(spark, odd_dir):
    registry = ModelRegistry.read(spark, odd_dir)
    assert (
        registry.model(IRON_COL, "fallback").run_id,
        registry.model(SILICA_COL, "staging").run_id,
    ) == (2, 3)
    with pytest.raises(LookupError, match="gold"):
        registry.model("gold")


def test_score_readings_reports_missing_model_and_is_idempotent(
    spark, odd_dir, tmp_path, caplog
):
    first_df, second_df = (
        scoring.score_readings(spark, odd_dir, tmp_path, alias="fallback")
        for _ in range(2)
    )
    assert second_df.count() == first_df.select("reading_id").distinct().count() > 0
    models_used_df = Output(spark, tmp_path).table("models_used").read()
    assert dict(models_used_df.select("target_name", "run_id").collect()) == {
        IRON_COL: 2,
        SILICA_COL: None,
    }
    assert SILICA_COL in caplog.text


@pytest.mark.parametrize(
    "job, table",
    [
        (scoring.score_requests, "rejected_requests"),
        (whatif.whatif_requests, "rejected_whatifs"),
    ],
)
def test_rejected_requests_are_quarantined_with_body_and_reason(
    spark, odd_dir, tmp_path, job, table
):
    rejected_df = (
        job(spark, odd_dir, tmp_path)
        .filter("status <> 'ok'")
        .join(API_REQUESTS.read(spark, odd_dir), "request_id")
    )
    quarantined_rows = Output(spark, tmp_path).table(table).read().collect()
    assert sorted(quarantined_rows) == sorted(
        set(rejected_df.select("request_id", "status", "body").collect())
    )
    assert {"invalid", "no_model", "missing_feature"} <= {
        row.status for row in quarantined_rows
    }
