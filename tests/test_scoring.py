"""Check that scoring during feature computation matches scoring a precomputed feature table."""

import numpy as np
import pytest

from millwatch.models.scoring import (
    LinearModel,
    PythonModel,
    predict_series,
    score_series,
    score_targets,
)
from millwatch.models.trees import TreeNode, TreeModel, make_split
from millwatch.operators.features import FeatureConfig, add_features, reach
from millwatch.operators.series import Series, SeriesSpec
from millwatch.session import create_small_df
from tests.support import assert_same_rows

SPEC_BY_PUMP = SeriesSpec(("pump",), ("id",))
DERIVED_FEATURES = FeatureConfig(sensors=("flow",), windows=(5,), lags=(2,)).derived()
LEAF_NODES = [[TreeNode(leaf_value=value)] for value in (1.0, 2.0, 3.0)]
MODELS = {
    "head": LinearModel({"flow": 2.0, "flow_mean_5": -1.0}, intercept=0.5),
    "wear": TreeModel.from_nodes(
        [
            make_split(
                "absent",
                0.0,
                make_split("flow_lag_2", 0.0, *LEAF_NODES[:2]),
                LEAF_NODES[2],
            )
        ],
        run_id=7,
    ),
    "noise": PythonModel(
        ("flow_max_5",), lambda features: features.sum(axis=1, skipna=False)
    ),
}


def make_pump_series(spark, halo):
    values = np.random.default_rng(0).normal(0, 1, 300).round(2).tolist()
    rows = [
        ("a" if n % 9 else None, n, value if n % 7 else None, 1.0)
        for n, value in enumerate(values)
    ]
    return Series.of(
        create_small_df(
            spark, rows, "pump string, id bigint, flow double, head double"
        ),
        SPEC_BY_PUMP,
        halo=halo,
    )


def test_score_series_matches_score_targets_in_one_python_pass(either_way):
    series = make_pump_series(either_way, reach(DERIVED_FEATURES))
    scored_df = score_series(series, DERIVED_FEATURES, MODELS, ["pump", "id"])
    plan = scored_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FlatMapGroupsInArrow") == 1 and "ArrowEvalPython" not in plan
    expected = score_targets(
        add_features(series, DERIVED_FEATURES), MODELS, ["pump", "id"]
    ).toArrow()
    assert len(expected) == 900
    assert_same_rows(scored_df.toArrow(), expected)


def test_predict_series_raises_when_lookback_exceeds_halo(spark):
    with pytest.raises(ValueError, match="beyond the halo"):
        predict_series(
            make_pump_series(spark, halo=1), DERIVED_FEATURES, MODELS, ["id"]
        )
