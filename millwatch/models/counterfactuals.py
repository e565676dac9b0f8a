"""Batch counterfactual scoring: apply the same sensor overrides to every row of a DataFrame."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import double, map_literal, quoted
from millwatch.models.scoring import ModelInputs, Model, inputs_from_columns
from millwatch.models.serving import delta
from millwatch.operators.features import (
    Feature,
    add_calendar_features,
    add_features,
    reach,
)
from millwatch.operators.series import CIRCUIT_SPEC, Series, SeriesSpec
from millwatch.operators.whatif import quick_inputs

# Maps each sensor to its override value: a number, or a SQL expression such as ``"ore_pulp_ph + 0.3"``.
Overrides = Mapping[str, float | str]


def _overrides_to_sql(overrides: Overrides, df: DataFrame) -> dict[str, str]:
    """Convert overrides to SQL expressions, ignoring sensors that are not columns of ``df``."""
    applicable = {
        sensor: value for sensor, value in overrides.items() if sensor in df.columns
    }
    return {
        sensor: value if isinstance(value, str) else double(value)
        for sensor, value in applicable.items()
    }


def approximate_inputs(
    features: DataFrame, input_names: Sequence[str], overrides: Overrides
) -> tuple[DataFrame, ModelInputs]:
    """Return the features with an ``overrides`` column, and the named model inputs approximated under the overrides."""
    df = features.withColumn(
        "overrides",
        F.expr(map_literal(_overrides_to_sql(overrides, features), "double")),
    )
    return df, quick_inputs(name for name in input_names if name in features.columns)


def recompute_inputs(
    series: Series,
    derived_features: Sequence[Feature],
    overrides: Overrides,
    where: str = "true",
) -> tuple[DataFrame, ModelInputs]:
    """Return the series' rows with their features, and the model inputs recomputed under the overrides.

    Overrides apply to each row independently, leaving that row's history unchanged.
    """
    override_exprs = _overrides_to_sql(overrides, series.rows)
    override_cols = {sensor: f"_if_{sensor}" for sensor in override_exprs}
    recomputed = {
        feature.name: feature._replace(newest=override_cols[feature.column])
        for feature in derived_features
        if feature.column in override_exprs and feature.stat != "lag"
    }
    series = series.with_columns(
        {
            override_cols[sensor]: f"double({expr})"
            for sensor, expr in override_exprs.items()
        }
    )
    df = add_calendar_features(
        add_features(series, [*derived_features, *recomputed.values()], where),
        series.spec.order[0],
    )
    replacements = override_cols | {
        name: feature.name for name, feature in recomputed.items()
    }
    return df, {
        **inputs_from_columns(df),
        **{name: quoted(column) for name, column in replacements.items()},
    }


def _score_counterfactual(
    df: DataFrame,
    keep_cols: Sequence[str],
    model: Model,
    overridden_inputs: ModelInputs,
) -> DataFrame:
    scored = df.withColumns(
        {
            "baseline": model.predict(inputs_from_columns(df)),
            "counterfactual": model.predict(overridden_inputs),
        }
    )
    return scored.selectExpr(
        *map(quoted, keep_cols),
        "baseline",
        "counterfactual",
        f"{delta('counterfactual')} AS delta",
    )


def approximate_counterfactual(
    features: DataFrame, model: Model, overrides: Overrides
) -> DataFrame:
    """Add ``baseline``, ``counterfactual`` and ``delta`` to precomputed features, without needing historical readings."""
    df, overridden_inputs = approximate_inputs(features, model.features, overrides)
    return _score_counterfactual(df, features.columns, model, overridden_inputs)


def exact_counterfactual(
    readings: DataFrame,
    model: Model,
    overrides: Overrides,
    spec: SeriesSpec = CIRCUIT_SPEC,
) -> DataFrame:
    """Add ``baseline``, ``counterfactual`` and ``delta`` to raw readings, deriving the model's features from them."""
    parsed = map(Feature.parse, model.features)
    derived = [
        feature for feature in parsed if feature and feature.column in readings.columns
    ]
    df, overridden_inputs = recompute_inputs(
        Series.of(readings, spec, distinct=True, halo=reach(derived)),
        derived,
        overrides,
    )
    return _score_counterfactual(df, readings.columns, model, overridden_inputs)
