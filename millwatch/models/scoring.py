"""Model scoring as Spark columns. Any model that maps features to a number supports scoring and what-if analysis."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from millwatch.functions.scalars import NULL_DOUBLE, double, quoted, round_stat
from millwatch.operators.features import (
    Feature,
    compute_block_features,
    nullable,
    numbers,
    require_history,
)
from millwatch.operators.joins import unpivot_cases
from millwatch.operators.series import Series

ModelInputs = Mapping[str, str]


class Model(ABC):
    """A model that predicts one number from named ``features``. ``run_id`` identifies its registry run, if any."""

    features: tuple[str, ...]
    run_id: int | None = None

    @abstractmethod
    def evaluate(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        """Predict a batch of rows from one array per feature, with NaN for missing values."""

    def predict(self, inputs: ModelInputs) -> Column:
        """Return the prediction column, given SQL expressions keyed by exact feature name. Omitted features are null."""
        return predict_by_key("0", {0: self}, inputs)


def inputs_from_columns(df: DataFrame) -> ModelInputs:
    """Return a DataFrame's columns as model inputs."""
    return {name: quoted(name) for name in df.columns}


def get_required_features(models: Iterable[Model]) -> list[str]:
    """Return the distinct features used by the models."""
    return list(dict.fromkeys(name for model in models for name in model.features))


def predict_by_key(
    key: str, models: Mapping[Hashable, Model], inputs: ModelInputs
) -> Column:
    """Predict each row with the model selected by the SQL expression ``key``, or return null if none matches."""
    feature_names = get_required_features(models.values())

    @F.arrow_udf(DoubleType())
    def predict(keys: pa.Array, *feature_arrays: pa.Array) -> pa.Array:
        columns = {
            name: _inf_to_nan(numbers(array))
            for name, array in zip(feature_names, feature_arrays)
        }
        encoded_keys = keys.dictionary_encode(null_encoding="encode")
        predicted = np.full(len(keys), np.nan)
        for code, model_key in enumerate(encoded_keys.dictionary.to_pylist()):
            if model := models.get(model_key):
                indices = np.flatnonzero(encoded_keys.indices.to_numpy() == code)
                predicted[indices] = model.evaluate(
                    {name: columns[name][indices] for name in model.features},
                    len(indices),
                )
        return nullable(predicted)

    return predict(
        F.expr(key),
        *(F.expr(f"double({inputs.get(name, NULL_DOUBLE)})") for name in feature_names),
    )


def predict_series(
    series: Series,
    derived_features: Sequence[Feature],
    models: Mapping[str, Model],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Return ``keep_columns`` plus one prediction column per model, named after the model's key.

    The models run in the same pass that computes ``derived_features``, so those values never leave the Python worker.
    Other features are read from the series column of the same name, or treated as missing if there is none.
    """
    require_history(series, derived_features)
    feature_names = get_required_features(models.values())
    input_schema = series.rows.schema.toNullable()
    schema = StructType(
        [
            *(input_schema[name] for name in keep_columns),
            *(StructField(name, DoubleType()) for name in models),
        ]
    )

    def predict_block(block: pa.Table, n_halo: int) -> pa.Table:
        available = {
            name: numbers(block[name])
            for name in block.column_names
            if name in feature_names
        }
        available.update(compute_block_features(block, derived_features))
        missing = np.full(len(block), np.nan)
        columns = {
            name: _inf_to_nan(available.pop(name, missing)[n_halo:])
            for name in feature_names
        }
        result = block.select(keep_columns).slice(n_halo)
        for key, model in models.items():
            predicted = model.evaluate(
                {name: columns[name] for name in model.features}, len(result)
            )
            result = result.append_column(
                key, nullable(np.asarray(predicted, dtype=float))
            )
        return result

    return series.map_blocks(predict_block, schema)


def _inf_to_nan(values: np.ndarray) -> np.ndarray:
    return np.where(np.isinf(values), np.nan, values)


def to_target_map(values: Mapping[str, Column]) -> Column:
    """Combine one numeric column per target into a map column."""
    entries = [
        part for target, value in values.items() for part in (F.lit(target), value)
    ]
    return F.create_map(*entries).cast("map<string, double>")


def score_targets(
    df: DataFrame, models: Mapping[str, Model], keep_columns: Iterable[str]
) -> DataFrame:
    """Return one row per input row and target: ``target_name``, ``run_id``, ``predicted``, ``actual``, ``residual``."""
    predictions = {
        name: model.predict(inputs_from_columns(df))
        for name, model in _key_by_prediction_column(models).items()
    }
    return _unpivot_predictions(df.withColumns(predictions), models, keep_columns)


def score_series(
    series: Series,
    derived_features: Sequence[Feature],
    models: Mapping[str, Model],
    keep_columns: Sequence[str],
) -> DataFrame:
    """Score a series like :func:`score_targets`, computing ``derived_features`` in the same pass over its blocks."""
    actual_columns = [
        target
        for target in models
        if target in series.rows.columns and target not in keep_columns
    ]
    return _unpivot_predictions(
        predict_series(
            series,
            derived_features,
            _key_by_prediction_column(models),
            [*keep_columns, *actual_columns],
        ),
        models,
        keep_columns,
    )


def _key_by_prediction_column(models: Mapping[str, Model]) -> dict[str, Model]:
    return {f"_predicted_{i}": model for i, model in enumerate(models.values())}


def _unpivot_predictions(
    predictions_df: DataFrame, models: Mapping[str, Model], keep_columns: Iterable[str]
) -> DataFrame:
    inputs = inputs_from_columns(predictions_df)

    def build_case(
        run_id: int | None = None,
        prediction: str = NULL_DOUBLE,
        actual: str = NULL_DOUBLE,
    ) -> dict[str, str]:
        return {
            "run_id": f"bigint({'NULL' if run_id is None else run_id})",
            "predicted": prediction,
            "actual": actual,
        }

    cases = {
        target: build_case(
            model.run_id, column, f"double({inputs.get(target, NULL_DOUBLE)})"
        )
        for (target, model), column in zip(
            models.items(), _key_by_prediction_column(models)
        )
    }
    scored_df = unpivot_cases(
        predictions_df if cases else predictions_df.limit(0),
        keep_columns,
        "target_name",
        cases or {"": build_case()},
    )
    return scored_df.withColumn("residual", F.expr(round_stat("actual - predicted")))


@dataclass(frozen=True)
class LinearModel(Model):
    """An intercept plus a weighted sum of features. The prediction is missing if any feature is missing."""

    weights: Mapping[str, float]
    intercept: float = 0.0

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.weights)

    def evaluate(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        return sum(
            (weight * columns[name] for name, weight in self.weights.items()),
            np.full(n_rows, self.intercept),
        )

    def predict(self, inputs: ModelInputs) -> Column:
        terms = [
            f"{double(weight)} * ({inputs.get(name, NULL_DOUBLE)})"
            for name, weight in self.weights.items()
        ]
        return F.expr(" + ".join([double(self.intercept), *terms]))


@dataclass(frozen=True)
class PythonModel(Model):
    """Wraps a function that maps a pandas DataFrame of features to predictions, such as an estimator's ``predict``."""

    features: tuple[str, ...]
    function: Callable[[pd.DataFrame], Iterable[float]]

    def evaluate(self, columns: Mapping[str, np.ndarray], n_rows: int) -> np.ndarray:
        return np.asarray(
            self.function(pd.DataFrame(columns, index=range(n_rows))), dtype=float
        )
