"""Model registry reporting and model evaluation jobs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millwatch.columns import TARGETS
from millwatch.functions.scalars import text
from millwatch.models.registry import (
    ALL_ROWS_EXPERIMENT,
    FRESH_EXPERIMENT,
    PRODUCTION,
    ModelRegistry,
    filter_models_by_target,
)
from millwatch.models.scoring import get_required_features, score_targets
from millwatch.models.trees import (
    EARLY_STOPPING_ROUNDS,
    TOP_FEATURES,
    compute_error_curves,
    count_feature_splits,
)
from millwatch.operators.gold import get_trainable_rows
from millwatch.operators.joins import melt
from millwatch.operators.series import SeriesSpec
from millwatch.operators.splits import IS_TRAIN, IS_VAL
from millwatch.session import checkpoint
from millwatch.sources.tables import read_timed_readings


def latest_run_per_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest run for each target, preferring the fresh-label experiment over the all-rows experiment."""
    return ModelRegistry.read(spark, data_dir).latest_runs()


def model_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each alias resolves to an available model."""
    return ModelRegistry.read(spark, data_dir).status()


def feature_importance(
    spark: SparkSession, data_dir: str, top: int = TOP_FEATURES
) -> DataFrame:
    """Return each stored model's top features, ranked by split count."""
    registry = ModelRegistry.read(spark, data_dir)
    ranked_df = count_feature_splits(registry.trees, top).join(
        registry.runs.select("run_id", "target_name"), "run_id", "left"
    )
    return ranked_df.select(
        "run_id", "place", "target_name", "feature", "n_splits", "split_share"
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    alias: str = PRODUCTION,
    patience: int = EARLY_STOPPING_ROUNDS,
) -> DataFrame:
    """Compute each model's validation error after each tree, and flag the early stopping point."""
    models = filter_models_by_target(ModelRegistry.read(spark, data_dir).models(alias))
    trainable_df = get_trainable_rows(
        read_timed_readings(spark, data_dir), get_required_features(models.values())
    )
    return compute_error_curves(trainable_df.filter(IS_VAL), models, patience)
