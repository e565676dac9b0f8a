"""Gold layer: readings with the 309 standard features, computing only those that a job needs."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame

from millwatch.columns import FEEDS, MEASURES, READING_KEYS, SENSORS, TARGETS
from millwatch.functions.scalars import all_not_null
from millwatch.operators.features import (
    CALENDAR_FEATURES,
    Feature,
    FeatureConfig,
    add_calendar_features,
    add_features,
    reach,
)
from millwatch.operators.labels import is_fresh
from millwatch.operators.series import CIRCUIT_SPEC, Series
from millwatch.operators.splits import SplitBoundaries, SplitFractions
from millwatch.session import checkpoint, run_concurrently

DEFAULT_FEATURE_CONFIG = FeatureConfig()
DERIVED_FEATURES = {
    feature.name: feature for feature in DEFAULT_FEATURE_CONFIG.derived()
}
FEATURES = (*FEEDS, *SENSORS, *DERIVED_FEATURES, *CALENDAR_FEATURES)
HISTORY_ROWS = reach(DERIVED_FEATURES.values())

# A row is trainable when all features and both targets are non-null.
IS_TRAINABLE = f"is_complete AND {all_not_null(TARGETS)}"


def get_derived_features(names: Iterable[str]) -> list[Feature]:
    """Return the standard rolling and lag features listed in ``names``, without duplicates."""
    return [
        DERIVED_FEATURES[name]
        for name in dict.fromkeys(names)
        if name in DERIVED_FEATURES
    ]


def get_source_measures(names: Iterable[str]) -> list[str]:
    """Return the raw measures required to compute the named features, plus the targets."""
    required_cols = {
        DERIVED_FEATURES[name].column if name in DERIVED_FEATURES else name
        for name in names
    } | set(TARGETS)
    return [measure for measure in MEASURES if measure in required_cols]


def build_gold_series(
    readings: DataFrame, features: Iterable[str] = FEATURES
) -> Series:
    """Build per-circuit series from timestamped readings, with feature history, ``is_fresh`` and ``is_complete``.

    Only the measures required by ``features`` are shuffled; the rest are reduced to two not-null flags. A rolling
    feature is non-null whenever its sensor is, so a row has all 309 features if and only if it has all inputs
    and the row at each lag offset has all sensors.
    """
    not_null_flags = [
        f"{all_not_null(SENSORS)} AS _has_sensors",
        f"{all_not_null(FEEDS)} AS _has_feeds",
    ]
    non_measure_cols = [name for name in readings.columns if name not in MEASURES]
    pruned_df = readings.selectExpr(
        *non_measure_cols, *get_source_measures(features), *not_null_flags
    )
    series = Series.of(pruned_df, CIRCUIT_SPEC, distinct=True, halo=HISTORY_ROWS)
    completeness_checks = [
        "_has_sensors",
        "_has_feeds",
        *(series.lag("_has_sensors", offset) for offset in DEFAULT_FEATURE_CONFIG.lags),
    ]
    return series.with_columns(
        {
            "is_fresh": is_fresh(series),
            "is_complete": f"({' AND '.join(completeness_checks)}) IS TRUE",
        }
    )


def with_gold_features(
    series: Series, features: Iterable[str] = FEATURES, where: str = "true"
) -> DataFrame:
    """Add ``features`` to the :func:`build_gold_series` rows matching ``where``, ignoring unknown feature names."""
    return add_calendar_features(
        add_features(series, get_derived_features(features), where)
    )


def build_gold_rows(
    readings: DataFrame, features: Sequence[str] = FEATURES, where: str = "true"
) -> DataFrame:
    """Return deduplicated readings matching ``where``, with ``is_fresh``, ``is_complete`` and the known ``features``."""
    return with_gold_features(build_gold_series(readings, features), features, where)


def split_series(
    readings: DataFrame, fractions: SplitFractions = SplitFractions()
) -> Series:
    """Return :func:`build_gold_series` for all features, with one chronological split across all readings."""
    spark = readings.sparkSession
    boundaries, series = run_concurrently(
        spark,
        lambda: SplitBoundaries.of(readings, fractions),
        lambda: build_gold_series(readings),
    )
    return replace(series, padded=boundaries.label(series.padded))


def get_trainable_rows(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Split all gold rows chronologically, then filter to the trainable rows."""
    boundaries, trainable_df = run_concurrently(
        readings.sparkSession,
        lambda: SplitBoundaries.of(readings, fractions),
        lambda: build_gold_rows(readings, features, IS_TRAINABLE),
    )
    return boundaries.label(trainable_df)


def compute_freshness_flags(readings: DataFrame) -> DataFrame:
    """Return the keys, targets and ``is_fresh`` flag of each deduplicated, timestamped reading."""
    series = Series.of(
        readings.select(*READING_KEYS, *TARGETS), CIRCUIT_SPEC, distinct=True, halo=1
    )
    return series.with_columns({"is_fresh": is_fresh(series)}).rows


def fresh_rows(
    readings: DataFrame,
    features: Sequence[str] = FEATURES,
    fractions: SplitFractions = SplitFractions(),
) -> DataFrame:
    """Chronologically split the gold rows that have a new lab value, then filter to the trainable rows."""
    fresh_df = checkpoint(build_gold_rows(readings, features, where="is_fresh"))
    return SplitBoundaries.of(fresh_df, fractions).label(fresh_df).filter(IS_TRAINABLE)
