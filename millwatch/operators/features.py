"""Rolling, lag and calendar features for ordered series."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, NumericType, StructField, StructType

from millwatch.columns import FEEDS, SENSORS
from millwatch.functions.scalars import quoted
from millwatch.functions.times import calendar
from millwatch.operators.rolling import SlidingWindow, shifted
from millwatch.operators.series import CIRCUIT_SPEC, POS, Series, SeriesSpec

ROLLING_STATS = ("mean", "std", "min", "max")
CALENDAR_FEATURES = tuple(calendar("ts"))

_FEATURE_NAME_PATTERN = re.compile(
    r"(.*)_(mean|std|min|max|lag)_(0*[1-9][0-9]*)", re.DOTALL
)


class Feature(NamedTuple):
    """A rolling statistic over a column's last ``rows`` rows, or its value ``rows`` rows earlier (``lag``).

    ``newest`` optionally names a column that overrides the current row's value while earlier rows stay
    unchanged. This gives the what-if value of the feature if only that reading had been different.
    """

    column: str
    stat: str
    rows: int
    newest: str = ""

    @property
    def name(self) -> str:
        """The feature's column name, such as ``ore_pulp_ph_mean_30``."""
        return f"{self.newest or self.column}_{self.stat}_{self.rows}"

    @classmethod
    def parse(cls, name: str) -> Feature | None:
        """Parse a column name into a feature, or return ``None`` if it doesn't match the naming pattern."""
        match = _FEATURE_NAME_PATTERN.fullmatch(name)
        return cls(match[1], match[2], int(match[3])) if match else None


def reach(features: Iterable[Feature]) -> int:
    """Return the maximum lookback of the features, as a number of preceding rows."""
    return max(
        (feature.rows - (feature.stat != "lag") for feature in features), default=0
    )


@dataclass(frozen=True)
class FeatureConfig:
    """Configuration of the features to derive.

    At one reading every 20 seconds, the default windows and lags span 10, 60 and 180 minutes.
    Sensors in ``skip`` keep their raw column but get no derived features.
    """

    sensors: tuple[str, ...] = SENSORS
    feeds: tuple[str, ...] = FEEDS
    windows: tuple[int, ...] = (30, 180, 540)
    lags: tuple[int, ...] = (30, 180, 540)
    calendar: bool = True
    include_feeds: bool = True
    skip: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        if any(rows < 1 for rows in (*self.windows, *self.lags)):
            raise ValueError("Windows and lags must be at least one row long.")

    def derived(self) -> list[Feature]:
        """Return the rolling features, ordered by window, statistic and sensor, followed by the lag features."""
        sensors = [sensor for sensor in self.sensors if sensor not in self.skip]
        stat_windows = [(stat, rows) for rows in self.windows for stat in ROLLING_STATS]
        stat_windows += [("lag", rows) for rows in self.lags]
        return [
            Feature(sensor, stat, rows)
            for stat, rows in stat_windows
            for sensor in sensors
        ]


def numbers(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy float array, mapping null to NaN."""
    return column.to_numpy(zero_copy_only=False).astype(float, copy=False)


def nullable(values: np.ndarray) -> pa.Array:
    """Convert a NumPy float array to an Arrow column, mapping NaN to null."""
    validity_bitmap = pa.py_buffer(np.packbits(~np.isnan(values), bitorder="little"))
    return pa.Array.from_buffers(
        pa.float64(),
        len(values),
        [validity_bitmap, pa.py_buffer(np.ascontiguousarray(values))],
    )


def compute_block_features(
    block: pa.Table, features: Iterable[Feature]
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield the name and values of each feature for one ordered block, reusing windows across statistics."""

    def window_key(feature: Feature) -> tuple[str, int, str]:
        return feature.column, feature.rows, feature.newest

    for (column, rows, override_col), window_features in groupby(
        sorted(features, key=window_key), window_key
    ):
        values = numbers(block[column])
        window = SlidingWindow(
            values, rows, numbers(block[override_col]) if override_col else None
        )
        for feature in window_features:
            yield feature.name, (
                shifted(values, rows)
                if feature.stat == "lag"
                else getattr(window, feature.stat)()
            )


def require_history(series: Series, features: Sequence[Feature]) -> None:
    """Raise ``ValueError`` if the features' lookback exceeds the series' halo (the overlap between blocks)."""
    if reach(features) > series.halo:
        raise ValueError(
            f"The features look {reach(features)} rows back, beyond the halo of {series.halo}."
        )


def add_features(
    series: Series, features: Sequence[Feature], where: str = "true"
) -> DataFrame:
    """Return the rows matching ``where`` with the features added. Filtered-out rows still count as history.

    Uses native window functions if all features are lags, and otherwise one Arrow pass over each block.
    """
    require_history(series, features)
    if all(feature.stat == "lag" for feature in features):
        lag_exprs = {
            feature.name: series.lag(f"double({quoted(feature.column)})", feature.rows)
            for feature in features
        }
        return series.with_columns(lag_exprs).rows.filter(where)

    feature_cols = [feature.name for feature in features]
    input_cols = series.rows.columns
    schema = StructType(
        [
            *series.rows.schema.toNullable(),
            *(StructField(name, DoubleType()) for name in feature_cols),
        ]
    )

    def add_block_features(block: pa.Table, n_halo: int) -> pa.Table:
        row_indices = np.flatnonzero(block["_wanted"].to_numpy()[n_halo:]) + n_halo
        feature_arrays = {
            name: nullable(values[row_indices])
            for name, values in compute_block_features(block, features)
        }
        selected_rows = block.select(input_cols).take(row_indices)
        return pa.table(
            [*selected_rows.columns, *(feature_arrays[name] for name in feature_cols)],
            names=input_cols + feature_cols,
        )

    return series.with_columns({"_wanted": f"({where}) IS TRUE"}).map_blocks(
        add_block_features, schema
    )


def add_calendar_features(rows: DataFrame, time_col: str = "ts") -> DataFrame:
    """Add the hour, weekday and weekend flag as proxies for the plant's shifts."""
    return rows.selectExpr(
        "*", *(f"{sql} AS {name}" for name, sql in calendar(quoted(time_col)).items())
    )


def build_features(
    rows: DataFrame,
    config: FeatureConfig = FeatureConfig(),
    spec: SeriesSpec = CIRCUIT_SPEC,
) -> DataFrame:
    """Add all configured features, deduplicating on the series and order keys. Statistics ignore null and NaN."""
    features = config.derived()
    rows = rows if config.include_feeds else rows.drop(*config.feeds)
    series = Series.of(
        rows, spec, distinct=True, halo=reach(features), width=len(features)
    )
    features_df = add_features(series, features).drop(POS)
    return (
        add_calendar_features(features_df, spec.order[0])
        if config.calendar
        else features_df
    )


def numeric_columns(rows: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns not in ``exclude``, in schema order."""
    exclude = set(exclude)
    return [
        field.name
        for field in rows.schema
        if isinstance(field.dataType, NumericType) and field.name not in exclude
    ]


def numeric_non_id_columns(rows: DataFrame, exclude: Iterable[str] = ()) -> list[str]:
    """Return the names of the numeric columns that don't end in ``_id``."""
    return [name for name in numeric_columns(rows, exclude) if not name.endswith("_id")]
