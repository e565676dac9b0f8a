"""Standardised, overlapping sequence windows of readings and their spectral features."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from millwatch.columns import INPUTS, MEASURES
from millwatch.functions.scalars import all_not_null, double, quoted
from millwatch.operators.features import nullable, numbers
from millwatch.operators.series import CIRCUIT_SPEC, POS, Series, SeriesSpec
from millwatch.operators.splits import SplitBoundaries
from millwatch.session import release_shuffles, create_small_df

CIRCUIT_SPLIT_SPEC = SeriesSpec(("circuit_id", "split"), CIRCUIT_SPEC.order)
MIN_SCALE = 1e-9

# Upper frequency bound of each spectral band, in cycles per reading.
BANDS = {"low_band_share": 1 / 30, "mid_band_share": 1 / 6, "high_band_share": 1 / 2}
MIN_SPECTRUM_COVERAGE = 0.9


@dataclass(frozen=True)
class Scaler:
    """Per-column mean and population standard deviation, fitted on ``n_rows`` rows. Constant columns get scale 1."""

    means: dict[str, float]
    scales: dict[str, float]
    n_rows: int

    SCHEMA = "measure_name string, n_rows bigint, mean_value double, scale double"

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        """Fit a scaler on rows that have no nulls. An empty input gives a scaler with no columns."""
        stat_exprs = [
            f"array(avg({name}), stddev_pop({name}))" for name in map(quoted, columns)
        ]
        summary_df = df.selectExpr("count(*)", *stat_exprs)
        ((n_rows, *stats),) = summary_df.collect()
        release_shuffles(summary_df)
        stats_by_column = dict(zip(columns, stats)) if n_rows else {}
        scales = {
            name: stddev if stddev >= MIN_SCALE else 1.0
            for name, (_, stddev) in stats_by_column.items()
        }
        return cls(
            {name: mean for name, (mean, _) in stats_by_column.items()}, scales, n_rows
        )

    @classmethod
    def from_frame(cls, df: DataFrame) -> Scaler:
        """Load a scaler from a DataFrame produced by :meth:`to_frame`."""
        rows = df.collect()
        means, scales = (
            {row.measure_name: row[field] for row in rows}
            for field in ("mean_value", "scale")
        )
        return cls(means, scales, rows[0].n_rows if rows else 0)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        """Return the scaler as a DataFrame with one row per fitted column."""
        rows = [
            (name, self.n_rows, mean, self.scales[name])
            for name, mean in self.means.items()
        ]
        return create_small_df(spark, rows, self.SCHEMA)

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the fitted columns with their standardised values."""
        scaled_exprs = {
            name: f"({quoted(name)} - {double(mean)}) / {double(self.scales[name])} AS {quoted(name)}"
            for name, mean in self.means.items()
        }
        return df.selectExpr(
            *(scaled_exprs.get(name, quoted(name)) for name in df.columns)
        )


def standardise(readings_df: DataFrame) -> tuple[DataFrame, Scaler]:
    """Standardise the timestamped readings that have no null measures, and add ``split``.

    Returns the scaled readings and the scaler, which is fitted on the train split only.
    """
    boundaries = SplitBoundaries.of(readings_df)
    complete_df = readings_df.where(all_not_null(MEASURES))
    scaler = Scaler.fit(complete_df.where(boundaries.train).distinct(), INPUTS)
    scaled_df = scaler.transform(boundaries.label(complete_df))
    return scaled_df if scaler.n_rows else scaled_df.limit(0), scaler


@dataclass(frozen=True)
class WindowConfig:
    """Sliding windows of ``length`` rows that begin at a series' first row and advance by ``stride`` rows."""

    length: int = 180
    stride: int = 30

    def __post_init__(self) -> None:
        if self.length < 1 or self.stride < 1:
            raise ValueError(f"Length and stride must be at least 1: {self}")

    def order(self, df: DataFrame, spec: SeriesSpec) -> Series:
        """Deduplicate and order the rows, with a halo large enough to cover the window ending at any row."""
        return Series.of(df, spec, distinct=True, halo=self.length - 1)

    def rows_in(self, block: pa.Table, n_halo: int) -> np.ndarray:
        """Return the row indices of the windows that end in a block, with shape ``(n_windows, length)``."""
        start_positions = block[POS].to_numpy()[n_halo:] - (self.length - 1)
        end_indices = (
            np.flatnonzero(
                (start_positions >= 0) & (start_positions % self.stride == 0)
            )
            + n_halo
        )
        return end_indices[:, None] + np.arange(1 - self.length, 1)


def build_sequence_windows(
    df: DataFrame,
    spec: SeriesSpec,
    input_cols: Sequence[str],
    last_row_cols: Sequence[str],
    window_config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Return one row per window: ``last_row_cols`` from its last row, its first row's id and the ``inputs`` matrix.

    The id is the spec's last order column. A series shorter than the window length produces no rows.
    """
    series = window_config.order(df, spec)
    input_schema = df.schema.toNullable()
    id_col = spec.order[-1]
    first_id_field = StructField(f"first_{id_col}", input_schema[id_col].dataType)
    schema = StructType(
        [
            *(input_schema[name] for name in last_row_cols),
            first_id_field,
            *StructType.fromDDL("inputs array<array<float>>"),
        ]
    )
    output_cols = schema.names

    def extract_windows(block: pa.Table, n_halo: int) -> pa.Table:
        window_indices = window_config.rows_in(block, n_halo)
        values = np.column_stack(
            [numbers(block[name]).astype(np.float32) for name in input_cols]
        )[window_indices]
        nested = pa.array(values.ravel(), from_pandas=True)
        for size in (len(input_cols), window_config.length):
            nested = pa.ListArray.from_arrays(
                np.arange(0, len(nested) + 1, size, dtype=np.int32), nested
            )
        last_rows = block.select(list(last_row_cols)).take(window_indices[:, -1])
        return pa.table(
            [*last_rows.columns, block[id_col].take(window_indices[:, 0]), nested],
            names=output_cols,
        )

    return series.map_blocks(extract_windows, schema)


def _compute_spectral_features(
    windows: np.ndarray, seconds_per_row: np.ndarray
) -> dict[str, np.ndarray]:
    """Compute power spectrum features for each window after centring, detrending and applying a Hann taper."""
    length = windows.shape[1]
    offsets = windows - np.nanmin(windows, axis=1, keepdims=True)
    signal = np.nan_to_num(offsets - np.nanmean(offsets, axis=1, keepdims=True))
    ramp = np.arange(length) - (length - 1) / 2
    taper = np.hanning(length + 1)[:-1]
    signal -= np.outer(signal @ ramp / (ramp @ ramp), ramp)
    power = np.abs(np.fft.rfft(signal * taper, axis=1))[:, 1:] ** 2
    frequency = np.fft.rfftfreq(length)[1:]
    total_power = power.sum(axis=1, keepdims=True)
    share = power / np.where(total_power > 0, total_power, np.nan)
    peak_index = power.argmax(axis=1)
    near_peak = np.abs(np.arange(len(frequency)) - peak_index[:, None]) <= 1
    period = np.where(total_power[:, 0] > 0, 1 / frequency[peak_index], np.nan)
    band_indices = np.searchsorted(list(BANDS.values()), frequency - 1e-12)
    return {
        "dominant_period_rows": period,
        "dominant_period_s": period * seconds_per_row,
        "dominant_amplitude": 2 * np.sqrt(power.max(axis=1, initial=0)) / taper.sum(),
        "peak_share": (share * near_peak).sum(axis=1),
        "spectral_centroid": share @ frequency,
        "spectral_entropy": -(share * np.log(np.maximum(share, 1e-300))).sum(axis=1)
        / np.log(len(frequency)),
        **{
            band: (share * (band_indices == index)).sum(axis=1)
            for index, band in enumerate(BANDS)
        },
    }


def compute_spectra(
    df: DataFrame,
    spec: SeriesSpec,
    sensors: Sequence[str],
    last_row_cols: Sequence[str],
    window_config: WindowConfig = WindowConfig(),
) -> DataFrame:
    """Compute spectral features per sensor and window. Windows with under 90% coverage report only ``n_values``.

    An oscillating control loop shows up as a high ``peak_share`` and a low ``spectral_entropy``. Missing values
    are imputed with the window mean. A constant window has amplitude 0 and nulls for the other features.
    """
    if window_config.length < 8:
        raise ValueError("A spectrum needs windows of at least 8 rows.")
    series = window_config.order(df, spec)
    input_schema = df.schema.toNullable()
    time_col = spec.order[0]
    feature_template = _compute_spectral_features(
        np.zeros((1, window_config.length)), np.ones(1)
    )
    feature_schema = StructType.fromDDL(
        ", ".join(
            [
                "sensor string, n_values int",
                *(f"{name} double" for name in feature_template),
            ]
        )
    )
    schema = StructType(
        [*(input_schema[name] for name in last_row_cols), *feature_schema]
    )
    output_cols = schema.names

    def compute_block_spectra(block: pa.Table, n_halo: int) -> pa.Table:
        window_indices = window_config.rows_in(block, n_halo)
        tables = []
        intervals = np.diff(
            block[time_col].to_numpy()[window_indices], axis=1
        ) / np.timedelta64(1, "s")
        seconds_per_row = np.median(intervals, axis=1)
        seconds_per_row[seconds_per_row == 0] = np.nan
        last_rows = block.select(list(last_row_cols)).take(window_indices[:, -1])
        for sensor in sensors:
            values = numbers(block[sensor])[window_indices]
            n_values = np.count_nonzero(~np.isnan(values), axis=1)
            has_coverage = n_values >= MIN_SPECTRUM_COVERAGE * window_config.length
            features = np.full((len(feature_template), len(window_indices)), np.nan)
            features[:, has_coverage] = list(
                _compute_spectral_features(
                    values[has_coverage], seconds_per_row[has_coverage]
                ).values()
            )
            metadata = [
                pa.repeat(sensor, len(window_indices)),
                pa.array(n_values, pa.int32()),
            ]
            tables.append(
                pa.table(
                    [*last_rows.columns, *metadata, *map(nullable, features)],
                    names=output_cols,
                )
            )
        return pa.concat_tables(tables)

    return series.map_blocks(compute_block_spectra, schema)
