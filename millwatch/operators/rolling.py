"""Sliding-window statistics over a single block in linear time.

Spark recomputes a sliding frame for every row, which costs O(window length) per row. This module splits the
block into chunks of one window length, so that every window is a suffix of one chunk followed by a prefix
of the next (van Herk 1992), and both parts are cumulative aggregates. NaN marks a missing value.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cached_property

import numpy as np


def shifted(values: np.ndarray, steps: int) -> np.ndarray:
    """Lag the values by ``steps`` rows, padding the start with NaN."""
    result = np.full(len(values), np.nan)
    result[steps:] = values[: max(len(values) - steps, 0)]
    return result


def trailing_means(
    rows: np.ndarray, lengths: Sequence[int], first_row: int
) -> Iterator[np.ndarray]:
    """Yield the trailing column means for each window length, for every row from ``first_row`` on.

    Windows must be full and have no missing values. Each is assembled from partial sums over power-of-two
    ranges inside it, so values outside the window cannot affect its rounding error.
    """
    sums, n_windows = [rows], len(rows) - first_row
    for bit in range(max(lengths).bit_length() - 1):
        sums.append(sums[-1][: -(1 << bit)] + sums[-1][1 << bit :])
    for length in lengths:
        starts = {
            bit: first_row + 1 - length % (2 << bit)
            for bit in range(len(sums))
            if length >> bit & 1
        }
        yield sum(
            sums[bit][start : start + n_windows] for bit, start in starts.items()
        ) / length


def _running_moments(chunks: np.ndarray) -> tuple[np.ndarray, ...]:
    """Compute the cumulative count, mean and sum of squared deviations along each chunk.

    Values are centred on the chunk's first non-missing value for numerical stability. This also makes the
    result exact for stuck sensors.
    """
    is_valid = ~np.isnan(chunks)
    origin = np.nan_to_num(
        np.take_along_axis(chunks, is_valid.argmax(axis=1)[:, None], axis=1)
    )
    offsets = np.where(is_valid, chunks - origin, 0.0)
    count = is_valid.cumsum(axis=1, dtype=float)
    total = offsets.cumsum(axis=1)
    mean_offset = total / np.maximum(count, 1)
    return (
        count,
        (origin + mean_offset) * (count > 0),
        np.square(offsets).cumsum(axis=1) - total * mean_offset,
    )


def _pooled(
    left: tuple[np.ndarray, ...], right: tuple[np.ndarray, ...]
) -> tuple[np.ndarray, ...]:
    """Merge the moments of two samples (Chan, Golub and LeVeque 1979)."""
    count = left[0] + right[0]
    delta = right[1] - left[1]
    mean_shift = delta * (right[0] / np.maximum(count, 1))
    return (
        count,
        left[1] + mean_shift,
        left[2] + right[2] + delta * mean_shift * left[0],
    )


class SlidingWindow:
    """Rolling statistics over a trailing window of ``length`` rows.

    If ``newest`` is given, its entry for each row replaces the last value of the window ending at that row.
    """

    def __init__(
        self, values: np.ndarray, length: int, newest: np.ndarray | None = None
    ):
        if newest is not None and length == 1:
            values, newest = newest, None
        if newest is not None:
            values, length = shifted(values, 1), length - 1
        self._n, self._newest = len(values), newest
        padded = np.concatenate([values, np.full(-len(values) % length, np.nan)])
        self._heads = padded.reshape(-1, length)
        self._tails = shifted(padded, length - 1).reshape(-1, length)[:, ::-1].copy()
        self._tails[:, 0] = np.nan

    def mean(self) -> np.ndarray:
        """Return the rolling mean, or NaN where the window has no values."""
        count, mean, _ = self._moments
        return np.where(count > 0, mean, np.nan)

    def std(self) -> np.ndarray:
        """Return the rolling sample standard deviation, or 0 where there are fewer than two distinct values."""
        count, _, sum_sq_dev = self._moments
        return np.sqrt(np.maximum(sum_sq_dev, 0) / np.maximum(count - 1, 1))

    def min(self) -> np.ndarray:
        """Return the rolling minimum."""
        return self._extreme(np.fmin)

    def max(self) -> np.ndarray:
        """Return the rolling maximum."""
        return self._extreme(np.fmax)

    def _extreme(self, ufunc: np.ufunc) -> np.ndarray:
        combined = ufunc(
            ufunc.accumulate(self._tails, axis=1)[:, ::-1],
            ufunc.accumulate(self._heads, axis=1),
        )
        result = combined.ravel()[: self._n]
        return result if self._newest is None else ufunc(result, self._newest)

    @cached_property
    def _moments(self) -> tuple[np.ndarray, ...]:
        tail_moments = tuple(
            moment[:, ::-1] for moment in _running_moments(self._tails)
        )
        moments = tuple(
            moment.ravel()[: self._n]
            for moment in _pooled(tail_moments, _running_moments(self._heads))
        )
        if self._newest is None:
            return moments
        return _pooled(
            moments,
            tuple(moment.ravel() for moment in _running_moments(self._newest[:, None])),
        )
