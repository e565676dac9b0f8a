"""Control chart statistics for one block of values, resuming from the state of the preceding blocks.

CUSUM and EWMA are both associative scans (Blelloch 1990): the effect of a segment on the running statistic can
be summarised by two numbers, and these summaries compose. This allows vectorisation within a block and lets
Spark process the blocks of one long series independently. NaN marks a missing value.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cached_property
from typing import Any

import numpy as np

# Western Electric rules as (m, n, k): m of the last n values lie beyond k sigma on the same side of the center.
RULES = {
    "rule_1": (1, 1, 3),
    "rule_2": (2, 3, 2),
    "rule_3": (4, 5, 1),
    "rule_4": (8, 8, 0),
}
RULE_LOOKBACK_ROWS = max(window_size for _, window_size, _ in RULES.values()) - 1

# State carried between values: the running count, the upper and lower CUSUMs, the EWMA's offset from the
# center (null after any missing value), and the lookback values for the rules.
CHART_STATE_SCHEMA = (
    "struct<t: bigint, cu: double, cl: double, drift: double, recent: array<double>>"
)
INITIAL_CHART_STATE = {"t": 0, "cu": 0.0, "cl": 0.0, "drift": 0.0, "recent": []}


def cusum(increments: np.ndarray, initial: float = 0.0) -> np.ndarray:
    """Return the cumulative sum, floored at 0 after each step. A missing increment resets the sum to 0."""
    net_change = np.where(np.isnan(increments), -np.inf, increments)
    sums, stride = np.maximum(net_change, 0.0), 1
    while stride < len(increments):
        sums[stride:] = np.maximum(sums[stride:], sums[:-stride] + net_change[stride:])
        net_change[stride:] = net_change[:-stride] + net_change[stride:]
        stride *= 2
    return np.maximum(sums, initial + net_change)


def ewma(values: np.ndarray, weight: float, initial: float = 0.0) -> np.ndarray:
    """Return the EWMA with smoothing factor ``weight``. The result is NaN from the first missing value onward."""
    smoothed, stride = weight * values, 1
    smoothed[:1] += (1 - weight) * initial
    while stride < len(values):
        smoothed[stride:] += (1 - weight) ** stride * smoothed[:-stride]
        stride *= 2
    return smoothed


def _none_to_nan(value: float | None) -> float:
    return np.nan if value is None else value


def advance_state(
    state: Mapping[str, Any], effect: Mapping[str, Any]
) -> dict[str, Any]:
    """Apply a block's :meth:`Chart.effect` to its entry state and return its exit state."""
    return {
        "t": state["t"] + effect["length"],
        "cu": max(state["cu"] + effect["rise"], effect["cu"]),
        "cl": max(state["cl"] + effect["fall"], effect["cl"]),
        "drift": _none_to_nan(state["drift"]) * effect["decay"]
        + _none_to_nan(effect["drift"]),
        "recent": [*state["recent"], *effect["recent"]][-RULE_LOOKBACK_ROWS:],
    }


class Chart:
    """Lazily computed control chart columns for one block.

    ``block`` holds ``value``, ``center``, ``sigma``, the four chart settings and, optionally, the entry ``state``.
    """

    EFFECT = (
        "length bigint, rise double, fall double, cu double, cl double, "
        "decay double, drift double, recent array<double>"
    )

    def __init__(self, block: Mapping[str, Any]):
        self.value = block["value"]
        self.center = _none_to_nan(block["center"])
        self.sigma = _none_to_nan(block["sigma"])
        self.state = block.get("state") or INITIAL_CHART_STATE
        self.slack = block["delta_sigma"] * self.sigma / 2
        self.threshold = block["h_sigma"] * self.sigma
        self.weight = block["ewma_lambda"]
        self.width = block["limit_width"]

    def column(self, name: str) -> np.ndarray:
        """Return a column by name."""
        return self._rules[name] if name in RULES else getattr(self, name)

    def effect(self) -> dict[str, Any]:
        """Summarise the block as a state transition that can be applied to any entry state."""
        upper_increments, lower_increments = self._steps
        return {
            "length": len(self.value),
            "rise": np.nan_to_num(upper_increments.sum(), nan=-np.inf),
            "fall": np.nan_to_num(lower_increments.sum(), nan=-np.inf),
            "cu": np.fmax.reduce(np.cumsum(upper_increments[::-1]), initial=0.0),
            "cl": np.fmax.reduce(np.cumsum(lower_increments[::-1]), initial=0.0),
            "decay": (1 - self.weight) ** len(self.value),
            "drift": ewma(self.value - self.center, self.weight)[-1:].sum(),
            "recent": self.value[-RULE_LOOKBACK_ROWS:],
        }

    @cached_property
    def t(self) -> np.ndarray:
        """The one-based position of each value in its track."""
        return np.arange(len(self.value)) + (self.state["t"] + 1)

    @cached_property
    def _rules(self) -> dict[str, np.ndarray]:
        recent = np.array(self.state["recent"], dtype=float)
        history = np.concatenate(
            [np.full(RULE_LOOKBACK_ROWS - len(recent), np.nan), recent, self.value]
        )

        def rolling_count(window_size: int, mask: np.ndarray) -> np.ndarray:
            indicators = mask.view(np.int8)
            return sum(
                indicators[RULE_LOOKBACK_ROWS - lag : len(indicators) - lag]
                for lag in range(window_size)
            )

        flags = {}
        for name, (min_count, window_size, sigmas) in RULES.items():
            n_above = rolling_count(
                window_size, history > self.center + sigmas * self.sigma
            )
            n_below = rolling_count(
                window_size, history < self.center - sigmas * self.sigma
            )
            flags[name] = (np.maximum(n_above, n_below) >= min_count) & (
                self.t >= window_size
            )
        return flags

    @property
    def any_violation(self) -> np.ndarray:
        """Whether any Western Electric rule is violated."""
        return np.logical_or.reduce(list(self._rules.values()))

    @property
    def spike_up(self) -> np.ndarray:
        """Whether the value is above the upper three-sigma limit."""
        return self.value > self.center + 3 * self.sigma

    @property
    def spike_down(self) -> np.ndarray:
        """Whether the value is below the lower three-sigma limit."""
        return self.value < self.center - 3 * self.sigma

    @cached_property
    def _steps(self) -> tuple[np.ndarray, np.ndarray]:
        deviation = self.value - self.center
        return deviation - self.slack, -deviation - self.slack

    @cached_property
    def cu(self) -> np.ndarray:
        """The upper CUSUM."""
        return cusum(self._steps[0], self.state["cu"])

    @cached_property
    def cl(self) -> np.ndarray:
        """The lower CUSUM."""
        return cusum(self._steps[1], self.state["cl"])

    @property
    def signal_up(self) -> np.ndarray:
        """Whether the upper CUSUM exceeds its threshold."""
        return self.cu > self.threshold

    @property
    def signal_down(self) -> np.ndarray:
        """Whether the lower CUSUM exceeds its threshold."""
        return self.cl > self.threshold

    @property
    def cusum_signal(self) -> np.ndarray:
        """Whether either CUSUM exceeds its threshold."""
        return self.signal_up | self.signal_down

    @property
    def cusum_signal_before(self) -> np.ndarray:
        """Whether either CUSUM exceeded its threshold at the previous value."""
        entry_signal = max(self.state["cu"], self.state["cl"]) > self.threshold
        return np.concatenate([[entry_signal], self.cusum_signal])[:-1]

    @cached_property
    def z(self) -> np.ndarray:
        """The exponentially weighted moving average (EWMA)."""
        return self.center + ewma(
            self.value - self.center, self.weight, _none_to_nan(self.state["drift"])
        )

    @cached_property
    def z_sigma(self) -> np.ndarray:
        """The standard deviation of the EWMA, which increases towards its steady-state value."""
        transient = np.zeros(len(self.value))
        warmup_t = self.t[2 * self.weight * self.t < 40]
        transient[: len(warmup_t)] = (1 - self.weight) ** (2 * warmup_t)
        return self.sigma * np.sqrt(self.weight / (2 - self.weight) * (1 - transient))

    @property
    def lcl(self) -> np.ndarray:
        """The lower control limit of the EWMA."""
        return self.center - self.width * self.z_sigma

    @property
    def ucl(self) -> np.ndarray:
        """The upper control limit of the EWMA."""
        return self.center + self.width * self.z_sigma

    @property
    def ewma_signal(self) -> np.ndarray:
        """Whether the EWMA is outside its control limits."""
        return (self.z > self.ucl) | (self.z < self.lcl)
