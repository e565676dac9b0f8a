"""Segmentation of tracks into operating regimes, each with its own baseline.

The end of one regime determines the baseline of the next, so blocks cannot be reduced to composable summaries
in advance. Instead, all blocks are scanned in parallel from a speculative entry state, and a block is rescanned
whenever its predecessor's exit state turns out to differ. Scans from different entry states usually end a regime
at the same value and agree from there on. When they don't converge, as with a steadily drifting sensor, each run
of inconsistent blocks is replayed sequentially, with separate runs in parallel. Runs that are still inconsistent
are merged and replayed, which at least halves their number each round. The result is exact in both cases.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from millwatch.functions.scalars import named_columns
from millwatch.operators.charts import ChartSettings
from millwatch.operators.joins import null_safe_join
from millwatch.operators.limits import fit
from millwatch.operators.recurrences import cusum
from millwatch.operators.series import FRAME_TO_PREVIOUS_ROW, BLOCK
from millwatch.operators.tracks import Tracks
from millwatch.session import checkpoint

# State carried between values. A scan is either buffering a baseline (sigma is null) or monitoring against it.
_STATE_SCHEMA = "struct<gathered: array<double>, center: double, sigma: double, cu: double, cl: double, streak: bigint>"
_INITIAL_STATE = {
    "gathered": [],
    "center": None,
    "sigma": None,
    "cu": 0.0,
    "cl": 0.0,
    "streak": 0,
}
_PARTIAL_SEGMENT_SCHEMA = (
    "struct<first_id: bigint, started_at: timestamp_ntz, ended_at: timestamp_ntz, "
    "n_values: bigint, center: double, sigma: double, shifted: boolean>"
)
_INITIAL_LOOKAHEAD = 512
# Limits need one pass to propagate through a regime, and the CUSUMs another. Later passes must halve the stale blocks.
_SPECULATIVE_PASSES = 2


@dataclass(frozen=True)
class RegimeSettings:
    """The baseline size of a regime and the number of consecutive CUSUM signals that end it."""

    baseline: int = 100
    persistence: int = 180
    chart: ChartSettings = ChartSettings()


def _advance_regime(
    values: np.ndarray, state: dict, settings: RegimeSettings
) -> tuple[int, dict, bool]:
    """Advance the current regime. Return the number of values consumed, the new state and whether the regime ended."""
    n_consumed, lookahead = 0, _INITIAL_LOOKAHEAD
    if state["sigma"] is None:
        n_consumed = min(len(values), settings.baseline - len(state["gathered"]))
        baseline_values = np.concatenate([state["gathered"], values[:n_consumed]])
        if len(baseline_values) < settings.baseline:
            return (
                n_consumed,
                _INITIAL_STATE | {"gathered": baseline_values.tolist()},
                False,
            )
        state = _INITIAL_STATE | dict(zip(("center", "sigma"), fit(baseline_values)))
    slack = settings.chart.delta_sigma * state["sigma"] / 2
    threshold = settings.chart.h_sigma * state["sigma"]
    while n_consumed < len(values):
        deviation = values[n_consumed : n_consumed + lookahead] - state["center"]
        cu = cusum(deviation - slack, state["cu"])
        cl = cusum(-deviation - slack, state["cl"])
        index = np.arange(len(deviation))
        reset_index = np.where(
            np.maximum(cu, cl) > threshold, -1 - state["streak"], index
        )
        streak = index - np.maximum.accumulate(reset_index)
        if streak.max() >= settings.persistence:
            return (
                n_consumed + int(np.argmax(streak >= settings.persistence)) + 1,
                state,
                True,
            )
        state = state | {"cu": cu[-1], "cl": cl[-1], "streak": int(streak[-1])}
        n_consumed += len(deviation)
        lookahead *= 2
    return n_consumed, state, False


def _scan_block(
    values: np.ndarray, entering: dict | None, settings: RegimeSettings
) -> Iterator[tuple]:
    """Yield the first index, last index, state and whether it ended for each regime in a block."""
    state, start = entering or _INITIAL_STATE, 0
    while start < len(values):
        n_consumed, state, shifted = _advance_regime(values[start:], state, settings)
        yield start, start + n_consumed - 1, state, shifted
        state, start = _INITIAL_STATE, start + n_consumed


def _get_exit_state(segments: list[tuple], entering: dict | None) -> dict:
    if not segments:
        return entering or _INITIAL_STATE
    *_, state, shifted = segments[-1]
    return _INITIAL_STATE if shifted else state


def regime_segments(
    tracks: Tracks,
    row_id: str,
    time_col: str,
    settings: RegimeSettings = RegimeSettings(),
) -> DataFrame:
    """Return one row per regime. Tracks must have no nulls and carry ``row_id`` and ``time_col`` as array columns."""
    block_keys = [*tracks.keys, BLOCK]

    def segment_block(block: dict[str, Any]) -> dict[str, list]:
        ids, times = block[row_id], block[time_col]
        segments = list(_scan_block(block["value"], block["entering"], settings))
        partial_segments = [
            (
                ids[first].as_py(),
                times[first].as_py(),
                times[last].as_py(),
                last - first + 1,
                state["center"],
                state["sigma"],
                shifted,
            )
            for first, last, state, shifted in segments
        ]
        return {
            "leaving": [_get_exit_state(segments, block["entering"])],
            "parts": [partial_segments],
        }

    def scan_blocks(blocks_df: DataFrame) -> DataFrame:
        input_cols = ["value", "entering", row_id, time_col]
        schema = f"leaving {_STATE_SCHEMA}, parts array<{_PARTIAL_SEGMENT_SCHEMA}>"
        return tracks.with_blocks(blocks_df).map(
            segment_block, input_cols, schema, repeat=[BLOCK, "entering"]
        )

    scanned_df = scan_blocks(
        tracks.blocks.withColumn("entering", F.expr(f"CAST(NULL AS {_STATE_SCHEMA})"))
    )
    scanned_df = (
        _reconcile_block_states(scanned_df, scan_blocks, tracks, settings)
        if tracks.split
        else scanned_df.withColumn("n_before", F.lit(0))
    )
    partials_df = scanned_df.selectExpr(
        *block_keys, "n_before", "posexplode(parts) AS (index, part)"
    )
    segment_aggs = named_columns(
        first_id=f"min_by(part.first_id, {BLOCK})",
        started_at="min(part.started_at)",
        ended_at="max(part.ended_at)",
        n_values="sum(part.n_values)",
        center="max(part.center)",
        sigma="max(part.sigma)",
        shifted="max(part.shifted)",
    )
    return partials_df.groupBy(
        *tracks.keys, F.expr("n_before + index + 1L AS segment_no")
    ).agg(*segment_aggs)


def _reconcile_block_states(
    walked: DataFrame,
    scan_blocks: Callable[[DataFrame], DataFrame],
    tracks: Tracks,
    settings: RegimeSettings,
) -> DataFrame:
    """Rescan until entry and exit states match across blocks. Add ``n_before``, the regimes ended in earlier blocks."""
    block_keys = [*tracks.keys, BLOCK]
    n_stale, is_exact = 0, False
    for n_passes in count():
        walked = checkpoint(
            walked.withColumn(
                "n_ended", F.expr("size(filter(parts, part -> part.shifted))")
            )
        )
        if is_exact:
            break
        stale_df = checkpoint(_better_guesses(walked, tracks))
        prev_n_stale, n_stale = n_stale, stale_df.count()
        if not n_stale:
            break
        if is_exact := n_passes >= _SPECULATIVE_PASSES and 2 * n_stale > prev_n_stale:
            stale_df = checkpoint(_resolve_entry_states(walked, tracks, settings))
            n_stale = tracks.n_blocks
        rescanned_df = scan_blocks(
            null_safe_join(tracks.blocks, stale_df, block_keys, max_facts=n_stale)
        )
        unchanged_df = null_safe_join(
            walked.drop("n_ended"), stale_df, block_keys, "left_anti", max_facts=n_stale
        )
        walked = rescanned_df.unionByName(unchanged_df).hint("rebalance")
    offsets_df = walked.select(
        *block_keys,
        *named_columns(
            n_before=f"nvl(sum(n_ended) {tracks.over(FRAME_TO_PREVIOUS_ROW)}, 0)"
        ),
    )
    return null_safe_join(walked, offsets_df, block_keys, max_facts=tracks.n_blocks)


def _resolve_entry_states(
    walked: DataFrame, tracks: Tracks, settings: RegimeSettings
) -> DataFrame:
    """Replay runs until all are consistent, and return the exact ``entering`` state of each block to rescan."""
    block_keys = [*tracks.keys, BLOCK]
    states_df = walked.selectExpr(
        *block_keys, "entering", "leaving", f"{BLOCK} AS run", "false AS is_changed"
    )
    while True:
        runs = checkpoint(_find_inconsistent_runs(states_df, tracks))
        resolved_df = runs.where("run IS NULL").drop("prior")
        pending_df = runs.where("run IS NOT NULL")
        if pending_df.isEmpty():
            return resolved_df.where("is_changed").select(*block_keys, "entering")
        states_df = _replay_runs(pending_df, tracks, settings).unionByName(resolved_df)


def _find_inconsistent_runs(states_df: DataFrame, tracks: Tracks) -> DataFrame:
    """Regroup blocks into runs, each identified by its first block, and add ``prior``, the previous block's exit state.

    A run is inconsistent if its entry state differs from ``prior``. Adjacent inconsistent runs are merged, along
    with the consistent runs after them, which a correction may propagate to. Each round therefore at least halves
    the number of runs. Blocks before a track's first inconsistent run are final, and their ``run`` is null.
    """
    flagged_df = states_df.withColumn("prior", F.expr(f"lag(leaving) {tracks.over()}"))
    is_inconsistent = f"IF({BLOCK} = run, NOT (prior <=> entering), NULL)"
    follows_inconsistent = f"nvl(last({is_inconsistent}) IGNORE NULLS {tracks.over(FRAME_TO_PREVIOUS_ROW)}, false)"
    flagged_df = flagged_df.withColumn(
        "_opens", F.expr(f"{is_inconsistent} AND NOT {follows_inconsistent}")
    )
    return flagged_df.withColumn(
        "run", F.expr(f"max(IF(_opens, {BLOCK}, NULL)) {tracks.over()}")
    ).drop("_opens")


def _replay_runs(
    runs: DataFrame, tracks: Tracks, settings: RegimeSettings
) -> DataFrame:
    """Replay runs in parallel, each from its ``prior`` state. Only blocks whose entry state changed are rescanned."""
    block_keys = [*tracks.keys, BLOCK]
    schema = runs.drop("prior").schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def replay_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = _INITIAL_STATE
        for batch in batches:
            blocks = batch.drop_columns("value").to_pylist()
            for block, values in zip(blocks, batch["value"]):
                if block[BLOCK] == block["run"]:
                    state = block["prior"]
                if state != block["entering"]:
                    segments = list(
                        _scan_block(values.values.to_numpy(), state, settings)
                    )
                    block.update(
                        entering=state,
                        leaving=_get_exit_state(segments, state),
                        is_changed=True,
                    )
                state = block["leaving"]
            yield pa.RecordBatch.from_pylist(blocks, arrow_schema)

    values_df = null_safe_join(
        tracks.blocks.select(*block_keys, "value"),
        runs,
        block_keys,
        max_facts=tracks.n_blocks,
    )
    return (
        values_df.repartition(tracks.tasks, *tracks.keys, "run")
        .sortWithinPartitions(*block_keys)
        .mapInArrow(replay_partition, schema)
    )


def _better_guesses(walked: DataFrame, tracks: Tracks) -> DataFrame:
    """Return a new speculative ``entering`` state for each block that was scanned from a stale one.

    A block in which no regime ended is assumed to stay that way, so new limits are forward-filled across such
    blocks. A regime that spans many blocks then takes a few passes instead of one per block.
    """
    limits_sql = f"CASE WHEN {BLOCK} = 0 OR n_ended > 0 OR leaving.sigma IS NULL OR _prior.sigma IS NULL THEN leaving END"
    states_df = walked.withColumn("_prior", F.expr(f"lag(leaving) {tracks.over()}"))
    states_df = states_df.withColumn(
        "_fitted",
        F.expr(f"last({limits_sql}) IGNORE NULLS {tracks.over(FRAME_TO_PREVIOUS_ROW)}"),
    )
    entry_state_sql = "struct(_prior.gathered, _fitted.center, _fitted.sigma, _prior.cu, _prior.cl, _prior.streak)"
    stale_df = states_df.withColumn("_guess", F.expr(entry_state_sql)).where(
        f"{BLOCK} > 0 AND NOT (_guess <=> entering)"
    )
    return stale_df.selectExpr(*tracks.keys, BLOCK, "_guess AS entering")
