"""Exact drift tests of each period against an expanding reference window of all earlier periods.

Replicating a value into the reference sample of every later period would multiply the row count by the number
of periods. Instead, the value counts are sorted once and packed into blocks. Given the number of values per
period in the preceding blocks, each block can compute its cumulative counts in memory, one period at a time.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns, round_stat
from millwatch.operators.drift import MIN_SAMPLE_SIZE, PSI_BINS, with_drift_metrics
from millwatch.operators.joins import null_safe_join, count_column_values
from millwatch.operators.quantiles import quantile_sql
from millwatch.operators.series import FRAME_TO_PREVIOUS_ROW, BLOCK, Series, SeriesSpec
from millwatch.operators.tracks import Tracks
from millwatch.session import checkpoint

_VALUE_COUNT_COLUMNS = ["value", "number", "n"]


def compare_with_history(
    df: DataFrame,
    columns: Sequence[str],
    period_col: str,
    label_col: str,
    bins: int = PSI_BINS,
) -> DataFrame:
    """Return drift metrics and both means per column (named in ``label_col``) and date in ``period_col``."""
    counts_df = checkpoint(
        count_column_values(df, [period_col], columns, label_col, n="count(*)").filter(
            "value IS NOT NULL"
        )
    )
    stats_df = checkpoint(_compute_period_stats(counts_df, period_col, label_col))
    n_periods = stats_df.count()
    keys = [label_col, "number"]
    numbered_df = null_safe_join(
        counts_df,
        stats_df.select(*keys, period_col),
        [label_col, period_col],
        max_facts=n_periods,
    )
    ref_ties_sql = f"nvl(sum(n) {SeriesSpec((label_col, 'value'), ('number',)).over(FRAME_TO_PREVIOUS_ROW)}, 0) AS on_ref"
    series = Series.of(
        checkpoint(numbered_df.selectExpr("*", ref_ties_sql)),
        SeriesSpec((label_col,), ("value", "number")),
    )
    tracks = Tracks.of(series, ["value"], ["number", "n", "on_ref"], label="_of")
    tracks = tracks if tracks.split else tracks.with_blocks(checkpoint(tracks.blocks))

    eligible_df = stats_df.filter(f"least(n_ref, n_cur) >= {MIN_SAMPLE_SIZE}")
    candidates_df = null_safe_join(
        _compute_gaps_and_quantiles(tracks, stats_df, label_col, len(columns), bins),
        eligible_df,
        keys,
        max_facts=n_periods,
    )
    quantiles_sql = ", ".join(
        round_stat(quantile_sql(index / bins, "ref_up_to", "n_ref"))
        for index in range(bins + 1)
    )
    profile_aggs = named_columns(
        ks_stat="max(gap)", edges=f"array_distinct(array({quantiles_sql}))"
    )
    profiles_df = checkpoint(
        candidates_df.groupBy(eligible_df.columns).agg(*profile_aggs)
    )
    return with_drift_metrics(
        profiles_df.join(
            _compute_bin_counts(tracks, profiles_df, label_col, len(columns), bins),
            keys,
        )
    )


def _compute_period_stats(
    counts_df: DataFrame, period_col: str, label_col: str
) -> DataFrame:
    """Return each period's zero-based ``number`` and its reference and current sample sizes and means, per column."""
    over = SeriesSpec((label_col,), (period_col,)).over
    totals_df = counts_df.groupBy(label_col, period_col).agg(
        *named_columns(n_cur="sum(n)", amount="sum(n * value)")
    )
    stat_cols = named_columns(
        number=f"row_number() {over()} - 1",
        n_ref=f"nvl(sum(n_cur) {over(FRAME_TO_PREVIOUS_ROW)}, 0)",
        ref_mean=f"sum(amount) {over(FRAME_TO_PREVIOUS_ROW)} / sum(n_cur) {over(FRAME_TO_PREVIOUS_ROW)}",
        cur_mean="amount / n_cur",
    )
    return totals_df.select(label_col, period_col, "n_cur", *stat_cols)


def _collect_by_period(df: DataFrame, keys: Sequence[str], **exprs: str) -> DataFrame:
    """Collect each expression into an array sorted by period. Array size is bounded by the number of calendar periods."""
    array_aggs = {
        name: f"sort_array(collect_list(struct(number, {sql} AS each))).each"
        for name, sql in exprs.items()
    }
    return df.groupBy(*keys).agg(*named_columns(**array_aggs))


def _iter_period_counts(
    block: dict[str, Any], periods: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the reference and current sample counts of a block's entries for each period."""
    entry_periods = block["number"].to_numpy()
    counts = block["n"].to_numpy()
    return (
        (counts * (entry_periods < period), counts * (entry_periods == period))
        for period in periods
    )


def _compute_gaps_and_quantiles(
    tracks: Tracks, stats_df: DataFrame, label_col: str, n_columns: int, bins: int
) -> DataFrame:
    """Return the largest ECDF ``gap`` per block and period, and each ``value`` at a quantile rank (``ref_up_to``)."""
    blocks_df = null_safe_join(
        tracks.blocks,
        _collect_by_period(stats_df, [label_col], totals="n_cur"),
        [label_col],
        max_facts=n_columns,
    )
    tracks = tracks.with_blocks(blocks_df)

    def count_per_period(block: dict[str, Any]) -> dict[str, np.ndarray]:
        period_counts = np.zeros(len(block["totals"]), np.int64)
        np.add.at(period_counts, block["number"].to_numpy(), block["n"].to_numpy())
        return {"number": np.arange(len(period_counts)), "n_inside": period_counts}

    def find_gaps_and_quantiles(block: dict[str, Any]) -> dict[str, list]:
        records, n_ref, ref_offset = [], 0, 0
        periods = zip(
            _iter_period_counts(block, range(len(block["totals"]))),
            block["totals"],
            block["before"],
        )
        for period, ((ref_counts, cur_counts), n_cur, cur_offset) in enumerate(periods):
            ref_cumsum, cur_cumsum = (
                ref_offset + ref_counts.cumsum(),
                cur_offset + cur_counts.cumsum(),
            )
            gap_at_value = np.abs(ref_cumsum / max(n_ref, 1) - cur_cumsum / n_cur)
            gap_below_value = np.abs(
                (ref_cumsum - block["on_ref"].to_numpy()) / max(n_ref, 1)
                - (cur_cumsum - cur_counts) / n_cur
            )
            records.append(
                (
                    period,
                    np.maximum(gap_at_value, gap_below_value)[cur_counts > 0].max(
                        initial=0
                    ),
                    None,
                    None,
                )
            )
            positions = np.arange(bins + 1) / bins * (n_ref - 1)
            ranks = np.concatenate([np.floor(positions), np.ceil(positions)])
            indices = np.unique(
                np.searchsorted(
                    ref_cumsum,
                    ranks[(ranks >= ref_offset) & (ranks < ref_cumsum[-1])],
                    "right",
                )
            )
            records += [
                (period, 0.0, block["value"][index], ref_cumsum[index])
                for index in indices
            ]
            n_ref = n_ref + n_cur
            ref_offset = ref_offset + cur_offset
        return dict(zip(("number", "gap", "value", "ref_up_to"), zip(*records)))

    block_counts_df = tracks.map(
        count_per_period,
        [*_VALUE_COUNT_COLUMNS, "totals"],
        "number int, n_inside bigint",
        repeat=[BLOCK],
    )
    preceding_window = SeriesSpec((label_col, "number"), (BLOCK,)).over(
        FRAME_TO_PREVIOUS_ROW
    )
    offsets_df = block_counts_df.withColumn(
        "n_before", F.expr(f"nvl(sum(n_inside) {preceding_window}, 0)")
    )
    block_keys = [*tracks.keys, BLOCK]
    tracks = tracks.with_blocks(
        null_safe_join(
            blocks_df,
            _collect_by_period(offsets_df, block_keys, before="n_before"),
            block_keys,
        )
    )
    schema = "number int, gap double, value double, ref_up_to bigint"
    return tracks.map(
        find_gaps_and_quantiles,
        [*_VALUE_COUNT_COLUMNS, "on_ref", "totals", "before"],
        schema,
    )


def _compute_bin_counts(
    tracks: Tracks, profiles_df: DataFrame, label_col: str, n_columns: int, bins: int
) -> DataFrame:
    """Compute the reference and current histograms of each period from its bin ``edges``."""

    def count_per_bin(block: dict[str, Any]) -> dict[str, list]:
        histograms = {"number": block["tested"], "ref_bins": [], "cur_bins": []}
        for sample_counts, edges in zip(
            _iter_period_counts(block, block["tested"]), block["edges"]
        ):
            edge_indices = [
                *np.searchsorted(block["value"], edges[:-1]),
                np.searchsorted(block["value"], edges[-1], "right"),
            ]
            for name, weights in zip(("ref_bins", "cur_bins"), sample_counts):
                histograms[name].append(
                    np.diff(np.append(0, weights.cumsum())[edge_indices])
                )
        return histograms

    edges_df = _collect_by_period(
        profiles_df, [label_col], tested="number", edges="edges"
    )
    tracks = tracks.with_blocks(
        null_safe_join(tracks.blocks, edges_df, [label_col], max_facts=n_columns)
    )
    partials_df = tracks.map(
        count_per_bin,
        [*_VALUE_COUNT_COLUMNS, "tested", "edges"],
        "number int, ref_bins array<long>, cur_bins array<long>",
    )
    bin_sums = {
        bins_col: f"array({', '.join(f'sum(nvl(get({bins_col}, {index}), 0))' for index in range(bins))})"
        for bins_col in ("ref_bins", "cur_bins")
    }
    return partials_df.groupBy(label_col, "number").agg(*named_columns(**bin_sums))
