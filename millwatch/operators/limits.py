"""Control limits, fitted on the baseline window at the start of each track."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Any

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import DECIMALS, named_columns, round_stat
from millwatch.operators.joins import null_safe_join
from millwatch.operators.moments import SAMPLE_STDDEV, merge_moments, with_array_moments
from millwatch.operators.series import FRAME_TO_PREVIOUS_ROW, BLOCK, FRAME_ALL_ROWS
from millwatch.operators.tracks import Tracks
from millwatch.session import checkpoint

TRIM_SIGMAS = 3

# SQL expressions that derive the limit columns from a baseline's moments.
LIMIT_EXPRS = {
    "n_baseline": "n",
    "center": round_stat("mean"),
    "sigma": round_stat(SAMPLE_STDDEV),
}


@dataclass(frozen=True)
class Baseline:
    """The window assumed to be in control: the first ``percent`` of a track, with a minimum size of ``at_least``.

    The size counts non-null values, or all rows if ``by_rows`` is set. ``percent`` is a SQL expression and may
    reference a column. A track is charted only if its baseline has at least ``min_values`` values. With fewer
    than two, sigma is undefined and the track never signals.
    """

    at_least: int = 100
    percent: str = "20"
    by_rows: bool = False
    min_values: int = 2


def fit(values: np.ndarray) -> tuple[float, float]:
    """Return the center (mean) and sigma (sample standard deviation). Requires at least two values."""
    offsets = values - values[0]
    return round(float(values[0] + offsets.mean()), DECIMALS), round(
        float(offsets.std(ddof=1)), DECIMALS
    )


def control_limit_exprs(*sigmas: int) -> list[str]:
    """Return SQL expressions for the lower and upper control limits at each multiple of sigma."""
    return [
        f"center {sign} {k} * sigma AS {prefix}_{k}"
        for k in sigmas
        for sign, prefix in (("-", "lcl"), ("+", "ucl"))
    ]


def with_baseline(tracks: Tracks, baseline: Baseline = Baseline()) -> Tracks:
    """Add the track length ``n_total`` and the array ``baseline``, which holds the block's baseline values.

    ``baseline_span`` is the length of the whole baseline and ``in_baseline`` the length within this block.
    Both count rows or non-null values, depending on ``baseline.by_rows``.
    """
    length_col = "n_rows" if baseline.by_rows else "n_values"
    if tracks.split:
        total_sql = f"sum({length_col}) {tracks.over(FRAME_ALL_ROWS)}"
        offset_sql = f"nvl(sum({length_col}) {tracks.over(FRAME_TO_PREVIOUS_ROW)}, 0)"
        offsets_df = tracks.blocks.selectExpr(
            *tracks.keys, BLOCK, f"{total_sql} AS n_total", f"{offset_sql} AS _before"
        )
        tracks = tracks.with_facts(offsets_df)
    else:
        tracks = tracks.with_columns(n_total=length_col, _before="0")
    values_sql = (
        "value"
        if baseline.by_rows
        else "IF(n_values < n_rows, array_compact(value), value)"
    )
    return (
        tracks.with_columns(
            baseline_span=f"least(n_total, greatest({baseline.at_least}, n_total * ({baseline.percent}) div 100))"
        )
        .with_columns(
            in_baseline=f"int(greatest(least(baseline_span - _before, {length_col}), 0))"
        )
        .with_columns(
            baseline=f"IF(in_baseline > 0, array_compact(slice({values_sql}, 1, in_baseline)), array())"
        )
    )


def with_limits(tracks: Tracks, baseline: Baseline = Baseline()) -> Tracks:
    """Add ``center``, ``sigma`` and the baseline size ``n_baseline``, dropping tracks with too few values."""
    tracks = with_baseline(tracks, baseline)
    limit_cols = {name: F.expr(sql) for name, sql in LIMIT_EXPRS.items()}
    if not tracks.split:
        size_sql = "size(baseline)" if baseline.by_rows else "baseline_span"
        eligible_df = tracks.blocks.filter(f"{size_sql} >= {baseline.min_values}")
        return tracks.with_blocks(
            with_array_moments(eligible_df, "baseline").withColumns(limit_cols)
        )
    moments_df = with_array_moments(tracks.blocks.filter("in_baseline > 0"), "baseline")
    limits_df = (
        merge_moments(moments_df, tracks.keys)
        .withColumns(limit_cols)
        .select(*tracks.keys, *limit_cols)
    )
    block_limits_df = null_safe_join(
        tracks.blocks.select(*tracks.keys, BLOCK),
        limits_df,
        tracks.keys,
        "left",
        tracks.n_blocks,
    )
    return tracks.with_facts(
        block_limits_df.filter(f"nvl(n_baseline, 0) >= {baseline.min_values}")
    )


def build_limits_table(tracks: Tracks) -> DataFrame:
    """Return one row per fitted track, with its limits at one, two and three sigma."""
    first_blocks_df = tracks.blocks.filter(f"{BLOCK} = 0")
    return first_blocks_df.selectExpr(
        *tracks.keys,
        "n_total AS n_values",
        "n_baseline",
        "center",
        "sigma",
        *control_limit_exprs(1, 2, 3),
    )


def fit_trimmed_limits(tracks: Tracks, baseline: Baseline = Baseline()) -> DataFrame:
    """Fit each track's limits iteratively, dropping baseline outliers beyond three sigma until none remain."""
    tracks = with_baseline(tracks, baseline)
    baseline_df = tracks.blocks.filter(
        "in_baseline > 0 AND baseline_span >= 2"
    ).withColumn("value", F.col("baseline"))
    schema = (
        "n_baseline bigint, n_kept bigint, n_rounds int, center double, sigma double"
    )
    limits_df = tracks.with_blocks(
        baseline_df.filter("in_baseline = baseline_span")
    ).map(_trim_block, ["value"], schema)
    if tracks.split:
        values_df = baseline_df.filter("in_baseline < baseline_span").selectExpr(
            *tracks.keys, "explode(value) AS value"
        )
        limits_df = limits_df.unionByName(
            _trim_across_blocks(values_df, tracks.keys).select(limits_df.columns)
        )
    return limits_df.selectExpr("*", *control_limit_exprs(TRIM_SIGMAS))


def _trim_block(block: dict[str, Any]) -> dict[str, list]:
    """Trim outliers in memory from a baseline contained in a single block."""
    inliers, n_rounds = block["value"], 0
    while True:
        center, sigma = fit(inliers)
        within_limits = (inliers >= center - TRIM_SIGMAS * sigma) & (
            inliers <= center + TRIM_SIGMAS * sigma
        )
        if sigma == 0 or within_limits.all():
            counts = {
                "n_baseline": [len(block["value"])],
                "n_kept": [len(inliers)],
                "n_rounds": [n_rounds],
            }
            return counts | {"center": [center], "sigma": [sigma]}
        inliers = inliers[within_limits]
        n_rounds = n_rounds + 1


def _trim_across_blocks(values_df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Trim multi-block baselines, one aggregation per iteration. Inliers always form a range, ``low`` to ``high``."""
    counts_df = checkpoint(
        values_df.groupBy(*keys, "value").agg(*named_columns(n="count(*)"))
    )
    initial_aggs = named_columns(
        n_baseline="sum(n)",
        low="min(value)",
        high="max(value)",
        origin="sum(n * value) / sum(n)",
    )
    pending_df = (
        counts_df.groupBy(*keys).agg(*initial_aggs).withColumn("n_rounds", F.lit(0))
    )

    lower_sql = f"center - {TRIM_SIGMAS} * sigma"
    upper_sql = f"center + {TRIM_SIGMAS} * sigma"
    has_outliers = f"(sigma > 0 AND (low < {lower_sql} OR high > {upper_sql}))"
    next_round_cols = named_columns(
        n_rounds="n_rounds + 1",
        origin="center",
        low=f"greatest(low, {lower_sql})",
        high=f"least(high, {upper_sql})",
    )
    converged_df, n_pending = None, None
    while n_pending != 0:
        inliers_df = null_safe_join(
            counts_df, pending_df, keys, max_facts=n_pending
        ).filter("value BETWEEN low AND high")
        limits_df = _refit_limits(inliers_df, [*keys, "n_baseline", "n_rounds"])
        limits_df = checkpoint(
            limits_df
            if converged_df is None
            else limits_df.unionByName(converged_df).hint("rebalance")
        )
        converged_df = limits_df.filter(f"{has_outliers} IS NOT TRUE")
        pending_df = limits_df.filter(has_outliers).select(
            *keys, "n_baseline", *next_round_cols
        )
        n_pending = pending_df.count()
    return converged_df


def _refit_limits(counts_df: DataFrame, keys: list[str]) -> DataFrame:
    """Fit limits from value counts. Values are shifted by ``origin``, the previous center, for numerical stability."""
    shifted_sum = "sum(n * (value - origin))"
    sum_squares = f"greatest(sum(n * pow(value - origin, 2)) - pow({shifted_sum}, 2) / sum(n), 0D)"
    stddev = (
        f"IF(min(value) = max(value), 0D, sqrt(try_divide({sum_squares}, sum(n) - 1)))"
    )
    limit_aggs = named_columns(
        n_kept="sum(n)",
        low="min(value)",
        high="max(value)",
        center=round_stat(f"origin + {shifted_sum} / sum(n)"),
        sigma=round_stat(stddev),
    )
    return counts_df.groupBy(*keys, "origin").agg(*limit_aggs)
