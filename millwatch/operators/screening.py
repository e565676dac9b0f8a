"""Screen hundreds of features at once for target correlation and drift.

Each block's features are aggregated in the task that computes them, so the wide table is never materialised
or shuffled. Spark only merges the per-block summaries.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from millwatch.functions.drift import psi, psi_band
from millwatch.functions.scalars import named_columns, round_stat
from millwatch.operators.drift import MIN_SAMPLE_SIZE, PSI_BINS
from millwatch.operators.features import Feature, compute_block_features, numbers
from millwatch.operators.joins import null_safe_join
from millwatch.operators.series import POS, Series
from millwatch.session import create_small_df

SCREENING_DECIMALS = 6

# A quantile sketch of m evenly spaced order statistics has a rank error of 1/(2m), and each merge adds its own:
# 0.001 per block, plus 0.000125 per merge level. A trillion blocks need at most five levels.
BLOCK_SKETCH_POINTS = 500
MERGED_SKETCH_POINTS = 4_000
MERGE_FAN_IN = 256

_SKETCH_SCHEMA = "feature string, is_ref boolean, origin bigint, n bigint, low double, high double, points array<double>"


def _iter_feature_values(
    block: pa.Table,
    n_halo: int,
    stored_cols: Sequence[str],
    derived_features: Sequence[Feature],
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield ``(name, values)`` for each stored column and derived feature of a block, excluding halo rows."""
    for name in stored_cols:
        yield name, numbers(block[name])[n_halo:]
    for name, values in compute_block_features(block, derived_features):
        yield name, values[n_halo:]


def _table(rows: list[tuple], schema: pa.Schema) -> pa.Table:
    return pa.table(
        [
            pa.array([row[i] for row in rows], field.type)
            for i, field in enumerate(schema)
        ],
        schema=schema,
    )


def compute_correlations(
    series: Series,
    stored_cols: Sequence[str],
    derived_features: Sequence[Feature],
    targets: Sequence[str],
) -> DataFrame:
    """Compute the Pearson correlation of each feature with each target over rows where both are non-null.

    Pairs in which either the feature or the target is constant are omitted.
    """
    schema = StructType.fromDDL(
        "target_name string, feature string, n bigint, x double, y double, xx double, yy double, xy double"
    )
    arrow_schema = to_arrow_schema(schema)

    def centre(values: np.ndarray) -> tuple[float, np.ndarray]:
        mean = values[0] + (values - values[0]).mean()
        return mean, values - mean

    def compute_co_moments(block: pa.Table, n_halo: int) -> pa.Table:
        values_by_target = dict(_iter_feature_values(block, n_halo, targets, []))
        rows = []
        for feature, values in _iter_feature_values(
            block, n_halo, stored_cols, derived_features
        ):
            for target, target_values in values_by_target.items():
                is_paired = ~np.isnan(values + target_values)
                if is_paired.any():
                    x, dx = centre(values[is_paired])
                    y, dy = centre(target_values[is_paired])
                    rows.append(
                        (target, feature, len(dx), x, y, dx @ dx, dy @ dy, dx @ dy)
                    )
        return _table(rows, arrow_schema)

    # x and y are per-block means. Subtract their minimum so that a constant column's variance stays exactly 0.
    pair_window = "OVER (PARTITION BY target_name, feature)"
    moments_df = series.map_blocks(compute_co_moments, schema)
    moments_df = moments_df.withColumns(
        {
            "x": F.expr(f"x - min(x) {pair_window}"),
            "y": F.expr(f"y - min(y) {pair_window}"),
        }
    )

    def pooled_sql(a: str, b: str) -> str:
        return f"sum({a}{b} + n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n)"

    return (
        moments_df.groupBy("target_name", "feature")
        .agg(
            *named_columns(
                n_pairs="sum(n)",
                xx=pooled_sql("x", "x"),
                yy=pooled_sql("y", "y"),
                xy=pooled_sql("x", "y"),
            )
        )
        .where("xx > 0 AND yy > 0")
        .select(
            "target_name",
            "feature",
            *named_columns(correlation="greatest(-1D, least(1D, xy / sqrt(xx * yy)))"),
            "n_pairs",
        )
    )


def select_top_correlations(correlations_df: DataFrame, top_n: int) -> DataFrame:
    """Return each target's ``top_n`` features by absolute correlation, with their rank in ``place``."""
    abs_correlation = round_stat("abs(correlation)")
    rank_sql = f"row_number() OVER (PARTITION BY target_name ORDER BY {abs_correlation} DESC, feature) AS place"
    return correlations_df.selectExpr(
        "target_name", rank_sql, "feature", "correlation", "n_pairs"
    ).where(f"place <= {top_n}")


def _iter_sorted_samples(
    block: pa.Table,
    n_halo: int,
    stored_cols: Sequence[str],
    derived_features: Sequence[Feature],
) -> Iterator[tuple]:
    """Yield ``(feature, is_ref, sorted values)`` for each sample in a block, skipping rows with a null ``is_ref``."""
    ref_flags = numbers(block["is_ref"].cast(pa.int8()))[n_halo:]
    sample_indices = {
        is_ref: indices
        for is_ref in (True, False)
        if len(indices := np.flatnonzero(ref_flags == is_ref))
    }
    for feature, values in (
        _iter_feature_values(block, n_halo, stored_cols, derived_features)
        if sample_indices
        else ()
    ):
        for is_ref, indices in sample_indices.items():
            sorted_values = np.sort(np.round(values[indices], SCREENING_DECIMALS))
            if n_valid := np.searchsorted(sorted_values, np.inf):
                yield feature, is_ref, sorted_values[:n_valid]


def _downsample_points(
    points: np.ndarray, weights: np.ndarray, size: int
) -> np.ndarray:
    """Downsample sorted, weighted points to the medians of ``size`` equal-weight buckets."""
    cum_weights = np.cumsum(weights)
    return points[
        np.searchsorted(cum_weights, (np.arange(size) + 0.5) * cum_weights[-1] / size)
    ]


def _merge_sketch_points(sketches: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted points of several sketches and their weights (the number of values each represents)."""
    point_lists = sketches["points"].combine_chunks()
    points = point_lists.flatten().to_numpy()
    sizes = point_lists.value_lengths().to_numpy()
    order = np.argsort(points)
    return points[order], np.repeat(sketches["n"].to_numpy() / sizes, sizes)[order]


def _profile_sketches(sketches_df: DataFrame, n_blocks: int, bins: int) -> DataFrame:
    """Tree-aggregate the per-block sketches and compute each feature's bin edges and KS statistic."""
    sketch_schema = to_arrow_schema(sketches_df.schema)
    schema = StructType.fromDDL(
        "feature string, n_ref bigint, n_cur bigint, ks_stat double, edges array<double>"
    )
    profile_schema = to_arrow_schema(schema)

    def merge_sketches(group: pa.Table) -> pa.Table:
        group_key = [group[name][0].as_py() for name in ("feature", "is_ref", "origin")]
        stats = (
            group["n"].to_numpy().sum(),
            group["low"].to_numpy().min(),
            group["high"].to_numpy().max(),
        )
        return _table(
            [
                (
                    *group_key,
                    *stats,
                    _downsample_points(
                        *_merge_sketch_points(group), MERGED_SKETCH_POINTS
                    ),
                )
            ],
            sketch_schema,
        )

    def profile_feature(group: pa.Table) -> pa.Table:
        is_ref = group["is_ref"].to_numpy()
        reference = group.filter(is_ref)
        current = group.filter(~is_ref)
        sample_sizes = [sample["n"].to_numpy().sum() for sample in (reference, current)]
        if min(sample_sizes) < MIN_SAMPLE_SIZE:
            return _table([], profile_schema)
        ref, cur = (
            _downsample_points(*_merge_sketch_points(sample), MERGED_SKETCH_POINTS)
            for sample in (reference, current)
        )
        all_points = np.concatenate([ref, cur])
        ks_stat = np.abs(
            np.searchsorted(ref, all_points, "right")
            - np.searchsorted(cur, all_points, "right")
        ).max() / len(ref)
        inner_edges = ref[np.arange(1, bins) * len(ref) // bins]
        edges = np.unique(
            [
                reference["low"].to_numpy().min(),
                *inner_edges,
                reference["high"].to_numpy().max(),
            ]
        )
        return _table(
            [(group["feature"][0].as_py(), *sample_sizes, ks_stat, edges)],
            profile_schema,
        )

    while n_blocks > MERGE_FAN_IN:
        n_blocks = math.ceil(n_blocks / MERGE_FAN_IN)
        bucketed_df = sketches_df.withColumn(
            "origin", F.expr(f"pmod(xxhash64(origin), {n_blocks})")
        )
        sketches_df = bucketed_df.groupBy("feature", "is_ref", "origin").applyInArrow(
            merge_sketches, _SKETCH_SCHEMA
        )
    return sketches_df.groupBy("feature").applyInArrow(profile_feature, schema)


def _sketch_blocks(
    series: Series, stored_cols: Sequence[str], derived_features: Sequence[Feature]
) -> DataFrame:
    """Build a quantile sketch per block, feature and sample. ``origin`` is a hash that identifies the block."""
    schema = to_arrow_schema(StructType.fromDDL(_SKETCH_SCHEMA))

    def sketch_block(block: pa.Table, n_halo: int) -> pa.Table:
        origin, rows = block["_origin"][0].as_py(), []
        for feature, is_ref, values in _iter_sorted_samples(
            block, n_halo, stored_cols, derived_features
        ):
            size = min(len(values), BLOCK_SKETCH_POINTS)
            points = values[(2 * np.arange(size) + 1) * len(values) // (2 * size)]
            rows.append(
                (feature, is_ref, origin, len(values), values[0], values[-1], points)
            )
        return _table(rows, schema)

    origin_sql = f"xxhash64({', '.join([*series.spec.keys, POS])})"
    return series.with_columns({"_origin": origin_sql}).map_blocks(
        sketch_block, _SKETCH_SCHEMA
    )


def _count_bins(
    series: Series,
    stored_cols: Sequence[str],
    derived_features: Sequence[Feature],
    edges_by_feature: dict[str, np.ndarray],
    bins: int,
) -> DataFrame:
    """Compute exact reference and current histograms for the features that have bin edges."""
    ddl = "feature string, is_ref boolean, counts array<bigint>"
    schema = to_arrow_schema(StructType.fromDDL(ddl))

    def count_block_bins(block: pa.Table, n_halo: int) -> pa.Table:
        rows = []
        for feature, is_ref, values in _iter_sorted_samples(
            block, n_halo, stored_cols, derived_features
        ):
            if (edges := edges_by_feature.get(feature)) is not None:
                cum_counts = [
                    *np.searchsorted(values, edges[:-1]),
                    np.searchsorted(values, edges[-1], "right"),
                ]
                rows.append((feature, is_ref, np.diff(cum_counts)))
        return _table(rows, schema)

    def sum_bins_sql(condition: str) -> str:
        return f"array({', '.join(f'sum(IF({condition}, nvl(get(counts, {index}), 0), 0))' for index in range(bins))})"

    totals = named_columns(
        ref_bins=sum_bins_sql("is_ref"), cur_bins=sum_bins_sql("NOT is_ref")
    )
    return series.map_blocks(count_block_bins, ddl).groupBy("feature").agg(*totals)


def approximate_drift(
    series: Series,
    stored_cols: Sequence[str],
    derived_features: Sequence[Feature],
    bins: int = PSI_BINS,
) -> DataFrame:
    """Screen features for drift between the reference (``is_ref`` true) and current (``is_ref`` false) samples.

    The first pass sketches both samples, giving bin edges with a rank error of at most 0.002 and a
    Kolmogorov-Smirnov statistic accurate to 0.004. The second pass computes exact bin counts.
    """
    profiles_df = _profile_sketches(
        _sketch_blocks(series, stored_cols, derived_features), series.n_blocks, bins
    )
    profiles = profiles_df.collect()
    counts_df = _count_bins(
        series,
        stored_cols,
        derived_features,
        {row.feature: np.array(row.edges) for row in profiles},
        bins,
    )
    lookup_df = create_small_df(counts_df.sparkSession, profiles, profiles_df.schema)
    return (
        null_safe_join(counts_df, lookup_df, ["feature"], max_facts=len(profiles))
        .select(
            *profiles_df.columns,
            *named_columns(psi=psi("ref_bins", "cur_bins", "edges")),
        )
        .withColumn("band", F.expr(psi_band("psi")))
    )
