"""Exact distribution drift tests: Kolmogorov-Smirnov (KS), population stability index (PSI) and Wasserstein.

All tests work from the counts of each distinct value in the reference and current samples, so rows are
pre-aggregated before the first shuffle, and all columns and groups are tested in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.drift import (
    bin_index,
    has_drifted,
    ks_p_value,
    psi,
    psi_band,
    psi_term,
    smoothed_proportions,
)
from millwatch.functions.scalars import named_columns, quoted, round_stat
from millwatch.operators.features import numeric_non_id_columns, numeric_columns
from millwatch.operators.joins import null_safe_join, count_column_values
from millwatch.operators.quantiles import order_by_value, quantile_sql
from millwatch.operators.series import (
    FRAME_TO_PREVIOUS_ROW,
    FRAME_ALL_ROWS,
    Running,
    Series,
)
from millwatch.session import checkpoint
from millwatch.sources.tables import nullify_non_finite

MIN_SAMPLE_SIZE = 10
PSI_BINS = 10
REPORT_COLUMNS = ("n_ref", "n_cur", "ks_stat", "ks_p", "psi", "drift")

_HAS_MIN_SAMPLES = f"n_ref >= {MIN_SAMPLE_SIZE} AND n_cur >= {MIN_SAMPLE_SIZE}"
_SAMPLE_SIZE_AGGS = {"n_ref": "max(n_ref)", "n_cur": "max(n_cur)"}

# Absolute difference between the two empirical CDFs at a value, and just below it.
_CDF_GAP = "abs(ref_up_to / n_ref - cur_up_to / n_cur)"
_CDF_GAP_BEFORE = "abs((ref_up_to - on_ref) / n_ref - (cur_up_to - on_cur) / n_cur)"


def value_counts(
    df: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str] = (),
    label: str = "measure_name",
) -> DataFrame:
    """Count each distinct non-null ``value`` per group and column, split by ``is_ref`` into ``on_ref`` and ``on_cur``."""
    counts = count_column_values(
        df,
        group_cols,
        columns,
        label,
        on_ref="count_if(is_ref)",
        on_cur="count_if(NOT is_ref)",
    )
    return checkpoint(counts.filter("value IS NOT NULL"))


def common_numeric_columns(
    reference: DataFrame, current: DataFrame, columns: Sequence[str] | None = None
) -> list[str]:
    """Return the ``columns`` that are numeric in both DataFrames, defaulting to all such non-ID columns."""
    common_cols = set(numeric_columns(reference)) & set(numeric_columns(current))
    return [
        name
        for name in (numeric_non_id_columns(reference) if columns is None else columns)
        if name in common_cols
    ]


def column_value_counts(
    reference: DataFrame, current: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return :func:`value_counts` for the :func:`common_numeric_columns` of two DataFrames, by ``measure_name``."""
    common_cols = common_numeric_columns(reference, current, columns)
    if not common_cols:
        raise ValueError("The two tables share no column to compare.")
    cast_exprs = [f"double({quoted(name)}) AS {quoted(name)}" for name in common_cols]
    combined_df = reference.selectExpr("true AS is_ref", *cast_exprs).union(
        current.selectExpr("false AS is_ref", *cast_exprs)
    )
    return value_counts(nullify_non_finite(combined_df), common_cols)


def _cumulative_counts(
    counts: DataFrame, group_cols: Sequence[str], **extra_aggs: Running
) -> Series:
    """Add the inclusive cumulative counts and sizes of both samples to each distinct value."""
    return order_by_value(counts, group_cols).running(
        ref_up_to=Running("sum", "on_ref"),
        cur_up_to=Running("sum", "on_cur"),
        n_ref=Running("sum", "on_ref", FRAME_ALL_ROWS),
        n_cur=Running("sum", "on_cur", FRAME_ALL_ROWS),
        **extra_aggs,
    )


def _quantile_edges_sql(n_bins: int) -> str:
    """Return aggregate SQL for the bin edges: evenly spaced reference quantiles, deduplicated."""
    quantiles = ", ".join(
        quantile_sql(index / n_bins, "ref_up_to", "n_ref")
        for index in range(n_bins + 1)
    )
    return (
        f"array_distinct(transform(array({quantiles}), edge -> {round_stat('edge')}))"
    )


def with_bin(df: DataFrame, n_bins: int = PSI_BINS) -> DataFrame:
    """Add the ``bin`` index of each ``value``, based on the row's ``edges``."""
    return df.withColumn("bin", F.expr(bin_index("value", "edges", n_bins)))


def bin_counts(weight: str, n_bins: int = PSI_BINS) -> str:
    """Return aggregate SQL that sums ``weight`` per ``bin`` into an array."""
    return f"array({', '.join(f'sum(IF(bin = {index}, {weight}, 0L))' for index in range(n_bins))})"


def with_drift_metrics(stats_df: DataFrame) -> DataFrame:
    """Add ``ks_p``, ``psi``, ``band`` and ``drift``, computed from the sample sizes, bin counts and ``ks_stat``."""
    metrics = named_columns(
        ks_p=ks_p_value("ks_stat", "n_ref", "n_cur"),
        psi=psi("ref_bins", "cur_bins", "edges"),
    )
    return stats_df.select("*", *metrics).select(
        "*", *named_columns(band=psi_band("psi"), drift=has_drifted("ks_p", "psi"))
    )


def run_drift_tests(
    counts: DataFrame, group_cols: Sequence[str], n_bins: int = PSI_BINS
) -> DataFrame:
    """Run the KS and PSI tests on each :func:`value_counts` group where both samples meet ``MIN_SAMPLE_SIZE``.

    Each row has the ``REPORT_COLUMNS``, ``band``, ``edges``, and the mean and bin counts of both samples.
    """
    cumulative = _cumulative_counts(counts, group_cols)
    profile_aggs = named_columns(
        **_SAMPLE_SIZE_AGGS,
        ks_stat=f"max({_CDF_GAP})",
        edges=_quantile_edges_sql(n_bins),
    )
    profiles = checkpoint(
        cumulative.rows.filter(_HAS_MIN_SAMPLES).groupBy(*group_cols).agg(*profile_aggs)
    )

    binned_df = with_bin(
        null_safe_join(
            counts,
            profiles.select(*group_cols, "edges"),
            group_cols,
            max_facts=cumulative.n_blocks,
        ),
        n_bins,
    )
    aggs = named_columns(
        ref_bins=bin_counts("on_ref", n_bins),
        cur_bins=bin_counts("on_cur", n_bins),
        ref_mean="sum(on_ref * value) / sum(on_ref)",
        cur_mean="sum(on_cur * value) / sum(on_cur)",
    )
    return with_drift_metrics(
        null_safe_join(
            binned_df.groupBy(*group_cols).agg(*aggs),
            profiles,
            group_cols,
            max_facts=cumulative.n_blocks,
        )
    )


def drift_report(
    reference: DataFrame, current: DataFrame, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return one row of drift test results per column, defaulting to all common numeric non-ID columns."""
    return run_drift_tests(
        column_value_counts(reference, current, columns), ["measure_name"]
    ).select("measure_name", *REPORT_COLUMNS)


def drift_summary(
    report: DataFrame, group_cols: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Count the tested and drifted measures in a report, and compute any ``extra_aggs``."""
    aggs = named_columns(
        n_measures="count(drift)",
        n_drifted="count_if(drift)",
        drift_share="count_if(drift) / greatest(count(drift), 1)",
        **extra_aggs,
    )
    return report.groupBy(*group_cols).agg(*aggs)


def explode_psi_bins(results_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Explode each :func:`run_drift_tests` row into one row per bin, with that bin's PSI contribution."""
    proportion_cols = named_columns(
        ref_shares=smoothed_proportions("ref_bins", "edges"),
        cur_shares=smoothed_proportions("cur_bins", "edges"),
    )
    bin_cols = named_columns(
        lower_edge="edges[bin]",
        upper_edge="edges[bin + 1]",
        n_ref="ref_bins[bin]",
        n_cur="cur_bins[bin]",
        ref_share="ref_shares[bin]",
        cur_share="cur_shares[bin]",
        contribution=psi_term("ref_shares[bin]", "cur_shares[bin]"),
    )
    return (
        results_df.filter("size(edges) >= 3")
        .select("*", *proportion_cols)
        .withColumn("bin", F.expr("explode(sequence(0, size(edges) - 2))"))
        .select(*group_cols, "bin", *bin_cols)
    )


def wasserstein_distance(counts: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the area between each group's two CDFs, both raw and scaled by the reference standard deviation."""
    cumulative = _cumulative_counts(
        counts,
        group_cols,
        previous=Running("last", "value", FRAME_TO_PREVIOUS_ROW),
        ref_sum=Running("sum", "on_ref * value", FRAME_ALL_ROWS),
    )
    distance_sql = f"nvl(sum({_CDF_GAP_BEFORE} * (value - previous)), 0D)"
    ref_std_sql = "sqrt(sum(on_ref * pow(value - ref_sum / n_ref, 2)) / max(n_ref))"
    scaled_sql = (
        f"IF(count_if(on_ref > 0) > 1, try_divide({distance_sql}, {ref_std_sql}), NULL)"
    )
    return (
        cumulative.rows.filter(_HAS_MIN_SAMPLES)
        .groupBy(*group_cols)
        .agg(
            *named_columns(
                **_SAMPLE_SIZE_AGGS, distance=distance_sql, scaled_distance=scaled_sql
            )
        )
    )


def _build_histograms(
    cumulative_df: DataFrame, label: str, n_columns: int, n_bins: int
) -> DataFrame:
    reference = cumulative_df.filter(f"on_ref > 0 AND n_ref >= {MIN_SAMPLE_SIZE}")
    edges = checkpoint(
        reference.groupBy(label).agg(*named_columns(edges=_quantile_edges_sql(n_bins)))
    )
    binned_df = with_bin(
        null_safe_join(reference, edges, [label], max_facts=n_columns), n_bins
    )
    return binned_df.groupBy(label, "edges").agg(
        *named_columns(ref_bins=bin_counts("on_ref", n_bins))
    )


def build_reference_histograms(
    reference: DataFrame, columns: Sequence[str], label: str, n_bins: int = PSI_BINS
) -> DataFrame:
    """Return each column's reference histogram (``edges`` and ``ref_bins``) for comparison with later samples."""
    counts = value_counts(
        reference.withColumn("is_ref", F.lit(True)), columns, label=label
    )
    return _build_histograms(
        _cumulative_counts(counts, [label]).rows, label, len(columns), n_bins
    )


def compare_with_shared_reference(
    reference: DataFrame,
    current: DataFrame,
    columns: Sequence[str],
    group_cols: Sequence[str],
    label: str,
    n_bins: int = PSI_BINS,
) -> DataFrame:
    """Test many groups of current values against one reference per column, without replicating it per group.

    The largest gap between the two CDFs occurs at or just below a current value, so it is enough to look up
    each current value's rank in the reference.
    """
    keys = [*group_cols, label]
    combined_df = reference.selectExpr(*columns, "true AS is_ref").union(
        current.selectExpr(*columns, "false")
    )
    ref_ranks = _cumulative_counts(
        value_counts(combined_df, columns, label=label), [label]
    ).rows
    ref_ranks = checkpoint(
        ref_ranks.select(label, "value", "on_ref", "ref_up_to", "n_ref")
    )
    ref_histograms = checkpoint(
        _build_histograms(ref_ranks, label, len(columns), n_bins)
    )

    cur_counts = checkpoint(
        count_column_values(
            current, group_cols, columns, label, on_cur="count(*)"
        ).filter("value IS NOT NULL")
    )
    cur_cumulative = order_by_value(cur_counts, keys).running(
        cur_up_to=Running("sum", "on_cur"),
        n_cur=Running("sum", "on_cur", FRAME_ALL_ROWS),
    )
    joined_df = cur_cumulative.rows.join(
        ref_ranks.hint("merge"), [label, "value"]
    ).filter(_HAS_MIN_SAMPLES)
    binned_df = with_bin(
        null_safe_join(
            joined_df,
            ref_histograms.select(label, "edges"),
            [label],
            max_facts=len(columns),
        ),
        n_bins,
    )
    aggs = named_columns(
        **_SAMPLE_SIZE_AGGS,
        ks_stat=f"max(greatest({_CDF_GAP}, {_CDF_GAP_BEFORE}))",
        cur_bins=bin_counts("on_cur", n_bins),
    )
    return with_drift_metrics(
        null_safe_join(
            binned_df.groupBy(*keys).agg(*aggs),
            ref_histograms,
            [label],
            max_facts=len(columns),
        )
    )
