"""SQL expressions that compute drift statistics from per-group counts."""

from __future__ import annotations

from millwatch.functions.scalars import double, round_stat

KS_ALPHA = 0.05
PSI_MODERATE = 0.10
PSI_SIGNIFICANT = 0.25


def kolmogorov_sf(x: str) -> str:
    """Evaluate the Kolmogorov survival function, using separate series below and above 1 for fast convergence."""
    small_x_series = " + ".join(
        f"exp(-pow({2 * k - 1} * pi() / {x}, 2) / 8)" for k in range(1, 5)
    )
    large_x_series = " ".join(
        f"{'+' if k % 2 else '-'} exp(-2 * pow({k} * {x}, 2))" for k in range(1, 6)
    )
    return f"CASE WHEN {x} <= 0 THEN 1D WHEN {x} < 1 THEN 1 - sqrt(2 * pi()) / {x} * ({small_x_series}) ELSE 2 * ({large_x_series}) END"


def ks_p_value(ks_stat: str, n_ref: str, n_cur: str) -> str:
    """Compute the asymptotic two-sided p-value of a two-sample Kolmogorov-Smirnov statistic."""
    return round_stat(
        kolmogorov_sf(
            f"({ks_stat} * sqrt(double({n_ref}) * {n_cur} / ({n_ref} + {n_cur})))"
        )
    )


def bin_index(value: str, edges: str, max_bins: int) -> str:
    """Return the zero-based bin index, or null if out of range. Bins are left-closed; the last is also right-closed."""
    n_edges_reached = " + ".join(
        f"IF({value} >= get({edges}, {index}), 1, 0)"
        for index in range(1, max_bins + 1)
    )
    in_range = f"{value} >= get({edges}, 0) AND {value} <= try_element_at({edges}, -1)"
    return f"CASE WHEN {in_range} THEN greatest(least({n_edges_reached}, size({edges}) - 2), 0) END"


def smoothed_proportions(counts: str, edges: str) -> str:
    """Convert an array of bin counts to proportions, with add-one smoothing to avoid zeros."""
    bin_counts = f"slice({counts}, 1, greatest(size({edges}) - 1, 0))"
    return f"transform({bin_counts}, n -> (n + 1) / aggregate({bin_counts}, 0L, (total, each) -> total + each + 1))"


def psi_term(reference_proportion: str, current_proportion: str) -> str:
    """Compute one bin's contribution to the population stability index (PSI)."""
    return f"({current_proportion} - {reference_proportion}) * ln({current_proportion} / {reference_proportion})"


def psi(reference_counts: str, current_counts: str, edges: str) -> str:
    """Compute the population stability index of two arrays of bin counts, or 0 if there are fewer than two bins."""
    proportions = f"{smoothed_proportions(reference_counts, edges)}, {smoothed_proportions(current_counts, edges)}"
    return f"aggregate(zip_with({proportions}, (r, c) -> {psi_term('r', 'c')}), 0D, (total, term) -> total + term)"


def psi_band(psi_value: str) -> str:
    """Classify a PSI value by severity using the conventional thresholds."""
    return (
        f"CASE WHEN {psi_value} < {double(PSI_MODERATE)} THEN 'none' "
        f"WHEN {psi_value} > {double(PSI_SIGNIFICANT)} THEN 'significant' ELSE 'moderate' END"
    )


def has_drifted(ks_p: str, psi_value: str) -> str:
    """Check whether either the KS test or the PSI indicates drift."""
    return f"({ks_p} < {double(KS_ALPHA)} OR {psi_value} > {double(PSI_SIGNIFICANT)})"
