"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module computes value
counts first, then uses a cumulative count over the sorted values to find the ranks on either side of each quantile.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from millwatch.functions.scalars import double, named_columns
from millwatch.operators.joins import count_column_values
from millwatch.operators.series import FRAME_ALL_ROWS, Running, Series, SeriesSpec
from millwatch.session import checkpoint


def order_by_value(counts_df: DataFrame, group_cols: Sequence[str]) -> Series:
    """Return each group's distinct values as a series ordered by ``value``."""
    return Series.of(
        counts_df, SeriesSpec(tuple(group_cols), ("value",)), positions=False
    )


def quantile_sql(q: float, cum_count_col: str, total_col: str) -> str:
    """Return a SQL aggregate expression for the linearly interpolated quantile ``q`` of ``value``.

    ``cum_count_col`` counts the group's values at or below the row's value, and ``total_col`` counts all of them.
    """
    lower, upper = (
        f"min(IF({cum_count_col} > {round_fn}({double(q)} * ({total_col} - 1)), value, NULL))"
        for round_fn in ("floor", "ceil")
    )
    position = f"{double(q)} * (max({total_col}) - 1)"
    return f"({lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def describe(
    df: DataFrame,
    columns: Sequence[str],
    quantiles: Mapping[str, float],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Return counts, mean, sample stddev, min, max and the named exact quantiles per group and ``measure_name``."""
    counts_df = checkpoint(
        count_column_values(df, group_cols, columns, "measure_name", n="count(*)")
    )
    group_cols = [*group_cols, "measure_name"]
    weight = "IF(value IS NULL, 0L, n)"
    ranked = order_by_value(counts_df, group_cols).running(
        up_to=Running("sum", weight),
        total=Running("sum", weight, FRAME_ALL_ROWS),
        amount=Running("sum", "n * value", FRAME_ALL_ROWS),
    )
    sum_squares = "IF(min(value) = max(value), 0D, sum(n * pow(value - try_divide(amount, total), 2)))"
    summary_aggs = named_columns(
        n_values="max(total)",
        n_missing="sum(n) - max(total)",
        mean_value="try_divide(max(amount), max(total))",
        std_value=f"sqrt(try_divide({sum_squares}, max(total) - 1))",
        min_value="min(value)",
        **{name: quantile_sql(q, "up_to", "total") for name, q in quantiles.items()},
        max_value="max(value)",
    )
    return ranked.rows.groupBy(*group_cols).agg(*summary_aggs)
