"""Mergeable moments: the count ``n``, the ``mean`` and the sum of squared deviations ``squares``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import named_columns

SAMPLE_STDDEV = "sqrt(try_divide(squares, n - 1))"


def with_array_moments(df: DataFrame, array_col: str) -> DataFrame:
    """Add the moments of an array column. The arrays must not contain nulls."""
    mean_sql = f"get({array_col}, 0) + try_divide(aggregate({array_col}, 0D, (total, x) -> total + (x - {array_col}[0])), n)"
    squares_sql = (
        f"aggregate({array_col}, 0D, (total, x) -> total + (x - mean) * (x - mean))"
    )
    return (
        df.withColumn("n", F.expr(f"bigint(size({array_col}))"))
        .withColumn("mean", F.expr(mean_sql))
        .withColumn("squares", F.expr(squares_sql))
    )


def merge_moments(
    partials_df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Merge each group's partial moments and compute any ``extra_aggs`` in the same aggregation.

    Values are shifted by one of the partial means, so a constant group has a standard deviation of exactly 0.
    """
    origin_sql = f"min(mean) OVER (PARTITION BY {', '.join(keys)})"
    shifted_df = (
        partials_df.filter("n > 0")
        .withColumn("_origin", F.expr(origin_sql))
        .withColumn("_gap", F.expr("mean - _origin"))
    )
    aggs = named_columns(
        n="sum(n)",
        mean="min(_origin) + sum(n * _gap) / sum(n)",
        squares="sum(squares) + greatest(sum(n * _gap * _gap) - pow(sum(n * _gap), 2) / sum(n), 0D)",
        **extra_aggs,
    )
    return shifted_df.groupBy(*keys).agg(*aggs)
