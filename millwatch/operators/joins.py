"""Skew-resistant join and reshaping helpers."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import (
    named_columns,
    quoted,
    text,
    string_array_literal,
)

MAX_BROADCAST_ROWS = 200_000

_MAX_FILTER_WORDS = 1 << 20


def broadcast_if_small(df: DataFrame, max_rows: int | None) -> DataFrame:
    """Hint a broadcast join if the row count bound ``max_rows`` is small enough, and a sort-merge join otherwise.

    Assumes narrow rows. Spark's own size estimate isn't used because it underestimates rows that contain arrays.
    """
    return (
        F.broadcast(df)
        if max_rows is not None and max_rows <= MAX_BROADCAST_ROWS
        else df.hint("merge")
    )


def null_safe_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    max_facts: int | None = None,
) -> DataFrame:
    """Join ``lookup_df`` to ``rows`` using null-safe equality, so null join keys match each other.

    ``max_facts`` is an optional upper bound on the row count of ``lookup_df``, used to decide whether to broadcast it.
    """
    key_aliases = {name: f"_fact_{index}" for index, name in enumerate(on)}
    lookup_df = broadcast_if_small(lookup_df.withColumnsRenamed(key_aliases), max_facts)
    join_condition = " AND ".join(
        f"{quoted(name)} <=> {alias}" for name, alias in key_aliases.items()
    )
    return rows.join(lookup_df, F.expr(join_condition), how).drop(*key_aliases.values())


def prefiltered_join(rows: DataFrame, selection_df: DataFrame, key: str) -> DataFrame:
    """Join wide rows to a materialised DataFrame that matches a small fraction of them, minimising the shuffle.

    If ``selection_df`` is too large to broadcast, a bounded-size Bloom filter drops most unmatched rows at the scan.
    """
    n_selected = selection_df.count()
    if (
        n_selected > MAX_BROADCAST_ROWS
        and rows.schema[key].dataType == selection_df.schema[key].dataType
    ):
        word_index = F.expr(
            f"pmod(xxhash64({quoted(key)}), {min(n_selected, _MAX_FILTER_WORDS)})"
        )
        bitmask = " | ".join(
            f"shiftleft(1L, hash({quoted(key)}, {seed}) & 63)" for seed in range(4)
        )
        bloom_filter = selection_df.groupBy(word_index.alias("_word")).agg(
            *named_columns(_bits=f"bit_or({bitmask})")
        )
        candidates_df = rows.withColumn("_word", word_index).join(
            F.broadcast(bloom_filter), "_word"
        )
        rows = candidates_df.filter(f"(({bitmask}) & ~_bits) = 0").drop(
            "_word", "_bits"
        )
    return rows.join(broadcast_if_small(selection_df, n_selected), key)


def salted_join(
    requests: DataFrame,
    data: DataFrame,
    on: Sequence[str],
    per_copy: int,
    per_task: int,
) -> DataFrame:
    """Join materialised ``requests`` to ``data``, salting hot keys to avoid skew.

    The data for each key must be bounded in size. It is replicated once per ``per_copy`` requests for that key,
    and each request joins to exactly one replica.
    """
    on, n_requests = list(on), requests.count()
    n_partitions = max(
        requests.sparkSession.sparkContext.defaultParallelism, n_requests // per_task
    )
    replica_counts = requests.groupBy(*on).agg(
        *named_columns(_copies=f"ceil(count(*) / {per_copy})")
    )
    replica_counts = broadcast_if_small(replica_counts, n_requests)
    salted_df = requests.join(replica_counts, on).withColumn(
        "_salt", F.pmod(F.xxhash64(*requests.columns), "_copies")
    )
    replicated_df = data.join(replica_counts, on).withColumn(
        "_salt", F.expr("explode(sequence(0L, _copies - 1))")
    )
    join_keys = [*on, "_salt", "_copies"]
    joined_df = salted_df.repartition(n_partitions, *join_keys).join(
        replicated_df.repartition(n_partitions, *join_keys).hint("merge"), join_keys
    )
    return joined_df.drop("_salt", "_copies")


def unpivot_cases(
    rows: DataFrame,
    keep: Iterable[str],
    label: str,
    cases: Mapping[str | int, Mapping[str, str]],
) -> DataFrame:
    """Unpivot to one row per input row and case. ``cases`` maps each ``label`` value to the SQL for each new column."""
    columns = list(next(iter(cases.values())))
    stack_args = []
    for name, case in cases.items():
        stack_args += [
            text(name) if isinstance(name, str) else str(name),
            *(case[column] for column in columns),
        ]
    stack_expr = f"stack({len(cases)}, {', '.join(stack_args)}) AS ({label}, {', '.join(columns)})"
    return rows.selectExpr(*map(quoted, keep), stack_expr)


def melt(
    rows: DataFrame, keep: Iterable[str], columns: Sequence[str], label: str
) -> DataFrame:
    """Unpivot numeric columns to one row per non-null ``value``, with the source column name in ``label``."""
    long_df = _explode_columns(rows, columns).filter("value IS NOT NULL")
    return long_df.selectExpr(
        *map(quoted, keep), _column_name_sql(columns, label), "value"
    )


def count_column_values(
    rows: DataFrame,
    group_cols: Sequence[str],
    columns: Sequence[str],
    label: str,
    **count_aggs: str,
) -> DataFrame:
    """Compute ``count_aggs`` per group, numeric column (named in ``label``) and distinct ``value``, including null."""
    counts_df = (
        _explode_columns(rows, columns)
        .groupBy(*group_cols, "_column", "value")
        .agg(*named_columns(**count_aggs))
    )
    return counts_df.selectExpr("*", _column_name_sql(columns, label)).drop("_column")


def _explode_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    explode_expr = f"posexplode(array({', '.join(f'double({quoted(name)})' for name in columns)})) AS (_column, value)"
    return rows.selectExpr(
        *(quoted(name) for name in rows.columns if name not in columns), explode_expr
    )


def _column_name_sql(columns: Sequence[str], label: str) -> str:
    return f"{string_array_literal(columns)}[_column] AS {label}"
