"""Counterfactual features: model inputs recomputed with some sensor values overridden.

Each what-if query is evaluated at an *anchor* reading. The anchor's history is aggregated once; every result is
then a column expression over that summary and a map column ``overrides`` from sensor to new value.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millwatch.functions.scalars import double, named_columns, quoted, text
from millwatch.operators.asof import asof_join
from millwatch.operators.features import Feature, add_calendar_features
from millwatch.operators.gold import HISTORY_ROWS
from millwatch.operators.joins import null_safe_join, salted_join
from millwatch.operators.series import POS, FRAME_ALL_ROWS, Series, SeriesSpec
from millwatch.session import MAX_TASK_ROWS, checkpoint

_QUERIES_PER_REPLICA = 128
SCENARIO_SPEC = SeriesSpec(("circuit_id",), ("as_of", "scenario_id"))

# Aggregates over the non-overridden rows that are needed to recompute each statistic.
_REQUIRED_AGGREGATES = {
    "mean": ("count", "avg"),
    "std": ("count", "avg", "var_pop", "min", "max"),
    "min": ("min",),
    "max": ("max",),
    "lag": (),
}


def join_recent_rows(
    series: Series, queries: DataFrame, length: int, spec: SeriesSpec = SCENARIO_SPEC
) -> DataFrame:
    """Join each query to the last ``length`` rows of its series as of its timestamp; ``rows_back`` is 0 at the anchor.

    Rows are grouped into buckets of that length, so each query joins to at most two buckets.
    """
    bucketed_rows = checkpoint(
        series.rows.withColumn("_stretch", F.expr(f"{POS} div {length}"))
    )
    anchored_queries = _join_anchor_positions(
        queries, spec, bucketed_rows, series.spec.order[0], length
    )
    buckets_sql = f"explode(sequence(greatest(_anchor - {length - 1}, 0) div {length}, _anchor div {length}))"
    bucketed_queries = checkpoint(
        anchored_queries.withColumn("_stretch", F.expr(buckets_sql))
    )
    joined = salted_join(
        bucketed_queries,
        bucketed_rows,
        [*spec.keys, "_stretch"],
        _QUERIES_PER_REPLICA,
        MAX_TASK_ROWS // length + 1,
    )
    return joined.withColumn("rows_back", F.expr(f"int(_anchor - {POS})")).filter(
        f"rows_back BETWEEN 0 AND {length - 1}"
    )


def _join_anchor_positions(
    queries: DataFrame, spec: SeriesSpec, rows: DataFrame, time_col: str, length: int
) -> DataFrame:
    """Add each query's anchor position by finding its bucket and then its row. Drop queries without an anchor."""
    buckets = rows.groupBy(*spec.keys, "_stretch").agg(
        F.min(time_col).alias("_from"), F.collect_list(time_col).alias("times")
    )
    bucket_spec = SeriesSpec(spec.keys, ("_from", "_stretch"))
    joined = asof_join(
        queries, spec, buckets, bucket_spec, {"_found": "struct(_stretch, times)"}
    )
    n_earlier_sql = (
        f"size(filter(_found.times, each -> each <= {quoted(spec.order[0])}))"
    )
    anchor_sql = f"_found._stretch * {length} + {n_earlier_sql} - 1 AS _anchor"
    return joined.filter("_found IS NOT NULL").selectExpr(*queries.columns, anchor_sql)


def get_latest_complete_rows(series: Series) -> DataFrame:
    """Return each circuit's latest complete gold row and its history, with ``rows_back`` and the count ``n_newer``."""
    anchored = series.with_columns(
        {"_anchor": f"max(IF(is_complete, {POS}, NULL)) {series.over(FRAME_ALL_ROWS)}"}
    )
    anchored = anchored.with_columns(
        {
            "rows_back": f"int(_anchor - {POS})",
            "n_newer": f"{series.length()} - 1 - _anchor",
        }
    )
    history = anchored.padded.filter(f"rows_back BETWEEN 0 AND {HISTORY_ROWS}")
    if not series.n_pieces:
        return history
    history = checkpoint(history)
    latest_anchors = history.groupBy(*series.spec.keys).agg(
        *named_columns(_anchor="max(_anchor)")
    )
    return null_safe_join(
        history, latest_anchors, latest_anchors.columns, "left_semi", series.n_blocks
    )


def _non_overridden_agg_column(feature: Feature, aggregate: str) -> str:
    return quoted(f"_{feature.column}_{aggregate}_{feature.rows}")


def _anchor_feature_sql(feature: Feature) -> str:
    """Return the SQL aggregate that computes a feature at the anchor from its history."""
    if feature.stat == "lag":
        return f"max(IF(rows_back = {feature.rows}, {quoted(feature.column)}, NULL))"
    value = f"IF(rows_back < {feature.rows}, {quoted(feature.column)}, NULL)"
    if feature.stat == "std":
        return f"IF(min({value}) < max({value}), stddev({value}), 0D)"
    return f"{feature.stat}({value})"


def summarise_history(
    history: DataFrame,
    keys: Sequence[str],
    measures: Iterable[str],
    features: Iterable[Feature],
    held: str = "1",
) -> DataFrame:
    """Aggregate each anchor's history into one row with its id, timestamp, measures and features.

    The row also includes the partial aggregates that :func:`exact_inputs` needs. ``held`` is a SQL expression for
    the number of trailing rows that an override replaces; ``n_held`` caps it at the number of rows available.
    """
    columns = {
        name: f"max(IF(rows_back = 0, {name}, NULL))"
        for name in map(quoted, ("reading_id", "ts", *measures))
    }
    columns["n_held"] = f"least(max({held}), max({POS}) + 1)"
    for feature in features:
        columns[quoted(feature.name)] = _anchor_feature_sql(feature)
        value = f"IF(rows_back >= {held} AND rows_back < {feature.rows}, {quoted(feature.column)}, NULL)"
        columns |= {
            _non_overridden_agg_column(feature, name): f"{name}({value})"
            for name in _REQUIRED_AGGREGATES[feature.stat]
        }
    summary_sql = f"struct({', '.join(f'{sql} AS {name}' for name, sql in columns.items())}) AS summary"
    return add_calendar_features(
        history.groupBy(*keys).agg(F.expr(summary_sql)).select(*keys, "summary.*")
    )


def _override_value_sql(name: str) -> str:
    return f"overrides[{text(name)}]"


def quick_inputs(
    names: Iterable[str],
    current: Callable[[str], str] = quoted,
    override: Callable[[str], str] = _override_value_sql,
) -> dict[str, str]:
    """Return SQL that approximates each feature under ``overrides`` without reading any history.

    Means weight the new value as one row of the window, and min and max extend to include it. Other statistics
    and null features are unchanged. A directly overridden feature takes the override value. ``current`` and
    ``override`` map a name to the SQL for its current and new value.
    """
    inputs = {}
    for name in names:
        feature = Feature.parse(name)
        value = current(name)
        if feature and feature.stat in ("mean", "min", "max"):
            new_value = override(feature.column)
            adjusted = {
                "mean": f"{double(1 - 1 / feature.rows)} * {value} + {new_value} / {double(feature.rows)}",
                "min": f"IF({new_value} < {value}, {new_value}, NULL)",
                "max": f"IF({new_value} > {value}, {new_value}, NULL)",
            }[feature.stat]
            value = f"coalesce({adjusted}, {value})"
        inputs[name] = f"coalesce({override(name)}, {value})"
    return inputs


def exact_inputs(names: Iterable[str]) -> dict[str, str]:
    """Return SQL that recomputes each feature with ``overrides`` applied to the last ``n_held`` rows.

    The expressions are evaluated on the output of :func:`summarise_history`.
    """
    inputs = {}
    for name in names:
        feature = Feature.parse(name)
        if feature is None:
            inputs[name] = f"coalesce({_override_value_sql(name)}, {quoted(name)})"
            continue
        new_value = _override_value_sql(feature.column)
        n_overridden = f"least(n_held, {feature.rows})"
        n, mean, variance, min_value, max_value = (
            _non_overridden_agg_column(feature, agg)
            for agg in _REQUIRED_AGGREGATES["std"]
        )
        weight = f"{n_overridden} / ({n} + {n_overridden})"
        stddev = f"sqrt({n} * ({variance} + pow({new_value} - {mean}, 2) * {weight}) / ({n} + {n_overridden} - 1))"
        recomputed = {
            "mean": f"coalesce({mean} + ({new_value} - {mean}) * {weight}, {new_value})",
            "std": f"IF({new_value} <> {min_value} OR {new_value} <> {max_value}, {stddev}, 0D)",
            "min": f"least({min_value}, {new_value})",
            "max": f"greatest({max_value}, {new_value})",
            "lag": f"IF(n_held > {feature.rows}, {new_value}, {quoted(name)})",
        }[feature.stat]
        is_unchanged = f"{new_value} IS NULL OR (n_held = 1 AND {new_value} = {quoted(feature.column)})"
        inputs[name] = f"IF({is_unchanged}, {quoted(name)}, {recomputed})"
    return inputs
