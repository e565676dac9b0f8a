"""Shared DuckDB SQL fragments for the jobs, each made up of one or more common table expressions (CTEs).

The SQL favours readability over performance: one window per series, row-by-row recursion, and pairwise joins where
a definition is pairwise. It is implemented independently of the Spark jobs that it validates.
"""

from __future__ import annotations

from collections.abc import Iterable

from millwatch.columns import (
    INPUTS,
    IRON_COL,
    KEY_SENSORS,
    MEASURES,
    PREDICTED_COLUMNS,
    SENSORS,
    SILICA_COL,
    TARGETS,
)

WINDOW_LENGTHS = (30, 180, 540)


def query(*parts: str) -> str:
    """Build a query from deduplicated CTE fragments followed by a final statement."""
    return f"WITH RECURSIVE {','.join(dict.fromkeys(parts[:-1]))}\n{parts[-1]}"


def each(template: str, names: Iterable, separator: str = ", ") -> str:
    """Render a SQL template once per name, substituting the name for ``#``, and join the results."""
    return separator.join(template.replace("#", str(name)) for name in names)


def aliased_select_list(columns: dict[str, str]) -> str:
    """Build a select list from a mapping of aliases to SQL expressions."""
    return ", ".join(f"{sql} AS {name}" for name, sql in columns.items())


def clean_table_sql(table: str, double_columns: Iterable[str]) -> str:
    """Build a query that replaces non-finite numbers with null and deduplicates the rows."""
    return f"SELECT DISTINCT * REPLACE ({each('CASE WHEN isfinite(#) THEN # END AS #', double_columns)}) FROM {table}"


def unpivot_sql(
    table: str, id_columns: str, columns: Iterable[str], variable_column: str
) -> str:
    """Build a query that unpivots ``columns`` to long format, keeping nulls."""
    return each(
        f"SELECT {id_columns}, '#' AS {variable_column}, #::DOUBLE AS value FROM {table}",
        columns,
        " UNION ALL ",
    )


def temporal_split_sql(table: str, partition: str = "") -> str:
    """Build a query that adds each row's chronological ``position`` and train/val/test ``split``."""
    return f"""
    SELECT *, CASE WHEN position < round_even(n * 0.7::DOUBLE, 0) THEN 'train'
                   WHEN position < round_even(n * 0.85::DOUBLE, 0) THEN 'val' ELSE 'test' END AS split
    FROM (SELECT *, row_number() OVER ({partition} ORDER BY ts, reading_id) - 1 AS position,
                 count(*) OVER ({partition}) AS n FROM {table})"""


def series_cte(table: str) -> str:
    """Build the ``series`` CTE: timestamped readings with a per-circuit row number ``i`` and lag-based flags."""
    has_sensors = each("# IS NOT NULL", SENSORS, " AND ")
    return f"""
series AS MATERIALIZED (
    SELECT *, row_number() OVER w AS i,
           (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS interval_s,
           coalesce(row_number() OVER w = 1 OR {each("abs(# - lag(#) OVER w) > 1e-9", TARGETS, " OR ")}, false)
               AS is_fresh,
           coalesce({each("# IS NOT NULL", INPUTS, " AND ")}
                    AND {each(f"lag({has_sensors}, #) OVER w", WINDOW_LENGTHS, " AND ")}, false) AS is_complete,
           {each("# IS NOT NULL", TARGETS, " AND ")} AS has_targets
    FROM {table} WHERE ts IS NOT NULL
    WINDOW w AS (PARTITION BY circuit_id ORDER BY ts, reading_id))"""


READINGS = (
    f"\nreadings AS MATERIALIZED ({clean_table_sql('sensor_readings', MEASURES)})"
)
ASSAYS = f"\nassays AS ({clean_table_sql('lab_assays', TARGETS)})"
PREDICTIONS = f"\npredictions AS ({clean_table_sql('prediction_log', (*PREDICTED_COLUMNS.values(), 'latency_ms', *KEY_SENSORS))})"
SERIES = f"{READINGS},{series_cte('readings')}"
SPLIT_ROWS = f"\nsplit_rows AS MATERIALIZED ({temporal_split_sql('series')})"
FRESH_ROWS = f"""
fresh_rows AS MATERIALIZED (
    SELECT * FROM ({temporal_split_sql("(SELECT * FROM series WHERE is_fresh)")}) WHERE is_complete AND has_targets)"""

LABELLED = f"""{PREDICTIONS},{ASSAYS},
labelled AS MATERIALIZED (
    SELECT p.*, a.assay_id, a.{IRON_COL} AS actual_pct_iron, a.{SILICA_COL} AS actual_pct_silica
    FROM predictions p LEFT JOIN assays a ON a.circuit_id = p.circuit_id
         AND a.sampled_at <= p.prediction_time AND a.sampled_at > p.prediction_time - INTERVAL 1 HOUR
    QUALIFY row_number() OVER (
        PARTITION BY prediction_id ORDER BY a.sampled_at DESC, a.reported_at DESC, a.assay_id DESC) = 1)"""

CALENDAR_FEATURES = {
    "hour_of_day": "hour(ts)",
    "day_of_week": "(isodow(ts) - 1)",
    "is_weekend": "(isodow(ts) >= 6)::INT",
}


def rolling_feature_exprs(column: str, window: str) -> dict[str, str]:
    """Return a column's rolling and lag expressions keyed by name suffix, given the window's partition and order."""
    features = {}
    for length in WINDOW_LENGTHS:
        over = f"({column}) OVER ({window} ROWS {length - 1} PRECEDING)"
        features |= {
            f"mean_{length}": f"avg{over}",
            f"std_{length}": f"CASE WHEN min{over} < max{over} THEN stddev_samp{over} ELSE 0 END",
            f"min_{length}": f"min{over}",
            f"max_{length}": f"max{over}",
        }
    return features | {
        f"lag_{length}": f"lag({column}, {length}) OVER ({window})"
        for length in WINDOW_LENGTHS
    }


def rolling_columns(
    columns: Iterable[str],
    window: str = "PARTITION BY circuit_id ORDER BY ts, reading_id",
) -> str:
    """Build the select list of rolling and lag features for the given columns."""
    return ", ".join(
        each(f"{sql} AS #_{suffix}", columns)
        for suffix, sql in rolling_feature_exprs("#", window).items()
    )


def control_limits_ctes(
    points_sql: str,
    keys: str,
    order_by: str,
    baseline: str = "seen <= greatest(100, n_values // 5)",
) -> str:
    """Build the ``numbered`` (row number ``t`` per series) and ``limits`` CTEs from a query with a ``value`` column."""
    return f"""
numbered AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY {keys}) AS track, row_number() OVER w AS t, count(value) OVER w AS seen,
           count(value) OVER (PARTITION BY {keys}) AS n_values, count(*) OVER (PARTITION BY {keys}) AS n_rows
    FROM ({points_sql}) WINDOW w AS (PARTITION BY {keys} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING)),
limits AS MATERIALIZED (
    SELECT track, count(value) AS n_baseline, round(favg(value), 9) AS center, round(stddev_samp(value), 9) AS sigma
    FROM numbered WHERE {baseline} GROUP BY track HAVING count(value) >= 2)"""


DEFAULT_SETTINGS = (
    "1.0::DOUBLE AS shift, 4.0::DOUBLE AS h, 0.2::DOUBLE AS weight, 3.0::DOUBLE AS span"
)


def _western_electric_rule_sql(min_points: int, rows: int, sigmas: int) -> str:
    over = f"OVER (PARTITION BY track ORDER BY t ROWS {rows - 1} PRECEDING)"
    above = f"value > center + {sigmas} * sigma"
    below = f"value < center - {sigmas} * sigma"
    return f"(t >= {rows} AND greatest(count(*) FILTER ({above}) {over}, count(*) FILTER ({below}) {over}) >= {min_points})"


def control_chart_ctes(settings: str = DEFAULT_SETTINGS, rows: str = "numbered") -> str:
    """Build the ``charts`` CTE: Shewhart, CUSUM and EWMA charts per fitted series, using row-by-row recursion."""
    return f"""
steps AS MATERIALIZED (SELECT *, {settings} FROM {rows} JOIN limits USING (track)),
sums(track, t, cu, cl, drift) AS (
    SELECT track, 0::BIGINT, 0::DOUBLE, 0::DOUBLE, 0::DOUBLE FROM limits
    UNION ALL
    SELECT s.track, s.t, greatest(0, p.cu + (value - center - shift * sigma / 2)),
           greatest(0, p.cl + (center - value - shift * sigma / 2)), weight * (value - center) + (1 - weight) * p.drift
    FROM sums p JOIN steps s ON s.track = p.track AND s.t = p.t + 1),
charts AS MATERIALIZED (
    SELECT *, rule_1 OR rule_2 OR rule_3 OR rule_4 AS any_violation, signal_up OR signal_down AS cusum_signal,
           center - reach AS lcl, center + reach AS ucl,
           coalesce(z > center + reach OR z < center - reach, false) AS ewma_signal
    FROM (SELECT *, {_western_electric_rule_sql(1, 1, 3)} AS rule_1, {_western_electric_rule_sql(2, 3, 2)} AS rule_2, {_western_electric_rule_sql(4, 5, 1)} AS rule_3,
                 {_western_electric_rule_sql(8, 8, 0)} AS rule_4, cu > h * sigma AS signal_up, cl > h * sigma AS signal_down,
                 center + drift AS z, span * sigma * sqrt(weight / (2 - weight) * (1 - pow(1 - weight, 2 * t))) AS reach
          FROM steps JOIN sums USING (track, t)))"""


ALL_CHART_COLUMNS = (
    "rule_1, rule_2, rule_3, rule_4, cu, cl, cusum_signal, z, ewma_signal"
)


def drift_test_ctes(values_sql: str) -> str:
    """Build the ``bins`` and ``drifts`` CTEs from a query with a group key struct ``g``, ``is_ref`` and ``value``."""
    return f"""
sides AS MATERIALIZED (SELECT * FROM ({values_sql}) WHERE value IS NOT NULL),
sizes AS MATERIALIZED (
    SELECT g, count(*) FILTER (is_ref) AS n_ref, count(*) FILTER (NOT is_ref) AS n_cur,
           avg(value) FILTER (is_ref) AS ref_mean, avg(value) FILTER (NOT is_ref) AS cur_mean,
           stddev_pop(value) FILTER (is_ref) AS ref_std,
           list_sort(list_distinct([round(q, 9) FOR q IN
               quantile_cont(value, [{each("#", (n / 10 for n in range(11)))}]::DOUBLE[]) FILTER (is_ref)])) AS edges
    FROM sides GROUP BY g HAVING n_ref >= 10 AND n_cur >= 10),
gaps AS (
    SELECT g, max(gap) AS ks_stat, coalesce(sum(gap * step), 0) AS distance
    FROM (SELECT g, abs(count(*) FILTER (is_ref) OVER w / n_ref - count(*) FILTER (NOT is_ref) OVER w / n_cur) AS gap,
                 lead(value) OVER w - value AS step
          FROM sides JOIN sizes USING (g) WINDOW w AS (PARTITION BY g ORDER BY value))
    GROUP BY g),
bin_counts AS (
    SELECT g, bin - 1 AS bin, edges[bin] AS lower_edge, edges[bin + 1] AS upper_edge,
           count(*) FILTER (inside AND is_ref) AS n_ref, count(*) FILTER (inside AND NOT is_ref) AS n_cur
    FROM (SELECT *, value >= edges[bin] AND (value < edges[bin + 1] OR value = edges[-1] AND bin = len(edges) - 1)
                    AS inside
          FROM (SELECT g, edges, unnest(range(1, len(edges))) AS bin FROM sizes WHERE len(edges) >= 3)
          JOIN sides USING (g))
    GROUP BY ALL),
bins AS MATERIALIZED (
    SELECT *, (cur_share - ref_share) * ln(cur_share / ref_share) AS contribution
    FROM (SELECT *, (n_ref + 1) / sum(n_ref + 1) OVER (PARTITION BY g) AS ref_share,
                 (n_cur + 1) / sum(n_cur + 1) OVER (PARTITION BY g) AS cur_share FROM bin_counts)),
drifts AS MATERIALIZED (
    SELECT *, ks_p < 0.05 OR psi > 0.25 AS drift,
           CASE WHEN psi < 0.1 THEN 'none' WHEN psi > 0.25 THEN 'significant' ELSE 'moderate' END AS band
    FROM (SELECT *, CASE WHEN x < 0.1 THEN 1 ELSE
                    round(2 * list_sum([pow(-1, k - 1) * exp(-2 * k * k * x * x) FOR k IN range(1, 101)]), 9) END
                        AS ks_p
          FROM (SELECT *, ks_stat * sqrt(n_ref::DOUBLE * n_cur / (n_ref + n_cur)) AS x,
                       coalesce((SELECT sum(contribution) FROM bins WHERE bins.g = sizes.g), 0) AS psi
                FROM sizes JOIN gaps USING (g))))"""


DRIFT_COLUMNS = "n_ref, n_cur, ks_stat, ks_p, psi, drift"

MODELS = """
tree_counts AS (SELECT run_id, count(*) AS n_trees FROM model_trees GROUP BY run_id),
current_aliases AS (
    SELECT * FROM model_aliases
    QUALIFY row_number() OVER (PARTITION BY target_name, alias_name ORDER BY set_at DESC, change_id DESC) = 1),
aliased AS (SELECT target_name, alias_name, run_id FROM current_aliases JOIN tree_counts USING (run_id)),
production AS (SELECT target_name, run_id FROM aliased WHERE alias_name = 'production'),
latest AS (
    SELECT target_name, run_id, experiment, started_at, n_trees FROM model_runs JOIN tree_counts USING (run_id)
    WHERE target_name IS NOT NULL AND experiment IN ('baseline_fresh', 'baseline')
    QUALIFY row_number() OVER (
        PARTITION BY target_name ORDER BY experiment = 'baseline_fresh' DESC, started_at DESC, run_id DESC) = 1),
nodes AS MATERIALIZED (
    SELECT run_id, tree_id, generate_subscripts(nodes, 1) - 1 AS node, unnest(nodes, recursive := true)
    FROM model_trees)"""

_LONG_FORMAT_ROLLING_EXPRS = rolling_feature_exprs(
    "value", "PARTITION BY circuit_id, sensor ORDER BY i"
)
GOLD_CELLS = f"""
sensor_cells AS MATERIALIZED (
    SELECT * FROM ({unpivot_sql("series", "reading_id, circuit_id, i", SENSORS, "sensor")})
    WHERE EXISTS (SELECT 1 FROM nodes WHERE starts_with(feature, sensor))),
gold_cells AS MATERIALIZED (
    SELECT * FROM (
        SELECT reading_id, sensor || '_' || unnest([{each("'#'", _LONG_FORMAT_ROLLING_EXPRS)}]) AS feature, unnest(cells) AS value
        FROM (SELECT reading_id, sensor, [{", ".join(_LONG_FORMAT_ROLLING_EXPRS.values())}] AS cells FROM sensor_cells)
        UNION ALL {unpivot_sql("series", "reading_id", INPUTS, "feature")}
        UNION ALL {unpivot_sql(f"(SELECT *, {aliased_select_list(CALENDAR_FEATURES)} FROM series)", "reading_id", CALENDAR_FEATURES, "feature")})
    WHERE feature IN (SELECT feature FROM nodes))"""


def scoring_ctes(
    requests_sql: str, feature_table: str = "gold_cells", keys: str = "reading_id"
) -> str:
    """Build the ``leaves`` and ``scores`` CTEs by evaluating every tree of a request's ``run_id`` on its features."""
    join_condition = each("c.# IS NOT DISTINCT FROM w.#", keys.split(", "), " AND ")
    return f"""
walk AS (
    SELECT DISTINCT {keys}, run_id, tree_id, 0 AS node FROM ({requests_sql}) JOIN model_trees USING (run_id)
    UNION ALL
    SELECT {each("w.#", keys.split(", "))}, w.run_id, w.tree_id,
           CASE WHEN coalesce(c.value <= n.threshold, n.missing_left) THEN n.left_node ELSE n.right_node END
    FROM walk w JOIN nodes n ON n.tree_id = w.tree_id AND n.node = w.node AND n.feature IS NOT NULL
    LEFT JOIN {feature_table} c ON {join_condition} AND c.feature = n.feature),
leaves AS (
    SELECT {keys}, run_id, tree_id, leaf_value FROM walk JOIN nodes USING (run_id, tree_id, node)
    WHERE feature IS NULL),
scores AS MATERIALIZED (SELECT {keys}, run_id, fsum(leaf_value) AS predicted FROM leaves GROUP BY ALL)"""


def error_metrics(
    actual: str = "actual", predicted: str = "predicted"
) -> dict[str, str]:
    """Return aggregate expressions for RMSE, MAE and R2, keyed by metric name."""
    mse = f"avg(pow({actual} - {predicted}, 2))"
    return {
        "rmse": f"sqrt({mse})",
        "mae": f"avg(abs({actual} - {predicted}))",
        "r2": f"CASE WHEN min({actual}) < max({actual}) THEN 1 - {mse} / var_pop({actual}) END",
    }
