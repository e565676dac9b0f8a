"""DuckDB SQL reference implementations of the control chart jobs."""

from millwatch.columns import KEY_SENSORS, MEASURES, PH_COL, SENSORS
from millwatch.plans.common_sql import (
    ALL_CHART_COLUMNS,
    PREDICTIONS,
    SERIES,
    control_chart_ctes,
    each,
    control_limits_ctes,
    unpivot_sql,
    query,
)
from millwatch.plans.ingest_sql import CELLS, CSV_INFER_COLUMNS, SILVER


def _tracks(sensors: tuple[str, ...], predicate: str = "true") -> str:
    points_sql = f"SELECT * FROM ({unpivot_sql('series', 'reading_id, circuit_id, ts, i', sensors, 'sensor')}) WHERE {predicate}"
    return f"{SERIES},{control_limits_ctes(points_sql, 'circuit_id, sensor', 'i')}"


_NON_NULL_TRACKS = _tracks(SENSORS, "value IS NOT NULL")
_POINT_COLUMNS = "reading_id, sensor, circuit_id"

CONTROL_LIMITS = query(
    _NON_NULL_TRACKS,
    f"""SELECT circuit_id, sensor, n_values, n_baseline, center, sigma,
               {each("center - # * sigma AS lcl_#, center + # * sigma AS ucl_#", (1, 2, 3))}
        FROM numbered JOIN limits USING (track) WHERE t = 1""",
)

CONTROL_LIMITS_TRIMMED = query(
    _NON_NULL_TRACKS,
    """
    passes(track, n_rounds, kept) AS (
        SELECT track, 0, list(value) FROM numbered JOIN limits USING (track) WHERE t <= n_baseline GROUP BY track
        UNION ALL
        SELECT track, n_rounds + 1, inside
        FROM (SELECT *, [x FOR x IN kept IF abs(x - center) <= 3 * sigma] AS inside
              FROM (SELECT *, round(list_avg(kept), 9) AS center, round(list_stddev_samp(kept), 9) AS sigma
                    FROM passes))
        WHERE sigma > 0 AND len(inside) < len(kept))""",
    """SELECT *, center - 3 * sigma AS lcl_3, center + 3 * sigma AS ucl_3
       FROM (SELECT circuit_id, sensor, n_baseline, len(kept) AS n_kept, n_rounds,
                    round(list_avg(kept), 9) AS center, round(list_stddev_samp(kept), 9) AS sigma
             FROM passes JOIN limits USING (track) JOIN numbered USING (track) WHERE t = 1
             QUALIFY n_rounds = max(n_rounds) OVER (PARTITION BY track))""",
)

WESTERN_ELECTRIC_RULES = query(
    _tracks(KEY_SENSORS),
    control_chart_ctes(),
    f"SELECT {_POINT_COLUMNS}, value, rule_1, rule_2, rule_3, rule_4, any_violation FROM charts",
)

CUSUM_CHART = query(
    _tracks(KEY_SENSORS),
    control_chart_ctes(),
    f"SELECT {_POINT_COLUMNS}, value, cu, cl, signal_up, signal_down, cusum_signal AS signal FROM charts",
)

EWMA_CHART = query(
    _tracks(KEY_SENSORS, "value IS NOT NULL"),
    control_chart_ctes(),
    f"SELECT {_POINT_COLUMNS}, t, value, z, lcl, ucl, ewma_signal AS signal FROM charts",
)

SENSOR_SPC_SUMMARY = query(
    _NON_NULL_TRACKS,
    control_chart_ctes(),
    """SELECT circuit_id, sensor, method, count(*) AS n_points, count(*) FILTER (flag) AS n_signals,
              100 * n_signals / n_points AS signal_pct
       FROM (SELECT circuit_id, sensor, rule_1, rule_2, rule_3, rule_4, any_violation AS any_rule,
                    cusum_signal AS cusum, ewma_signal AS ewma FROM charts)
            UNPIVOT (flag FOR method IN (rule_1, rule_2, rule_3, rule_4, any_rule, cusum, ewma))
       GROUP BY circuit_id, sensor, method""",
)

SINGLE_SERIES_CHARTS = query(
    PREDICTIONS,
    control_limits_ctes(
        "SELECT *, 0 AS service, latency_ms AS value FROM predictions WHERE value IS NOT NULL",
        "service",
        "prediction_time, prediction_id",
    ),
    control_chart_ctes(),
    f"SELECT prediction_id, t, value AS latency_ms, {ALL_CHART_COLUMNS} FROM charts",
)

CHART_PARAMETER_SWEEP = query(
    SERIES,
    """
    grid AS (
        SELECT 'cusum' AS chart_type, a / 2 AS sensitivity, unnest(range(6, 13)) / 2 AS width FROM range(1, 7) r(a)
        UNION ALL SELECT 'ewma', a / 20, unnest(range(4, 9)) / 2 FROM range(1, 11) r(a))""",
    control_limits_ctes(
        f"""SELECT circuit_id, i, {PH_COL} AS value, unnest((SELECT list(grid) FROM grid), recursive := true)
            FROM series WHERE {PH_COL} IS NOT NULL""",
        "circuit_id, chart_type, sensitivity, width",
        "i",
    ),
    control_chart_ctes(
        "sensitivity AS shift, width AS h, least(sensitivity, 1) AS weight, width AS span"
    ),
    """SELECT circuit_id, chart_type, sensitivity, width,
              count(*) FILTER (flag AND t <= n_baseline) AS n_baseline_signals,
              count(*) FILTER (flag AND t > n_baseline) AS n_later_signals
       FROM (SELECT *, CASE chart_type WHEN 'cusum' THEN cusum_signal ELSE ewma_signal END AS flag FROM charts)
       GROUP BY ALL""",
)

CHART_ON_DEMAND = query(
    SERIES,
    f"""
    requests AS (
        SELECT *, measure_name IN ({each("'#'", MEASURES)}) AND chart_type IN ('shewhart', 'cusum', 'ewma') AS known
        FROM chart_requests)""",
    control_limits_ctes(
        f"""SELECT * FROM requests JOIN ({unpivot_sql("series", "circuit_id, i", MEASURES, "measure_name")})
            USING (circuit_id, measure_name) WHERE known""",
        "chart_id",
        "i",
        baseline="t <= greatest(30, n_rows * coalesce(baseline_pct, 20) // 100)",
    ),
    control_chart_ctes("""coalesce(delta_sigma, 1) AS shift, coalesce(h_sigma, 4) AS h,
           coalesce(ewma_lambda, 0.2) AS weight, coalesce(limit_width, 3) AS span"""),
    """
    answers AS (
        SELECT chart_id, count(*) AS n_points, center, sigma,
               count(*) FILTER (CASE chart_type WHEN 'cusum' THEN cusum_signal WHEN 'ewma' THEN ewma_signal
                                ELSE any_violation END) AS n_signals
        FROM charts WHERE n_baseline >= 30 GROUP BY ALL)""",
    """SELECT chart_id, CASE WHEN NOT known THEN 'unknown' WHEN n_points IS NULL THEN 'short_baseline' ELSE 'ok' END
              AS status, n_points, center, sigma, n_signals
       FROM requests LEFT JOIN answers USING (chart_id)""",
)

KNOWN_LIMIT_CHARTS = query(
    SILVER,
    f"""
    known AS MATERIALIZED ({CONTROL_LIMITS}),
    delivered AS MATERIALIZED (
        SELECT *, dense_rank() OVER (ORDER BY circuit_id, sensor) AS track,
               row_number() OVER (PARTITION BY circuit_id, sensor ORDER BY ts) AS t
        FROM ({unpivot_sql("silver", "circuit_id, ts", SENSORS, "sensor")}) WHERE value IS NOT NULL),
    limits AS (SELECT track, center, sigma FROM delivered JOIN known USING (circuit_id, sensor) WHERE t = 1)""",
    control_chart_ctes(rows="delivered"),
    """SELECT d.circuit_id, d.ts, d.sensor, d.value, center, sigma, rule_1, rule_2, rule_3, rule_4, any_violation,
              cu, cl, cusum_signal, z, ewma_signal
       FROM delivered d LEFT JOIN charts USING (track, t)""",
)

CSV_COLUMN_CHARTS = query(
    CELLS,
    f"\nnumeric AS MATERIALIZED (SELECT * FROM ({CSV_INFER_COLUMNS}) WHERE inferred_type = 'double')",
    control_limits_ctes(
        """SELECT file_id, position, column_name, line_no, as_number AS value
           FROM numeric JOIN lines USING (file_id) LEFT JOIN cells USING (file_id, line_no, position)
           WHERE line_no > 0""",
        "file_id, position",
        "line_no",
        baseline="t <= greatest(30, n_rows // 5)",
    ),
    control_chart_ctes(),
    """
    answers AS (
        SELECT track, center, sigma, count(*) FILTER (any_violation) AS n_shewhart,
               count(*) FILTER (cusum_signal) AS n_cusum, count(*) FILTER (ewma_signal) AS n_ewma
        FROM charts WHERE n_baseline >= 30 GROUP BY ALL)""",
    """SELECT file_id, position, column_name, n_rows AS n_points,
              CASE WHEN center IS NULL THEN 'short_baseline' ELSE 'ok' END AS status, answers.* EXCLUDE (track)
       FROM numbered LEFT JOIN answers USING (track) WHERE t = 1""",
)

OPERATOR_ALERTS = query(
    _NON_NULL_TRACKS,
    control_chart_ctes(),
    """
    met AS (
        SELECT *, t - row_number() OVER (PARTITION BY track, kind, direction ORDER BY t) AS run
        FROM (SELECT *, 'sudden' AS kind, 'up' AS direction FROM charts WHERE value > center + 3 * sigma
              UNION ALL SELECT *, 'sudden', 'down' FROM charts WHERE value < center - 3 * sigma
              UNION ALL SELECT *, 'slow', 'up' FROM charts WHERE signal_up
              UNION ALL SELECT *, 'slow', 'down' FROM charts WHERE signal_down))""",
    """SELECT circuit_id, sensor, kind, direction, arg_min(reading_id, t) AS first_reading_id, min(ts) AS started_at,
              max(ts) AS ended_at, count(*) AS n_points, max(t) = max(n_values) AS is_open
       FROM met GROUP BY circuit_id, sensor, kind, direction, run""",
)

REGIME_SEGMENTS = query(
    _tracks(KEY_SENSORS, "value IS NOT NULL"),
    """
    ahead AS MATERIALIZED (
        SELECT *, CASE WHEN t + 99 <= n_values THEN round(favg(value) OVER w, 9) END AS next_center,
               CASE WHEN t + 99 <= n_values THEN round(stddev_samp(value) OVER w, 9) END AS next_sigma
        FROM numbered WINDOW w AS (PARTITION BY track ORDER BY t ROWS BETWEEN CURRENT ROW AND 99 FOLLOWING)),
    walk(track, t, segment_no, age, center, sigma, cu, cl, streak) AS (
        SELECT track, 0::BIGINT, 0::BIGINT, 0, NULL::DOUBLE, NULL::DOUBLE, 0::DOUBLE, 0::DOUBLE, 180 FROM ahead
        WHERE t = 1
        UNION ALL
        SELECT track, t, number, n, c, s, up, down,
               CASE WHEN n > 100 AND greatest(up, down) > 4 * s THEN streak + 1 ELSE 0 END
        FROM (SELECT *, CASE WHEN n > 100 THEN greatest(0, cu + (value - c - s / 2)) ELSE 0 END AS up,
                     CASE WHEN n > 100 THEN greatest(0, cl + (c - value - s / 2)) ELSE 0 END AS down
              FROM (SELECT a.track, a.t, a.value, cu, cl, streak, segment_no + (streak = 180)::INT AS number,
                           CASE WHEN streak = 180 THEN 1 ELSE age + 1 END AS n,
                           CASE WHEN streak = 180 THEN next_center ELSE center END AS c,
                           CASE WHEN streak = 180 THEN next_sigma ELSE sigma END AS s
                    FROM walk w JOIN ahead a ON a.track = w.track AND a.t = w.t + 1)))""",
    """SELECT circuit_id, sensor, segment_no, arg_min(reading_id, t) AS first_reading_id, min(ts) AS started_at,
              max(ts) AS ended_at, count(*) AS n_values, center, sigma, max(streak) = 180 AS shifted
       FROM walk JOIN ahead USING (track, t) GROUP BY circuit_id, sensor, segment_no, center, sigma""",
)
