"""DuckDB SQL implementations of the scoring jobs."""

from millwatch.columns import IRON_COL, TARGETS
from millwatch.plans.common_sql import (
    ALL_CHART_COLUMNS,
    FRESH_ROWS,
    GOLD_CELLS,
    MODELS,
    SERIES,
    control_chart_ctes,
    each,
    control_limits_ctes,
    unpivot_sql,
    query,
    scoring_ctes,
)

_KEY_COLUMNS = "reading_id, circuit_id, ts"


def _residual_ctes(readings_table: str, models_table: str) -> str:
    return f"""
    jobs AS MATERIALIZED (SELECT *
                          FROM ({unpivot_sql(readings_table, _KEY_COLUMNS, TARGETS, "target_name")}) JOIN {models_table} USING (target_name)),
    {scoring_ctes("SELECT * FROM jobs")},
    residuals AS MATERIALIZED (
        SELECT {_KEY_COLUMNS}, target_name, run_id, predicted, value AS actual, round(value - predicted, 9) AS residual
        FROM jobs JOIN scores USING (reading_id, run_id))"""


SCORE_READINGS = query(
    SERIES,
    MODELS,
    GOLD_CELLS,
    _residual_ctes("series", "production"),
    "SELECT * FROM residuals",
)

_RESIDUAL_CHART_CTES = f"""{SERIES},{FRESH_ROWS},{MODELS},{GOLD_CELLS},
{_residual_ctes("(SELECT * FROM fresh_rows WHERE split = 'test')", "latest")},
{control_limits_ctes("SELECT *, residual AS value FROM residuals", "circuit_id, target_name", "ts, reading_id")},{control_chart_ctes()}"""

RESIDUAL_SPC = query(
    _RESIDUAL_CHART_CTES,
    f"SELECT {_KEY_COLUMNS}, predicted, residual, center, sigma, {ALL_CHART_COLUMNS} FROM charts WHERE target_name = '{IRON_COL}'",
)

RESIDUAL_SPC_SUMMARY = query(
    _RESIDUAL_CHART_CTES,
    """SELECT target_name, method, run_id, count(*) AS n_points, count(*) FILTER (flag) AS n_signals,
              100 * n_signals / n_points AS signal_pct, count(DISTINCT circuit_id) FILTER (flag) AS n_circuits
       FROM (SELECT target_name, run_id, circuit_id, rule_1, rule_2, rule_3, rule_4, signal_up AS cusum_up,
                    signal_down AS cusum_down, cusum_signal AS cusum, ewma_signal AS ewma FROM charts)
            UNPIVOT (flag FOR method IN (rule_1, rule_2, rule_3, rule_4, cusum_up, cusum_down, cusum, ewma))
       GROUP BY target_name, method, run_id""",
)

FALLBACK_MODEL_SWITCH = query(
    SERIES,
    MODELS,
    GOLD_CELLS,
    f"serving AS (SELECT * FROM aliased WHERE target_name = '{IRON_COL}' AND alias_name IN ('production', 'fallback'))",
    _residual_ctes("series", "(SELECT DISTINCT target_name, run_id FROM serving)"),
    control_limits_ctes(
        f"SELECT {_KEY_COLUMNS}, residual AS value FROM residuals JOIN production USING (target_name, run_id)",
        "circuit_id",
        "ts, reading_id",
    ),
    control_chart_ctes(),
    """
    persistent AS (
        SELECT track, t + 1 AS t, true AS switched
        FROM (SELECT *, t - row_number() OVER (PARTITION BY track ORDER BY t) AS run FROM charts WHERE cusum_signal)
        WHERE EXISTS (SELECT 1 FROM serving WHERE alias_name = 'fallback')
        QUALIFY ts >= min(ts) OVER (PARTITION BY track, run) + INTERVAL 2 HOUR),
    served AS (
        SELECT n.reading_id, n.circuit_id, n.ts, coalesce(cusum_signal, false) AS signal,
               CASE WHEN switched THEN 'fallback' ELSE 'production' END AS served_by
        FROM numbered n LEFT JOIN charts USING (track, t) LEFT JOIN persistent USING (track, t))""",
    f"""SELECT {_KEY_COLUMNS}, signal, served_by, run_id, predicted
        FROM served JOIN serving ON alias_name = served_by JOIN scores USING (reading_id, run_id)""",
)


def endpoint_request_ctes(endpoint: str) -> str:
    """Build the ``calls`` and ``signatures`` CTEs.

    ``calls`` holds the endpoint's deduplicated requests, with the parsed JSON body in ``doc``.
    ``signatures`` holds the signatures of the production models.
    """
    return f"""{MODELS},
    signatures AS (
        SELECT p.*, coalesce(features, []) AS signature FROM production p LEFT JOIN model_runs USING (run_id)),
    calls AS MATERIALIZED (
        SELECT DISTINCT request_id, CASE WHEN json_valid(body) THEN body END::JSON AS doc
        FROM api_requests WHERE endpoint = '{endpoint}')"""


def is_numeric_object_sql(json_expr: str) -> str:
    """Return a SQL predicate that checks whether ``json_expr`` is a JSON object with only numeric values."""
    non_numeric_types = f"[kind FOR kind IN json_type({json_expr}, '$.*') IF kind NOT IN ('BIGINT', 'UBIGINT', 'DOUBLE')]"
    return f"coalesce(json_type({json_expr}) = 'OBJECT' AND len({non_numeric_types}) = 0, false)"


def entries(json_expr: str) -> str:
    """Return a select list that unnests a JSON object of numbers into ``feature`` and ``value`` columns."""
    return f"unnest(json_keys({json_expr})) AS feature, unnest(json_extract({json_expr}, '$.*'))::DOUBLE AS value"


_PREDICT_REQUEST_CTES = f"""{endpoint_request_ctes("predict")},
feature_rows AS MATERIALIZED (
    SELECT request_id, generate_subscripts(items, 1) - 1 AS row_no, json_extract(unnest(items), '$.features') AS sent
    FROM (SELECT request_id, json_extract(doc, '$.rows[*]') AS items FROM calls)),
valid AS MATERIALIZED (
    SELECT request_id, unnest(CASE WHEN (doc ->> '$.target') <> '' THEN [doc ->> '$.target']
                              ELSE [{each("'#'", TARGETS)}] END) AS target_name
    FROM calls
    WHERE json_type(doc, '$.rows') = 'ARRAY' AND coalesce(json_type(doc, '$.target'), 'NULL') IN ('NULL', 'VARCHAR')
      AND request_id NOT IN (SELECT request_id FROM feature_rows WHERE NOT {is_numeric_object_sql("sent")})),
sent_cells AS MATERIALIZED (
    SELECT request_id, row_no, {entries("sent")} FROM feature_rows
    WHERE request_id IN (SELECT request_id FROM valid))"""

SCORE_REQUESTS = query(
    _PREDICT_REQUEST_CTES,
    """
    checked AS MATERIALIZED (
        SELECT request_id, CASE
            WHEN request_id NOT IN (SELECT request_id FROM valid) THEN 'invalid'
            WHEN request_id NOT IN (SELECT request_id FROM feature_rows) THEN 'empty'
            WHEN request_id IN (SELECT request_id FROM valid ANTI JOIN signatures USING (target_name)) THEN 'no_model'
            WHEN request_id IN (
                SELECT request_id
                FROM (SELECT request_id, unnest(signature) AS feature FROM valid JOIN signatures USING (target_name))
                ANTI JOIN sent_cells USING (request_id, feature)) THEN 'missing_feature'
            ELSE 'ok' END AS status
        FROM calls),
    jobs AS MATERIALIZED (
        SELECT request_id, row_no, target_name, run_id
        FROM checked JOIN valid USING (request_id) JOIN feature_rows USING (request_id)
        JOIN signatures USING (target_name)
        WHERE status = 'ok')""",
    scoring_ctes("SELECT * FROM jobs", "sent_cells", "request_id, row_no"),
    """SELECT request_id, row_no, target_name, status, run_id, predicted
       FROM checked LEFT JOIN (jobs JOIN scores USING (request_id, row_no, run_id)) USING (request_id)""",
)

REQUEST_SIGNATURE_AUDIT = query(
    _PREDICT_REQUEST_CTES,
    """
    owned AS MATERIALIZED (
        SELECT * FROM valid JOIN feature_rows USING (request_id) JOIN signatures USING (target_name))""",
    """SELECT target_name, feature, bool_or(list_contains(signature, feature)) AS in_signature,
              count(*) FILTER (list_contains(json_keys(sent), feature)) AS n_present, count(*) - n_present AS n_absent
       FROM (SELECT DISTINCT target_name, unnest(signature || json_keys(sent)) AS feature FROM owned)
       JOIN owned USING (target_name) GROUP BY target_name, feature""",
)
