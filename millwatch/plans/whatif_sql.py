"""The what-if jobs in DuckDB SQL. Exact predictions recompute features from the overridden history."""

from millwatch.columns import (
    AMINA_COL,
    DENSITY_COL,
    IRON_COL,
    KEY_SENSORS,
    PH_COL,
    SENSORS,
    TARGETS,
)
from millwatch.plans.common_sql import (
    GOLD_CELLS,
    WINDOW_LENGTHS,
    MODELS,
    SERIES,
    each,
    unpivot_sql,
    query,
    scoring_ctes,
)
from millwatch.plans.scoring_sql import (
    endpoint_request_ctes,
    entries,
    is_numeric_object_sql,
)

_GOLD_CTES = f"{SERIES},{MODELS},{GOLD_CELLS}"
_UNNEST_TARGETS = f"unnest([{each("'#'", TARGETS)}]) AS target_name"

_STATES = """
states AS MATERIALIZED (
    SELECT * FROM (SELECT *, count(*) OVER (PARTITION BY circuit_id) - i AS n_newer FROM series) WHERE is_complete
    QUALIFY i = max(i) OVER (PARTITION BY circuit_id))"""

_ANCHORS = f"""
anchors AS MATERIALIZED (
    SELECT q.*, reading_id, i FROM scenarios q JOIN series s ON s.circuit_id = q.circuit_id AND ts <= as_of
    QUALIFY i = max(i) OVER (PARTITION BY scenario_id)),
overridden AS MATERIALIZED (
    SELECT * FROM (SELECT scenario_id AS q, unnest(overrides, recursive := true) FROM scenarios)
    WHERE sensor IN ({each("'#'", SENSORS)}))"""

_PARSED_FEATURES = """
parsed AS MATERIALIZED (
    SELECT feature, part.stem, part.stat, try_cast(part.length AS BIGINT) AS length
    FROM (SELECT DISTINCT feature,
                 regexp_extract(feature, '^(.*)_(mean|std|min|max|lag)_([0-9]+)$', ['stem', 'stat', 'length']) AS part
          FROM nodes))"""

_NAIVE_VALUE_EXPR = """coalesce(own.new_value, CASE WHEN value IS NULL OR source.new_value IS NULL OR length = 0 THEN value
    WHEN stat = 'mean' THEN (1 - 1 / length) * value + source.new_value / length
    WHEN stat = 'min' THEN least(value, source.new_value) WHEN stat = 'max' THEN greatest(value, source.new_value)
    ELSE value END)"""

_NAIVE_CELLS = f"""
    SELECT b.q, 'naive', feature, {_NAIVE_VALUE_EXPR} FROM base_cells b JOIN parsed USING (feature)
    LEFT JOIN overridden own ON own.q = b.q AND own.sensor = feature
    LEFT JOIN overridden source ON source.q = b.q AND source.sensor = stem"""

_EXACT_CELLS = """
    SELECT b.q, 'exact', b.feature, CASE WHEN r.q IS NULL THEN coalesce(own.new_value, b.value) ELSE r.value END
    FROM base_cells b LEFT JOIN overridden own ON own.q = b.q AND own.sensor = b.feature
    LEFT JOIN (
        SELECT q, feature, CASE stat WHEN 'min' THEN min(x) WHEN 'max' THEN max(x)
                           WHEN 'std' THEN coalesce(stddev_samp(x), 0) ELSE favg(x) END AS value
        FROM (SELECT a.q, feature, stat, CASE WHEN c.i > a.i - held THEN new_value ELSE c.value END AS x
              FROM (SELECT *, unnest(CASE stat WHEN 'lag' THEN [i - length] ELSE range(i - length + 1, i + 1) END) AS j
                    FROM (SELECT DISTINCT q, circuit_id, i, held FROM questions)
                    JOIN overridden USING (q) JOIN parsed ON stem = sensor) a
              JOIN sensor_cells c ON c.circuit_id = a.circuit_id AND c.sensor = a.sensor AND c.i = a.j)
        GROUP BY q, feature, stat) r ON r.q = b.q AND r.feature = b.feature"""

_GOLD_BASE_CELLS = "SELECT DISTINCT q, feature, value FROM questions JOIN gold_cells USING (reading_id)"


def _counterfactual_ctes(
    scenarios_sql: str, *variants: str, base: str = _GOLD_BASE_CELLS
) -> str:
    """Build CTEs ending in ``answers``: baseline and variant predictions per scenario, keyed by ``q`` like ``overridden``."""
    scoring_rows_sql = (
        "SELECT *, unnest(['baseline', 'naive', 'exact']) AS variant FROM questions"
    )
    return f"""{_PARSED_FEATURES},
    questions AS MATERIALIZED ({scenarios_sql}),
    base_cells AS MATERIALIZED ({base}),
    variant_cells AS MATERIALIZED (
        {" UNION ALL ".join(["SELECT q, 'baseline' AS variant, feature, value FROM base_cells", *variants])}),
    {scoring_ctes(scoring_rows_sql, "variant_cells", "q, variant")},
    answers AS (
        SELECT * FROM questions JOIN (
            SELECT q, run_id, {each("max(predicted) FILTER (variant = '#') AS #", ("baseline", "naive", "exact"))}
            FROM scores GROUP BY ALL) USING (q, run_id))"""


_NAIVE_AND_EXACT_COLUMNS = each(
    "# AS #_pred, round(# - baseline, 9) AS #_delta", ("naive", "exact")
)
_IRON_RUN_ID = f"(SELECT run_id FROM latest WHERE target_name = '{IRON_COL}') AS run_id"

CURRENT_STATE = query(
    _GOLD_CTES,
    _STATES,
    scoring_ctes(f"SELECT reading_id, {_IRON_RUN_ID} FROM states"),
    f"""SELECT circuit_id, reading_id, ts, {PH_COL}, {DENSITY_COL}, {AMINA_COL}, {IRON_COL} AS actual, predicted, n_newer
        FROM states LEFT JOIN scores USING (reading_id)""",
)

WHATIF_PH_SWEEP = query(
    _GOLD_CTES,
    _STATES,
    f"""
    steps AS MATERIALIZED (
        SELECT *, row_number() OVER () AS q, (step - 5) / 10 AS delta_ph, {PH_COL} + (step - 5) / 10 AS new_ph
        FROM (SELECT *, unnest(range(11)) AS step FROM states)),
    overridden AS (SELECT q, '{PH_COL}' AS sensor, new_ph AS new_value FROM steps)""",
    _counterfactual_ctes(
        f"SELECT *, 1 AS held, {_IRON_RUN_ID} FROM steps", _NAIVE_CELLS, _EXACT_CELLS
    ),
    f"SELECT circuit_id, step, reading_id, delta_ph, new_ph, baseline, {_NAIVE_AND_EXACT_COLUMNS} FROM answers",
)

WHATIF_SETPOINT_GRID = query(
    _GOLD_CTES,
    _STATES,
    f"""
    grid AS MATERIALIZED (
        SELECT *, row_number() OVER () AS q
        FROM (SELECT *, unnest(range(30, 41)) / 20 AS best_density
              FROM (SELECT circuit_id, reading_id, unnest(range(80, 111)) / 10 AS best_ph FROM states))),
    overridden AS (
        SELECT q, unnest(['{PH_COL}', '{DENSITY_COL}']) AS sensor, unnest([best_ph, best_density]) AS new_value FROM grid)""",
    _counterfactual_ctes(
        f"SELECT * FROM (SELECT *, {_UNNEST_TARGETS} FROM grid) JOIN production USING (target_name)",
        _NAIVE_CELLS,
    ),
    f"""SELECT circuit_id, target_name, reading_id, round(a.baseline, 9) AS baseline, best_ph, best_density,
               round(naive, 9) AS best_pred, best_pred - round(a.baseline, 9) AS delta
        FROM answers a QUALIFY row_number() OVER (
            PARTITION BY circuit_id, target_name
            ORDER BY CASE target_name WHEN '{IRON_COL}' THEN -best_pred ELSE best_pred END, best_ph, best_density) = 1""",
)

RECENT_WINDOW = query(
    SERIES,
    _ANCHORS,
    f"""SELECT scenario_id, a.i - s.i AS rows_back, s.reading_id, ts, {each("#", KEY_SENSORS)}
        FROM anchors a JOIN series s ON s.circuit_id = a.circuit_id AND s.i BETWEEN a.i - 539 AND a.i""",
)

WHATIF_FEATURE_OVERRIDES = query(
    SERIES,
    _ANCHORS,
    f"""
    replayed AS (
        SELECT a.*, value, CASE WHEN c.i = a.i THEN new_value ELSE value END AS x
        FROM (SELECT *, unnest([{each("#", WINDOW_LENGTHS)}]) AS window_rows FROM anchors JOIN overridden ON q = scenario_id) a
        JOIN ({unpivot_sql("series", "circuit_id, i", SENSORS, "sensor")}) c
             ON c.circuit_id = a.circuit_id AND c.sensor = a.sensor AND c.i > a.i - window_rows AND c.i <= a.i)""",
    """SELECT scenario_id, sensor, window_rows, reading_id,
              (1 - 1 / window_rows) * favg(value) + new_value / window_rows AS naive_mean,
              coalesce(stddev_samp(value), 0) AS naive_std,
              CASE WHEN count(value) > 0 THEN least(min(value), new_value) END AS naive_min,
              CASE WHEN count(value) > 0 THEN greatest(max(value), new_value) END AS naive_max,
              favg(x) AS exact_mean, coalesce(stddev_samp(x), 0) AS exact_std, min(x) AS exact_min, max(x) AS exact_max
       FROM replayed GROUP BY scenario_id, sensor, window_rows, reading_id, new_value""",
)


def _scenarios_sql(hold_rows_expr: str) -> str:
    return f"SELECT *, scenario_id AS q, {hold_rows_expr} AS held FROM anchors JOIN production USING (target_name)"


WHATIF_SCENARIOS = query(
    _GOLD_CTES,
    _ANCHORS,
    _counterfactual_ctes(_scenarios_sql("1"), _NAIVE_CELLS, _EXACT_CELLS),
    f"""SELECT scenario_id, CASE WHEN s.target_name NOT IN (SELECT target_name FROM production) THEN 'no_model'
                                 WHEN reading_id IS NULL THEN 'no_reading' ELSE 'ok' END AS status,
               reading_id, baseline, {_NAIVE_AND_EXACT_COLUMNS}
        FROM scenarios s LEFT JOIN answers USING (scenario_id)""",
)

WHATIF_SUSTAINED = query(
    _GOLD_CTES,
    _ANCHORS,
    _counterfactual_ctes(
        _scenarios_sql("greatest(coalesce(hold_rows, 90), 1)"), _EXACT_CELLS
    ),
    """SELECT scenario_id, reading_id, least(held, i) AS n_held, baseline, exact AS counterfactual,
              round(exact - baseline, 9) AS delta FROM answers""",
)

_COMPLETE_ROWS = f"""
    SELECT * FROM (SELECT reading_id, circuit_id, i, reading_id AS q, 1 AS held, {_UNNEST_TARGETS}
                   FROM series WHERE is_complete) JOIN production USING (target_name)"""

WHATIF_AMINA_HISTORY = query(
    _GOLD_CTES,
    f"overridden AS (SELECT reading_id AS q, '{AMINA_COL}' AS sensor, 1.1::DOUBLE * {AMINA_COL} AS new_value FROM series)",
    _counterfactual_ctes(_COMPLETE_ROWS, _EXACT_CELLS),
    """SELECT circuit_id, target_name, count(*) AS n_rows, count(*) FILTER (delta > 0) AS n_raised,
              count(*) FILTER (delta < 0) AS n_lowered, avg(delta) AS mean_delta, min(delta) AS min_delta,
              max(delta) AS max_delta
       FROM (SELECT *, round(exact - baseline, 9) AS delta FROM answers) GROUP BY ALL""",
)

WHATIF_QUICK_RULE_ERROR = query(
    _GOLD_CTES,
    f"overridden AS (SELECT reading_id AS q, '{PH_COL}' AS sensor, {PH_COL} + 0.5 AS new_value FROM series)",
    _counterfactual_ctes(_COMPLETE_ROWS, _NAIVE_CELLS, _EXACT_CELLS),
    """SELECT circuit_id, target_name, count(*) AS n_rows, count(*) FILTER (a <> b) AS n_differing,
              avg(a) AS mean_quick_delta, avg(b) AS mean_exact_delta, avg(abs(a - b)) AS mean_error,
              max(abs(a - b)) AS max_error
       FROM (SELECT *, round(naive - baseline, 9) AS a, round(exact - baseline, 9) AS b FROM answers) GROUP BY ALL""",
)

WHATIF_REQUESTS = query(
    endpoint_request_ctes("whatif"),
    f"""
    valid AS MATERIALIZED (
        SELECT * FROM (
            SELECT request_id AS q, doc ->> '$.target' AS target_name, doc -> '$.current_features' AS sent,
                   doc -> '$.overrides' AS changes
            FROM calls WHERE json_type(doc, '$.target') = 'VARCHAR')
        LEFT JOIN signatures USING (target_name)
        WHERE {is_numeric_object_sql("sent")} AND {is_numeric_object_sql("changes")}),
    overridden AS MATERIALIZED (
        SELECT q, feature AS sensor, value AS new_value FROM (SELECT q, sent, {entries("changes")} FROM valid)
        WHERE list_contains(json_keys(sent), feature))""",
    _counterfactual_ctes(
        "SELECT q, target_name, run_id FROM valid WHERE list_has_all(json_keys(sent), signature)",
        _NAIVE_CELLS,
        base=f"SELECT q, {entries('sent')} FROM valid",
    ),
    """SELECT request_id, CASE WHEN v.q IS NULL THEN 'invalid' WHEN v.run_id IS NULL THEN 'no_model'
                               WHEN a.q IS NULL THEN 'missing_feature' ELSE 'ok' END AS status,
              a.target_name, baseline, naive AS counterfactual, round(naive - baseline, 9) AS delta
       FROM calls LEFT JOIN valid v ON v.q = request_id LEFT JOIN answers a ON a.q = request_id""",
)
