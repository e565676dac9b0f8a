"""DuckDB reference queries for each streaming job's expected result once all input has arrived."""

from millwatch.columns import (
    INPUTS,
    IRON_COL,
    KEY_SENSORS,
    MEASURES,
    PH_COL,
    PREDICTED_COLUMNS,
    SENSORS,
    SILICA_COL,
    TARGETS,
)
from millwatch.plans.common_sql import (
    ALL_CHART_COLUMNS,
    ASSAYS,
    GOLD_CELLS,
    MODELS,
    PREDICTIONS,
    READINGS,
    SERIES,
    control_chart_ctes,
    each,
    control_limits_ctes,
    unpivot_sql,
    query,
    scoring_ctes,
    series_cte,
)
from millwatch.plans.ingest_sql import TYPED_LINES
from millwatch.plans.monitoring_sql import serving_drift_ctes

_ON_TIME_READINGS = "(SELECT * FROM readings WHERE received_at <= ts + INTERVAL 2 HOUR)"
_SUMMARY_AGGREGATES = """count(*) AS n_values, favg(value) AS mean_value, coalesce(stddev_samp(value), 0) AS std_value,
                 min(value) AS min_value, max(value) AS max_value"""

STREAM_EXPORT_INGEST = query(
    TYPED_LINES,
    f"""SELECT file_id, count(ts) AS n_accepted, count(*) - count(ts) AS n_quarantined,
               coalesce(sum({each("(# IS NULL)::INT", MEASURES, " + ")}) FILTER (ts IS NOT NULL), 0)::BIGINT
                   AS n_null_values, min(ts) AS first_ts, max(ts) AS last_ts
        FROM typed GROUP BY file_id""",
)

STREAM_LATEST_STATE = query(
    SERIES,
    f"""SELECT circuit_id, reading_id, ts, received_at, {each("#", MEASURES)}
        FROM series WHERE {each("# IS NOT NULL", INPUTS, " AND ")} QUALIFY i = max(i) OVER (PARTITION BY circuit_id)""",
)

STREAM_HOURLY_STATS = query(
    SERIES,
    f"""SELECT circuit_id, date_trunc('hour', ts) AS hour_start, sensor, {_SUMMARY_AGGREGATES}
        FROM ({unpivot_sql("series", "circuit_id, ts", SENSORS, "sensor")}) WHERE value IS NOT NULL GROUP BY ALL""",
)

STREAM_SLIDING_STATS = query(
    READINGS,
    f"""SELECT circuit_id, time_bucket(INTERVAL 10 MINUTE, ts) - back * INTERVAL 10 MINUTE AS window_start, sensor,
               {_SUMMARY_AGGREGATES}
        FROM ({unpivot_sql(_ON_TIME_READINGS, "circuit_id, ts, unnest(range(18)) AS back", KEY_SENSORS, "sensor")})
        WHERE value IS NOT NULL GROUP BY ALL""",
)

STREAM_INPUT_DRIFT = query(
    serving_drift_ctes("circuit_id, day"),
    """SELECT g.circuit_id, g.day, g.sensor, n_cur AS n_values,
              count(*) FILTER (value < edges[1] OR value > edges[-1]) AS n_outside, psi, band
       FROM drifts JOIN served USING (g) GROUP BY ALL""",
)

STREAM_CONTROL_CHARTS = query(
    READINGS,
    control_limits_ctes(
        f"SELECT reading_id, circuit_id, received_at, {PH_COL} AS value FROM readings WHERE {PH_COL} IS NOT NULL",
        "circuit_id",
        "received_at, reading_id",
        baseline="t <= 100",
    ),
    control_chart_ctes(
        rows="(SELECT * REPLACE (t - 100 AS t) FROM numbered n WHERE n.t > 100)"
    ),
    f"SELECT reading_id, circuit_id, t, value, {ALL_CHART_COLUMNS} FROM charts",
)

STREAM_FRESH_LABELS = query(
    READINGS,
    f"""
    accepted AS (
        SELECT * FROM readings WHERE ts IS NOT NULL
        QUALIFY ts = max(ts) OVER (PARTITION BY circuit_id ORDER BY received_at, reading_id)),
    fresh AS (
        SELECT *, row_number() OVER w AS i FROM accepted
        WINDOW w AS (PARTITION BY circuit_id ORDER BY received_at, reading_id)
        QUALIFY i = 1 OR {each("abs(# - lag(#) OVER w) > 1e-9", TARGETS, " OR ")})""",
    f"""SELECT reading_id, circuit_id, ts, {IRON_COL}, {SILICA_COL},
               i - lag(i, 1, 0) OVER (PARTITION BY circuit_id ORDER BY i) - 1 AS n_filled_before FROM fresh""",
)

STREAM_LABEL_JOIN = query(
    PREDICTIONS,
    ASSAYS,
    f"""SELECT prediction_id, assay_id, circuit_id, prediction_time, model_version,
               {IRON_COL} - {PREDICTED_COLUMNS[IRON_COL]} AS iron_error, {SILICA_COL} - {PREDICTED_COLUMNS[SILICA_COL]} AS silica_error
        FROM predictions JOIN assays USING (circuit_id)
        WHERE sampled_at <= prediction_time AND sampled_at > prediction_time - INTERVAL 1 HOUR
          AND greatest(logged_at, reported_at) <= prediction_time + INTERVAL 6 HOUR
        QUALIFY row_number() OVER (PARTITION BY prediction_id ORDER BY reported_at, assay_id) = 1""",
)

_LIVE_PREDICTION_COLUMNS = ", ".join(
    f"""(SELECT predicted FROM scores JOIN production USING (run_id)
         WHERE scores.reading_id = s.reading_id AND target_name = '{target}') AS {column}"""
    for target, column in PREDICTED_COLUMNS.items()
)

STREAM_LIVE_PREDICTIONS = query(
    READINGS,
    series_cte(_ON_TIME_READINGS),
    MODELS,
    GOLD_CELLS,
    scoring_ctes(
        "SELECT reading_id, unnest((SELECT list(run_id) FROM production)) AS run_id FROM series"
    ),
    f"SELECT reading_id, circuit_id, ts, {_LIVE_PREDICTION_COLUMNS}, i > 540 AS warmed_up FROM series s",
)
