"""DuckDB SQL implementations of the service monitoring jobs."""

from millwatch.columns import ACTUAL_COLUMNS, KEY_SENSORS, PREDICTED_COLUMNS, TARGETS
from millwatch.plans.common_sql import (
    DRIFT_COLUMNS,
    LABELLED,
    PREDICTIONS,
    SERIES,
    SPLIT_ROWS,
    control_chart_ctes,
    drift_test_ctes,
    error_metrics,
    control_limits_ctes,
    unpivot_sql,
    query,
)

LABEL_BACKFILL = query(
    LABELLED,
    """SELECT prediction_id, circuit_id, prediction_time, model_version, predicted_pct_iron, predicted_pct_silica,
              assay_id, actual_pct_iron, actual_pct_silica FROM labelled""",
)

_METRICS = error_metrics()
_UNPIVOTED_TARGETS = " UNION ALL ".join(
    f"SELECT *, '{target}' AS target_name, {PREDICTED_COLUMNS[target]} AS predicted, {ACTUAL_COLUMNS[target]} AS actual FROM labelled"
    for target in TARGETS
)

INFERENCE_MONITOR = query(
    LABELLED,
    f"""SELECT prediction_time::DATE AS day, model_version, target_name, count(*) AS n_predictions,
               count(actual) AS n_labelled, round(avg(actual - predicted), 9) AS bias,
               {_METRICS["mae"]} AS mae, {_METRICS["rmse"]} AS rmse, {_METRICS["r2"]} AS r2
        FROM ({_UNPIVOTED_TARGETS}) WHERE predicted IS NOT NULL GROUP BY ALL""",
)

RETRAIN_TRIGGERS = query(
    LABELLED,
    control_limits_ctes(
        "SELECT *, round(actual_pct_iron - predicted_pct_iron, 9) AS value FROM labelled WHERE value IS NOT NULL",
        "circuit_id",
        "prediction_time, prediction_id",
    ),
    control_chart_ctes(),
    """
    runs AS (
        SELECT *, min(prediction_time) OVER (PARTITION BY track, run) AS started_at
        FROM (SELECT *, t - row_number() OVER (PARTITION BY track ORDER BY t) AS run FROM charts
              WHERE cusum_signal))""",
    """SELECT circuit_id, arg_min(prediction_id, t) AS first_prediction_id, started_at,
              max(prediction_time) AS ended_at,
              count(*) AS n_points, max(greatest(cu, cl)) AS peak,
              min(prediction_time) FILTER (prediction_time >= started_at + INTERVAL 2 HOUR) AS triggered_at
       FROM runs GROUP BY circuit_id, run, started_at""",
)


def serving_drift_ctes(group_by: str) -> str:
    """Build the ``drifts`` CTE, which compares each group's key sensor values at serving time with the train split.

    ``group_by`` may reference ``day``.
    """
    serving_sql = unpivot_sql(
        "predictions",
        "circuit_id, model_version, prediction_time::DATE AS day",
        KEY_SENSORS,
        "sensor",
    )
    training_sql = unpivot_sql("split_rows", "split", KEY_SENSORS, "sensor")
    samples_sql = f"""
        SELECT g, false AS is_ref, value FROM served UNION ALL
        SELECT g, true, value FROM (SELECT DISTINCT g FROM served)
               JOIN ({training_sql}) ON g.sensor = sensor AND split = 'train'"""
    served_cte = f"served AS MATERIALIZED (SELECT struct_pack({group_by}, sensor) AS g, value FROM ({serving_sql}))"
    return f"{SERIES},{SPLIT_ROWS},{PREDICTIONS},{served_cte},{drift_test_ctes(samples_sql)}"


SERVING_DRIFT_DAILY = query(
    serving_drift_ctes("day, model_version"),
    f"SELECT g.day, g.model_version, g.sensor, {DRIFT_COLUMNS} FROM drifts",
)

MONITOR_ALERTS = query(
    serving_drift_ctes("day, model_version"),
    """SELECT * FROM (
           SELECT prediction_time::DATE AS day, model_version, 'latency' AS kind, 'latency_ms' AS subject,
                  round(quantile_cont(latency_ms, 0.95), 9) AS observed, 100::DOUBLE AS threshold,
                  count(latency_ms) AS n_values
           FROM predictions GROUP BY ALL
           UNION ALL SELECT g.day, g.model_version, 'drift', g.sensor, psi, 0.25, n_cur FROM drifts)
       WHERE observed > threshold""",
)
