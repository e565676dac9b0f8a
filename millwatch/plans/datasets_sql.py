"""DuckDB SQL reference queries for the label, split, feature and sequence jobs."""

from millwatch.columns import (
    INPUTS,
    IRON_COL,
    KEY_SENSORS,
    MEASURES,
    PH_COL,
    SENSORS,
    SILICA_COL,
)
from millwatch.plans.common_sql import (
    ASSAYS,
    CALENDAR_FEATURES,
    FRESH_ROWS,
    SERIES,
    SPLIT_ROWS,
    clean_table_sql,
    each,
    unpivot_sql,
    aliased_select_list,
    query,
    rolling_columns,
)

_KEY_COLUMNS = "reading_id, circuit_id, ts"

TEMPORAL_SPLIT = query(
    SERIES, SPLIT_ROWS, f"SELECT {_KEY_COLUMNS}, position, split FROM split_rows"
)

FRESH_LABEL_FLAGS = query(SERIES, f"SELECT {_KEY_COLUMNS}, is_fresh FROM series")

FRESH_TRAINING_SET = query(
    SERIES,
    FRESH_ROWS,
    f"SELECT {_KEY_COLUMNS}, split, {IRON_COL}, {SILICA_COL} FROM fresh_rows",
)


def _latest_assay_cte(name: str, target: str) -> str:
    return f"""
    {name} AS (
        SELECT reading_id, a.{target} AS lab_{name}, sampled_at AS {name}_sampled_at
        FROM series s JOIN assays a ON a.circuit_id = s.circuit_id AND sampled_at <= ts AND a.{target} IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY reading_id ORDER BY sampled_at DESC, reported_at DESC,
        assay_id DESC) = 1)"""


LAB_FORWARD_FILL = query(
    SERIES,
    ASSAYS,
    _latest_assay_cte("iron", IRON_COL),
    _latest_assay_cte("silica", SILICA_COL),
    f"""SELECT {_KEY_COLUMNS}, lab_iron, iron_sampled_at, lab_silica, silica_sampled_at
        FROM series LEFT JOIN iron USING (reading_id) LEFT JOIN silica USING (reading_id)""",
)

LAB_ASOF_READING = query(
    SERIES,
    ASSAYS,
    f"""SELECT assay_id, a.circuit_id, sampled_at, reading_id, (epoch_us(sampled_at) - epoch_us(ts)) / 1e6 AS age_s,
               {each("#", KEY_SENSORS)}
        FROM assays a LEFT JOIN series s ON s.circuit_id = a.circuit_id AND ts <= sampled_at
        QUALIFY row_number() OVER (PARTITION BY assay_id ORDER BY i DESC) = 1""",
)

GOLD_FEATURES = query(
    SERIES,
    f"SELECT {_KEY_COLUMNS}, {each('#', MEASURES)}, {rolling_columns(SENSORS)}, {aliased_select_list(CALENDAR_FEATURES)} FROM series",
)

GOLD_INCREMENTAL_REFRESH = query(
    SERIES,
    f"""SELECT {_KEY_COLUMNS}, max(received_at) OVER (PARTITION BY circuit_id ORDER BY i ROWS 540 PRECEDING) AS settled_at,
               {PH_COL}, {rolling_columns([PH_COL])}
        FROM series""",
)

SINGLE_SERIES_FEATURES = f"""
SELECT row_number() OVER w - 1 AS position, event_id, ts, value,
       (epoch_us(ts) - epoch_us(lag(ts) OVER w)) / 1e6 AS interval_s,
       {rolling_columns(["value"], "ORDER BY ts, event_id, value NULLS LAST")}
FROM ({clean_table_sql("(SELECT event_id, ts, value FROM events WHERE ts IS NOT NULL)", ["value"])})
WINDOW w AS (ORDER BY ts, event_id, value NULLS LAST)"""

_SCALER_CTES = f"""{SERIES},{SPLIT_ROWS},
complete AS MATERIALIZED (SELECT * FROM split_rows WHERE {each("# IS NOT NULL", MEASURES, " AND ")}),
scaler AS MATERIALIZED (
    SELECT measure_name, count(*) AS n_rows, favg(value) AS mean_value,
           CASE WHEN stddev_pop(value) < 1e-9 THEN 1 ELSE stddev_pop(value) END AS scale
    FROM ({unpivot_sql("complete", "split", INPUTS, "measure_name")}) WHERE split = 'train' GROUP BY measure_name)"""

SCALER_FIT = query(_SCALER_CTES, "SELECT * FROM scaler")

_STANDARDISE_TEMPLATE = """((# - (SELECT mean_value FROM scaler WHERE measure_name = '#'))
                    / (SELECT scale FROM scaler WHERE measure_name = '#'))"""

SCALED_READINGS = query(
    _SCALER_CTES,
    f"SELECT {_KEY_COLUMNS}, split, {each(f'{_STANDARDISE_TEMPLATE} AS #', INPUTS)}, {IRON_COL}, {SILICA_COL} FROM complete",
)

SEQUENCE_WINDOWS = query(
    _SCALER_CTES,
    f"""
    scaled AS MATERIALIZED (
        SELECT *, row_number() OVER (PARTITION BY circuit_id, split ORDER BY i) AS k,
               [{each(_STANDARDISE_TEMPLATE, INPUTS)}]::FLOAT[] AS x
        FROM complete WHERE EXISTS (SELECT 1 FROM scaler))""",
    f"""SELECT e.reading_id, e.circuit_id, e.ts, e.split, arg_min(r.reading_id, r.k) AS first_reading_id,
               list(r.x ORDER BY r.k) AS inputs, e.{IRON_COL}::FLOAT AS {IRON_COL}, e.{SILICA_COL}::FLOAT AS {SILICA_COL}
        FROM scaled e JOIN scaled r ON r.circuit_id = e.circuit_id AND r.split = e.split AND r.k BETWEEN e.k - 179
            AND e.k
        WHERE e.k >= 180 AND (e.k - 180) % 30 = 0 GROUP BY ALL""",
)
