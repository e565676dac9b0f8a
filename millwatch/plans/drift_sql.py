"""DuckDB SQL reference queries for the drift jobs."""

from millwatch.columns import KEY_SENSORS, MEASURES, TARGETS
from millwatch.plans.common_sql import (
    DRIFT_COLUMNS,
    PREDICTIONS,
    READINGS,
    SERIES,
    SPLIT_ROWS,
    drift_test_ctes,
    each,
    unpivot_sql,
    query,
    temporal_split_sql,
)
from millwatch.plans.ingest_sql import TYPED_LINES


def _train_test_drift_ctes(table: str, group_keys: str) -> str:
    values_sql = unpivot_sql(table, "circuit_id, split", MEASURES, "measure_name")
    return drift_test_ctes(
        f"SELECT struct_pack({group_keys}) AS g, split = 'train' AS is_ref, value FROM ({values_sql}) WHERE split <> 'val'"
    )


_FLEET_DRIFT_CTES = (
    f"{SERIES},{SPLIT_ROWS},{_train_test_drift_ctes('split_rows', 'measure_name')}"
)
_CIRCUIT_DRIFT_CTES = f"""{SERIES}, own_split AS MATERIALIZED ({temporal_split_sql("series", "PARTITION BY circuit_id")}),
{_train_test_drift_ctes("own_split", "circuit_id, measure_name")}"""
_SUMMARY_AGGREGATES = """count(drift) AS n_measures, count(*) FILTER (drift) AS n_drifted,
              n_drifted / greatest(n_measures, 1) AS drift_share"""

DRIFT_REPORT = query(
    _FLEET_DRIFT_CTES, f"SELECT g.measure_name, {DRIFT_COLUMNS} FROM drifts"
)

DRIFT_SUMMARY = query(_FLEET_DRIFT_CTES, f"SELECT {_SUMMARY_AGGREGATES} FROM drifts")


def _union_with_reference_sql(name: str, table: str, columns: tuple[str, ...]) -> str:
    subqueries = (
        unpivot_sql(source, f"{source == 'readings'} AS is_ref", columns, "column_name")
        for source in ("readings", table)
    )
    group_key = f"struct_pack(current_table := '{name}', column_name)"
    return f"SELECT {group_key} AS g, is_ref, value FROM ({' UNION ALL '.join(subqueries)})"


DRIFT_BETWEEN_TABLES = query(
    READINGS,
    PREDICTIONS,
    TYPED_LINES,
    drift_test_ctes(
        f"""{_union_with_reference_sql("exports", "typed", MEASURES)}
            UNION ALL {_union_with_reference_sql("prediction_log", "predictions", KEY_SENSORS)}"""
    ),
    f"SELECT g.current_table, g.column_name, {DRIFT_COLUMNS} FROM drifts",
)

PSI_BINS = query(
    _FLEET_DRIFT_CTES,
    "SELECT g.measure_name, bin, lower_edge, upper_edge, n_ref, n_cur, ref_share, cur_share, contribution FROM bins",
)

WASSERSTEIN_DRIFT = query(
    _FLEET_DRIFT_CTES,
    "SELECT g.measure_name, n_ref, n_cur, distance, distance / nullif(ref_std, 0) AS scaled_distance FROM drifts",
)

DRIFT_BY_CIRCUIT = query(
    _CIRCUIT_DRIFT_CTES,
    "SELECT g.circuit_id, g.measure_name, n_ref, n_cur, ks_stat, ks_p, psi, band, drift FROM drifts",
)

DRIFT_SUMMARY_BY_CIRCUIT = query(
    _CIRCUIT_DRIFT_CTES,
    f"""SELECT circuit_id, {_SUMMARY_AGGREGATES},
               count(*) FILTER (drift AND g.measure_name IN ({each("'#'", TARGETS)})) > 0 AS target_drifted
        FROM (SELECT DISTINCT circuit_id FROM series) LEFT JOIN drifts ON g.circuit_id = circuit_id
              GROUP BY circuit_id""",
)

TARGET_DRIFT_WEEKLY = query(
    SERIES,
    f"""
    weekly AS MATERIALIZED (
        SELECT date_trunc('week', ts)::DATE AS week, target_name, value
        FROM ({unpivot_sql("series", "ts, is_fresh", TARGETS, "target_name")}) WHERE is_fresh)""",
    drift_test_ctes(
        """SELECT struct_pack(week_start, target_name) AS g, week < week_start AS is_ref, value
           FROM weekly JOIN (SELECT DISTINCT week AS week_start FROM weekly) ON week <= week_start"""
    ),
    "SELECT g.week_start, g.target_name, n_ref, n_cur, ref_mean, cur_mean, ks_stat, ks_p, psi, drift FROM drifts",
)
