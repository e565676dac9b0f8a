"""DuckDB SQL implementations of the profiling jobs."""

from millwatch.columns import INPUTS, KEY_SENSORS, MEASURES, SENSORS, TARGETS
from millwatch.plans.common_sql import (
    CALENDAR_FEATURES,
    READINGS,
    SERIES,
    SPLIT_ROWS,
    each,
    error_metrics,
    unpivot_sql,
    aliased_select_list,
    query,
    rolling_columns,
)


def _extent_aggregates_sql(group_predicate: str) -> str:
    return f"""
    count(*) AS n_rows, min(ts) AS first_ts, max(ts) AS last_ts,
    (epoch_us(max(ts)) - epoch_us(min(ts))) // 86400000000 AS span_days,
    (SELECT interval_s FROM series o WHERE {group_predicate} AND interval_s IS NOT NULL
     GROUP BY interval_s ORDER BY count(*) DESC, interval_s LIMIT 1) AS modal_interval_s,
    count(*) FILTER (is_fresh) AS n_fresh, count(*) FILTER (NOT is_fresh) AS n_filled,
    100 * avg(is_fresh::INT) AS fresh_pct"""


EDA_REPORT = query(
    SERIES,
    f"SELECT circuit_id, {_extent_aggregates_sql('o.circuit_id = s.circuit_id')} FROM series s GROUP BY circuit_id",
)

FLEET_EXTENT = query(SERIES, f"SELECT {_extent_aggregates_sql('true')} FROM series")

READING_QUALITY_AUDIT = query(
    READINGS,
    f"""SELECT circuit_id, (SELECT count(*) FROM sensor_readings s WHERE s.circuit_id = r.circuit_id) AS n_stored,
               count(*) AS n_readings, count(*) - count(ts) AS n_without_ts, count(ts) - count(DISTINCT ts) AS n_tied,
               count(*) FILTER (received_at > ts + INTERVAL 2 HOUR) AS n_late,
               count(*) FILTER (missing > 0) AS n_incomplete, sum(missing)::BIGINT AS n_missing_values
        FROM (SELECT *, {each("(# IS NULL)::INT", MEASURES, " + ")} AS missing FROM readings) r GROUP BY circuit_id""",
)

SAMPLING_INTERVALS = query(
    SERIES,
    """SELECT circuit_id, count(*) AS n_intervals, avg(interval_s) AS mean_s, stddev_samp(interval_s) AS std_s,
              min(interval_s) AS min_s, quantile_cont(interval_s, 0.25) AS p25_s,
              quantile_cont(interval_s, 0.5) AS median_s,
              quantile_cont(interval_s, 0.75) AS p75_s, max(interval_s) AS max_s
       FROM series WHERE i > 1 GROUP BY circuit_id""",
)

DESCRIBE_MEASURES = query(
    SERIES,
    each(
        """SELECT '#' AS measure_name, count(#) AS n_values, count(*) - count(#) AS n_missing, favg(#) AS mean_value,
                  stddev_samp(#) AS std_value, min(#) AS min_value, median(#) AS median_value, max(#) AS max_value
           FROM series""",
        MEASURES,
        " UNION ALL ",
    ),
)

SENSOR_HISTOGRAMS = query(
    SERIES,
    f"""
    cells AS (SELECT * FROM ({unpivot_sql("series", "reading_id", KEY_SENSORS, "sensor")}) WHERE value IS NOT NULL),
    ranges AS (
        SELECT sensor, CASE WHEN min(value) = max(value) THEN 0.5 ELSE 0 END AS pad,
               min(value) - pad AS low, max(value) + pad AS high FROM cells GROUP BY sensor),
    bins AS (
        SELECT sensor, bin, CASE bin WHEN 0 THEN low ELSE round(low + bin * (high - low) / 40, 9) END AS lower_edge,
               CASE bin WHEN 39 THEN high ELSE round(low + (bin + 1) * (high - low) / 40, 9) END AS upper_edge
        FROM (SELECT *, unnest(range(40)) AS bin FROM ranges))""",
    """SELECT sensor, bin, lower_edge, upper_edge,
              count(*) FILTER (value >= lower_edge AND (value < upper_edge OR bin = 39)) AS n_values
       FROM bins JOIN cells USING (sensor) GROUP BY ALL""",
)

TOP_CORRELATED_FEATURES = query(
    SERIES,
    f"""
    gold AS (SELECT {each("#", TARGETS + INPUTS)}, {rolling_columns(SENSORS)}, {aliased_select_list(CALENDAR_FEATURES)} FROM series),
    cells AS MATERIALIZED (UNPIVOT gold ON COLUMNS(* EXCLUDE ({each("#", TARGETS)}))::DOUBLE INTO NAME feature VALUE x),
    pairs AS (SELECT * FROM ({unpivot_sql("cells", "feature, x", TARGETS, "target_name")}) WHERE value IS NOT NULL),
    correlated AS (
        SELECT target_name, feature, corr(x, value) AS correlation, count(*) AS n_pairs
        FROM pairs GROUP BY ALL HAVING min(x) < max(x) AND min(value) < max(value))""",
    """SELECT target_name,
              row_number() OVER (PARTITION BY target_name ORDER BY round(abs(correlation), 9) DESC, feature) AS place,
              feature, correlation, n_pairs
       FROM correlated QUALIFY place <= 10""",
)

NAIVE_BASELINE = query(
    SERIES,
    SPLIT_ROWS,
    each(
        f"""SELECT '#' AS target_name, max(train_mean) AS train_mean, count(actual) AS n_test,
                   {aliased_select_list(error_metrics("actual", "t.train_mean"))}
            FROM (SELECT CASE split WHEN 'test' THEN # END AS actual,
                         avg(#) FILTER (split = 'train') OVER () AS train_mean
                  FROM split_rows) t""",
        TARGETS,
        " UNION ALL ",
    ),
)
