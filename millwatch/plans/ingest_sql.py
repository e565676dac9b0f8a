"""DuckDB SQL reference queries for the CSV export ingestion jobs."""

from millwatch.columns import CSV_HEADER_TO_COLUMN, MEASURES, SENSORS
from millwatch.plans.common_sql import (
    CALENDAR_FEATURES,
    each,
    aliased_select_list,
    query,
    rolling_columns,
)

_MEASURE_COLUMNS = each("#", MEASURES)

# Split each line on every comma; a token belongs to the previous field if an odd number of quotes precedes it.
CELLS = r"""
lines AS MATERIALIZED (SELECT DISTINCT * FROM export_lines WHERE raw_text <> '' AND line_no >= 0),
pieces AS (
    SELECT *, coalesce(sum(length(piece) - length(replace(piece, '"', ''))) OVER (
        PARTITION BY file_id, line_no ORDER BY k ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) % 2 = 0 AS opens
    FROM (SELECT file_id, line_no, unnest(parts) AS piece, generate_subscripts(parts, 1) AS k
          FROM (SELECT *, string_split(CASE line_no WHEN 0 THEN ltrim(raw_text, chr(65279)) ELSE raw_text END, ',')
                       AS parts FROM lines))),
fields AS MATERIALIZED (
    SELECT file_id, line_no, position,
           CASE WHEN raw LIKE '"%' THEN replace(regexp_replace(raw, '^"((?:[^"]|"")*)"?', '\1'), '""', '"') ELSE raw END
               AS field
    FROM (SELECT file_id, line_no, position, string_agg(piece, ',' ORDER BY k) AS raw
          FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY file_id, line_no ORDER BY k) - 1 AS position
                FROM pieces)
          GROUP BY ALL)),
cells AS MATERIALIZED (
    SELECT *, CASE WHEN regexp_full_match(cell, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):\d\d:\d\d') AND cell NOT LIKE '0000%'
                   THEN try_strptime(cell, '%Y-%m-%d %H:%M:%S') END AS as_time,
           CASE WHEN regexp_full_match(cell, '[+-]?\d+([.,]\d+)?([eE][+-]?\d+)?') AND isfinite(number) THEN number END
               AS as_number
    FROM (SELECT *, trim(field, ' ') AS cell, try_cast(replace(field, ',', '.') AS DOUBLE) AS number
          FROM fields WHERE line_no > 0))"""

_STANDARD_HEADER_STRUCTS = ", ".join(
    f"{{'header': '{header}', 'column_name': '{name}'}}"
    for header, name in CSV_HEADER_TO_COLUMN.items()
)

TYPED_LINES = f"""{CELLS},
matched AS MATERIALIZED (
    SELECT l.file_id, l.line_no, circuit_id, delivered_at, column_name, cell, as_time, as_number
    FROM (SELECT *, unnest([{_STANDARD_HEADER_STRUCTS}], recursive := true) FROM lines WHERE line_no > 0) l
    LEFT JOIN (SELECT file_id, field, min(position) AS position FROM fields WHERE line_no = 0 GROUP BY ALL) h
         ON h.file_id = l.file_id AND h.field = l.header
    LEFT JOIN cells c ON c.file_id = l.file_id AND c.line_no = l.line_no AND c.position = h.position),
typed AS MATERIALIZED (
    SELECT file_id, line_no, circuit_id, delivered_at, max(as_time) FILTER (column_name = 'ts') AS ts,
           {each("max(as_number) FILTER (column_name = '#') AS #", MEASURES)}
    FROM matched GROUP BY ALL)"""

SILVER = f"""{TYPED_LINES},
silver AS (
    SELECT circuit_id, ts, file_id, line_no, delivered_at, {_MEASURE_COLUMNS} FROM typed WHERE ts IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY circuit_id, ts ORDER BY delivered_at DESC, file_id DESC,
    line_no DESC) = 1)"""

CSV_LOAD_TYPED = query(TYPED_LINES, "SELECT * EXCLUDE (delivered_at) FROM typed")

CSV_PREVIEW = query(
    TYPED_LINES,
    f"""SELECT file_id, line_no,
               row_number() OVER (PARTITION BY file_id ORDER BY ts NULLS LAST, line_no) - 1 AS position,
               ts, {_MEASURE_COLUMNS}
        FROM (SELECT * FROM typed QUALIFY row_number() OVER (PARTITION BY file_id ORDER BY line_no) <= 20)""",
)

CSV_INFER_COLUMNS = query(
    CELLS,
    """SELECT h.file_id, h.position, h.field AS column_name, count(cell) AS n_values,
              CASE WHEN count(cell) = 0 THEN 'empty' WHEN h.position = 0 AND count(as_time) = count(cell)
                  THEN 'timestamp'
                   WHEN count(as_number) = count(cell) THEN 'double' ELSE 'string' END AS inferred_type
       FROM fields h LEFT JOIN cells c ON c.file_id = h.file_id AND c.position = h.position AND cell <> ''
       WHERE h.line_no = 0 GROUP BY h.file_id, h.position, h.field""",
)

CSV_COERCION_AUDIT = query(
    TYPED_LINES,
    f"""SELECT file_id, column_name,
               {each("count(*) FILTER (class = '#') AS n_#", ("absent", "empty", "parsed", "rejected"))},
               min(line_no) FILTER (class = 'rejected') AS first_rejected_line
        FROM (SELECT *, CASE WHEN cell IS NULL THEN 'absent' WHEN cell = '' THEN 'empty'
                             WHEN column_name = 'ts' AND as_time IS NOT NULL THEN 'parsed'
                             WHEN column_name <> 'ts' AND as_number IS NOT NULL THEN 'parsed' ELSE 'rejected' END
                                 AS class
              FROM matched)
        GROUP BY ALL""",
)

BRONZE_APPEND = """
SELECT file_id, max(delivered_at)::DATE AS delivery_date, count(*) AS n_lines,
       count(*) FILTER (coalesce(raw_text, '') = '') AS n_blank, coalesce(sum(strlen(raw_text)), 0)::BIGINT AS n_bytes,
       bool_or(line_no = 0) AS has_header
FROM (SELECT DISTINCT * FROM export_lines) GROUP BY file_id"""

SILVER_UPSERT = query(SILVER, "SELECT * FROM silver")

EXPORTS_TO_GOLD = query(
    SILVER,
    f"SELECT *, {rolling_columns(SENSORS, 'PARTITION BY circuit_id ORDER BY ts')}, {aliased_select_list(CALENDAR_FEATURES)} FROM silver",
)
