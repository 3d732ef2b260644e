"""SQL (DuckDB dialect) of the cursor after an operator paused the raw-data
layer: the landing cursor with missing layers seeded, and that layer
switched off."""

PAUSED_RAW_DATA_SQL = """
WITH seeds(layer_name, run_date, is_active) AS (
  VALUES ('raw_data', '20260616', 1), ('bronze', '2026-06-16', 1), ('silver', '2026-06-16', 1)
),
seeded AS (
  SELECT layer_name, run_date, is_active FROM layer_cursor
  UNION ALL
  SELECT * FROM seeds WHERE layer_name NOT IN (SELECT layer_name FROM layer_cursor)
)
SELECT layer_name, run_date, CASE WHEN layer_name = 'raw_data' THEN 0 ELSE is_active END AS is_active
FROM seeded
"""
