WITH cells AS (
    SELECT 'patients' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM patients)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (run_id, loaded_at)))
    UNION ALL
    SELECT 'conditions', * FROM (SELECT COLUMNS(*)::VARCHAR FROM conditions)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (run_id, loaded_at)))
    UNION ALL
    SELECT 'observations', * FROM (
        SELECT COLUMNS(*)::VARCHAR
        FROM (SELECT * REPLACE (value_quantity + 0 AS value_quantity) FROM observations))
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (* EXCLUDE (run_id, loaded_at)))
)
SELECT table_name, run_id, column_name, count(*) AS row_count,
    count(*) - count(cell) AS null_count, count(*) FILTER (cell = '') AS empty_count,
    count(DISTINCT cell) AS distinct_count,
    100 * count(*) FILTER (cell <> '') / count(*) AS filled_pct
FROM cells GROUP BY ALL
