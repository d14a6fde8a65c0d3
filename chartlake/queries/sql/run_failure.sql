SELECT * FROM load_runs WHERE status <> 'running'
UNION ALL
SELECT * REPLACE (
    TIMESTAMPTZ '2025-01-14 00:00:00+00' AS completed_at,
    'failed' AS status, 0 AS files_processed, 0 AS patients_loaded, 0 AS conditions_loaded,
    0 AS observations_loaded, 'The run stopped before it finished.' AS error_message)
FROM load_runs WHERE status = 'running'
