WITH failed AS (SELECT run_id FROM load_runs WHERE status = 'failed'),
targets AS (
    SELECT run_id, unnest(['patients', 'conditions', 'observations']) AS table_name FROM failed
)
SELECT run_id, table_name,
    (SELECT count(*) FROM stored s WHERE s.table_name = t.table_name AND s.run_id = t.run_id)
        AS rows_deleted,
    (SELECT count(*) FROM stored s
        WHERE s.table_name = t.table_name AND s.run_id NOT IN (FROM failed)) AS rows_remaining
FROM targets t
