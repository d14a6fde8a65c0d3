WITH claims AS (
    SELECT run_id, unnest(['patients', 'conditions', 'observations']) AS table_name, status,
        unnest([patients_loaded, conditions_loaded, observations_loaded]) AS reported_rows
    FROM load_runs FULL JOIN (SELECT DISTINCT run_id FROM stored) USING (run_id)
),
counted AS (
    SELECT claims.*, count(resource_id) AS stored_rows
    FROM claims LEFT JOIN stored USING (run_id, table_name) GROUP BY ALL
)
SELECT *,
    CASE WHEN status IS NULL THEN 'unknown_run' WHEN status = 'running' THEN 'unfinished'
        ELSE ['missing', 'match', 'surplus'][2 + sign(stored_rows - coalesce(reported_rows, 0))]
    END AS verdict
FROM counted
