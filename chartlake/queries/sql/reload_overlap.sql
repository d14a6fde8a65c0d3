WITH traced AS (
    SELECT *, first(run_id) OVER (PARTITION BY table_name, resource_id ORDER BY loaded_at, run_id)
        AS first_run_id
    FROM stored
),
originals AS (
    SELECT DISTINCT table_name, resource_id, content, true AS is_original
    FROM traced WHERE run_id = first_run_id
)
SELECT table_name, first_run_id, run_id, count(DISTINCT resource_id) AS shared_ids,
    count(DISTINCT resource_id) FILTER (is_original IS NULL) AS changed_ids
FROM traced LEFT JOIN originals USING (table_name, resource_id, content)
WHERE run_id <> first_run_id GROUP BY ALL
