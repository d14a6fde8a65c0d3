WITH kept AS (
    SELECT 'patients' AS table_name, patient_id AS resource_id, patient_id, run_id, loaded_at
    FROM current_patients
    UNION ALL
    SELECT 'conditions', condition_id, patient_id, run_id, loaded_at FROM current_conditions
    UNION ALL
    SELECT 'observations', observation_id, patient_id, run_id, loaded_at FROM current_observations
),
counted AS (
    SELECT table_name, resource_id, count(*) - 1 AS rows_dropped,
        count(DISTINCT content) AS version_count
    FROM stored GROUP BY ALL
)
SELECT * FROM kept JOIN counted USING (table_name, resource_id)
