WITH facts AS (
    SELECT 'conditions' AS table_name, condition_id AS resource_id, patient_id,
        onset_date AS day, abatement_date, loaded_at::DATE AS load_day
    FROM conditions
    UNION ALL
    SELECT 'observations', observation_id, patient_id, effective_date::DATE, NULL, loaded_at::DATE
    FROM observations
),
judged AS (
    SELECT table_name, resource_id, patient_id,
        unnest(['before_birth', 'after_death', 'after_load', 'ends_before_start']) AS rule,
        unnest([day < birth_date, day > deceased_date, day > load_day, abatement_date < day])
            AS broken
    FROM facts LEFT JOIN current_patients USING (patient_id)
)
SELECT * EXCLUDE (broken), count(*) AS row_count FROM judged WHERE broken GROUP BY ALL
