WITH queued AS (
    SELECT patient_id, gender, year(birth_date)::INTEGER AS birth_year,
        condition_count >= 5 AS is_case,
        row_number() OVER (PARTITION BY gender, birth_year, is_case ORDER BY patient_id) AS place
    FROM people
    WHERE deceased IS NOT TRUE AND (condition_count < 3 OR (condition_count >= 5 AND age >= 65))
)
SELECT cases.patient_id AS case_id, gender, birth_year, controls.patient_id AS control_id
FROM (FROM queued WHERE is_case) cases
LEFT JOIN (FROM queued WHERE NOT is_case) controls USING (gender, birth_year, place)
