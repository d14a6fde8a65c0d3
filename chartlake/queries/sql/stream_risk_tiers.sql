WITH counted AS (
    SELECT patient_id, age,
        count(DISTINCT code) FILTER (clinical_status = 'active') AS condition_count
    FROM people LEFT JOIN current_conditions USING (patient_id)
    WHERE deceased IS NOT TRUE GROUP BY patient_id, age
)
SELECT *,
    if(condition_count >= 5 AND age >= 65, 'HIGH', if(condition_count >= 3, 'MEDIUM', 'LOW'))
        AS risk_tier
FROM counted
