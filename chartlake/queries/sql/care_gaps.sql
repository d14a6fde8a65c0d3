WITH due AS (
    SELECT patient_id, unnest(['8310-5', '8867-4', '8480-6']) AS code, condition_count
    FROM people WHERE deceased IS NOT TRUE AND condition_count >= 3
)
SELECT patient_id, code, condition_count, max(effective_date) AS last_measured_at
FROM due LEFT JOIN vital_rows USING (patient_id, code)
GROUP BY ALL HAVING (last_measured_at >= TIMESTAMPTZ '2024-01-15 00:00:00+00') IS NOT TRUE
