WITH alive AS (
    SELECT patient_id,
        unnest(generate_series(year(birth_date), least(year(deceased_date), 2025)))::INTEGER
            AS onset_year
    FROM current_patients
),
new_cases AS (
    SELECT code, onset_year, count(*) AS new_patients
    FROM first_onsets JOIN alive USING (patient_id)
    WHERE year(first_onset) = onset_year GROUP BY ALL
)
SELECT code, onset_year, new_patients, count(*) AS at_risk,
    1000 * new_patients / count(*) AS rate_per_1000
FROM new_cases JOIN alive USING (onset_year) LEFT JOIN first_onsets USING (patient_id, code)
WHERE (year(first_onset) < onset_year) IS NOT TRUE
GROUP BY code, onset_year, new_patients
