WITH months AS (
    SELECT code, patient_id, onset_date,
        unnest(generate_series(date_trunc('month', onset_date)::TIMESTAMP,
            least(abatement_date, DATE '2025-01-01')::TIMESTAMP, INTERVAL 1 MONTH))::DATE
            AS month_start
    FROM current_conditions WHERE code IS NOT NULL
)
SELECT code, month_start, count(DISTINCT patient_id) AS patient_count
FROM months WHERE month_start >= onset_date GROUP BY ALL
