WITH followed AS (
    SELECT code, (deceased_date <= DATE '2025-01-14') IS TRUE AS died,
        (if(died, deceased_date, DATE '2025-01-14') - first_onset)::INTEGER AS days
    FROM first_onsets JOIN current_patients USING (patient_id)
    WHERE days >= 0 AND NOT (deceased IS TRUE AND deceased_date IS NULL)
),
steps AS (
    SELECT code, days,
        (SELECT count(*) FROM followed o WHERE o.code = f.code AND o.days >= f.days) AS at_risk,
        count(*) AS deaths
    FROM followed f WHERE died GROUP BY code, days
)
SELECT *, product(1 - deaths / at_risk) OVER (PARTITION BY code ORDER BY days) AS survival
FROM steps
