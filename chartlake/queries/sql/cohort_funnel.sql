WITH judged AS (
    SELECT deceased IS NOT TRUE AS living, living AND age >= 65 AS old,
        old AND condition_count >= 5 AS ill,
        ill AND patient_id IN (SELECT patient_id FROM past_year_vitals) AS monitored
    FROM people
),
steps AS (
    SELECT unnest([1, 2, 3, 4, 5]) AS step,
        unnest(['registered', 'living', 'age', 'conditions', 'recent_vitals']) AS criterion,
        unnest([count(*), count(*) FILTER (living), count(*) FILTER (old), count(*) FILTER (ill),
            count(*) FILTER (monitored)]) AS patient_count
    FROM judged
)
SELECT *, coalesce(lag(patient_count) OVER (ORDER BY step) - patient_count, 0) AS removed_count
FROM steps
