WITH spaced AS (
    SELECT *, epoch_us(effective_date) - lag(epoch_us(effective_date)) OVER by_time AS pause
    FROM observations WHERE effective_date IS NOT NULL
    WINDOW by_time AS (PARTITION BY patient_id ORDER BY effective_date)
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 6 * 3600000000)
        OVER (PARTITION BY patient_id ORDER BY effective_date) AS visit
    FROM spaced
)
SELECT patient_id, min(effective_date) AS visit_start, max(effective_date) AS visit_end,
    count(*) AS row_count, count(*) FILTER (category = 'vital-signs') AS vital_count,
    count(*) FILTER (category = 'laboratory') AS lab_count
FROM numbered GROUP BY patient_id, visit
