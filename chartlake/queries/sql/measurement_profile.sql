WITH gathered AS (
    SELECT category, code, code_display, value_unit, count(*) AS n,
        count(DISTINCT patient_id) AS patient_count, list_sort(list(value_quantity)) AS ranked
    FROM numeric_rows GROUP BY ALL
)
SELECT category, code, code_display, value_unit, n AS observation_count, patient_count,
    list_avg(ranked) AS avg_value, list_stddev_samp(ranked) AS std_dev, ranked[1] AS min_value,
    ranked[(n + 3) // 4] AS q1_value, ranked[(n + 1) // 2] AS median_value,
    ranked[(3 * n + 3) // 4] AS q3_value, ranked[n] AS max_value
FROM gathered
