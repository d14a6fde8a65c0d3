WITH tests AS (
    SELECT code, value_unit, list(value_quantity) AS everyone FROM lab_rows
    WHERE code IS NOT NULL GROUP BY ALL HAVING count(*) >= 50
),
curves AS (
    SELECT DISTINCT code, value_unit, value,
        avg(value) OVER (PARTITION BY code, value_unit) AS population_mean,
        cume_dist() OVER (PARTITION BY code, value_unit ORDER BY value) AS share
    FROM (SELECT code, value_unit, unnest(everyone) AS value FROM tests)
),
samples AS (
    SELECT run_id, code, value_unit, list(value_quantity) AS own FROM lab_rows GROUP BY ALL
)
SELECT run_id, s.code, s.value_unit, any_value(len(own)) AS row_count,
    any_value(list_avg(own)) AS run_mean, any_value(population_mean) AS population_mean,
    max(abs(len([v FOR v IN own IF v <= value]) / len(own) - share)) AS distribution_gap
FROM samples s JOIN curves c ON s.code = c.code AND s.value_unit IS NOT DISTINCT FROM c.value_unit
GROUP BY ALL
