SELECT effective_date::DATE AS day, code, value_unit, count(*) AS reading_count,
    avg(value_quantity) AS avg_value, min(value_quantity) AS min_value,
    max(value_quantity) AS max_value
FROM (
    SELECT DISTINCT observation_id, code, value_unit, effective_date, value_quantity
    FROM vital_rows WHERE effective_date IS NOT NULL)
GROUP BY ALL
