SELECT patient_id, code, value_unit, count(*) AS reading_count,
    min(effective_date::DATE) AS first_day, max(effective_date::DATE) AS last_day,
    avg(value) AS mean_value,
    365 * regr_slope(value, effective_date::DATE - DATE '2020-01-01') AS slope_per_year
FROM current_readings WHERE category IN ('vital-signs', 'laboratory')
GROUP BY ALL HAVING first_day < last_day
