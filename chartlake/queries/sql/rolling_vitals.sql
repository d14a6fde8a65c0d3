SELECT observation_id, patient_id, code, value_unit, effective_date,
    count(*) OVER past_year AS window_count, avg(value) OVER past_year AS window_mean,
    max(value) OVER past_year AS window_max
FROM current_readings WHERE category = 'vital-signs'
WINDOW past_year AS (
    PARTITION BY patient_id, code, value_unit ORDER BY epoch_us(effective_date)
    RANGE BETWEEN 365 * 86400000000 PRECEDING AND CURRENT ROW)
