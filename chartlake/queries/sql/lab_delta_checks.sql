SELECT observation_id, patient_id, code, value,
    lag(observation_id) OVER series AS previous_id,
    lag(value) OVER series AS previous_value,
    value - previous_value AS value_change,
    100 * value_change / nullif(abs(previous_value), 0) AS change_pct,
    (epoch_us(effective_date) - epoch_us(lag(effective_date) OVER series)) / 3.6e9 AS hours_since
FROM current_readings WHERE category = 'laboratory'
WINDOW series AS (
    PARTITION BY patient_id, code, value_unit ORDER BY effective_date, observation_id)
