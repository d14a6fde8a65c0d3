WITH results AS (
    SELECT observation_id, patient_id, code, value_quantity AS value, value_unit, gender,
        (year(effective_date) - year(birth_date))::INTEGER AS age
    FROM current_observations LEFT JOIN current_patients USING (patient_id)
    WHERE category = 'laboratory' AND isfinite(value_quantity)
),
fitted AS (
    SELECT *, (
        SELECT min(range_id) FROM reference_ranges r
        WHERE r.code = results.code AND r.value_unit = results.value_unit
            AND (r.gender IS NULL OR r.gender = results.gender)
            AND ((age_from IS NULL AND age_to IS NULL)
                OR age BETWEEN coalesce(age_from, age) AND coalesce(age_to, age))
    ) AS range_id
    FROM results
)
SELECT observation_id, patient_id, fitted.code, value, age, range_id, low_value, high_value,
    CASE WHEN range_id IS NULL THEN 'NO_RANGE' WHEN value < low_value THEN 'LOW'
        WHEN value > high_value THEN 'HIGH' ELSE 'NORMAL' END AS flag
FROM fitted LEFT JOIN reference_ranges USING (range_id)
