SELECT patient_id, f.code AS condition_code, l.code AS lab_code, first_onset, observation_id,
    value_quantity AS value, value_unit AS unit,
    (first_onset - effective_date::DATE)::INTEGER AS days_before
FROM first_onsets f JOIN lab_rows l USING (patient_id)
WHERE l.code IS NOT NULL AND days_before BETWEEN 1 AND 365
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id, f.code, l.code
    ORDER BY effective_date DESC, loaded_at DESC, observation_id DESC, value_quantity DESC,
        value_unit DESC)
