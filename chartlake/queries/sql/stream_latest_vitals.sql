SELECT patient_id, code, observation_id, value_quantity, value_unit, effective_date
FROM vital_rows WHERE code IS NOT NULL AND effective_date IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY patient_id, code
    ORDER BY effective_date DESC, loaded_at DESC, observation_id DESC, value_quantity DESC,
        value_unit DESC)
