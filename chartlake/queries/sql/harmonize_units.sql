SELECT observation_id, patient_id, n.code, effective_date, value_quantity AS original_value,
    value_unit AS original_unit,
    if(u.code IS NULL, value_quantity, value_quantity * factor + addend) AS value,
    if(u.code IS NULL, value_unit, to_unit) AS unit, u.code IS NOT NULL AS converted
FROM numeric_rows n LEFT JOIN unit_conversions u ON u.code = n.code AND from_unit = value_unit
