SELECT code, condition_name, patient_count FROM common_conditions
ORDER BY patient_count DESC, code NULLS FIRST, condition_name NULLS FIRST LIMIT 25
