SELECT * FROM prevalences
ORDER BY patient_count DESC, code NULLS FIRST, condition_name NULLS FIRST LIMIT 25
