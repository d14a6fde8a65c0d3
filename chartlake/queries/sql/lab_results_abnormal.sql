SELECT patient_id, code, code_display AS lab_test, value_quantity AS value, value_unit AS unit,
    effective_date, round(mean_val, 2) AS population_mean, round(z, 2) AS z_score,
    if(z > 0, 'HIGH', 'LOW') AS flag
FROM extreme_labs
