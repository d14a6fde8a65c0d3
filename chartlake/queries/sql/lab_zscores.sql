SELECT observation_id, patient_id, code, value_quantity AS value, value_unit AS unit,
    baseline_name, baseline_unit,
    code_display IS NOT DISTINCT FROM baseline_name
        AND value_unit IS NOT DISTINCT FROM baseline_unit AS own_baseline,
    z AS z_score, if(abs(z) > 2, if(z > 0, 'HIGH', 'LOW'), 'NORMAL') AS flag
FROM scored_labs
