SELECT observation_id, code, value_quantity, baseline_name, baseline_unit, z AS z_score
FROM extreme_labs
