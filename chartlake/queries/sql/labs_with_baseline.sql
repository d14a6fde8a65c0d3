SELECT observation_id, code, value_quantity, baseline_name, baseline_unit, mean_val, std_val
FROM scored_labs
