SELECT * RENAME (baseline_name AS code_display, baseline_unit AS value_unit) FROM baselines
