SELECT * FROM current_conditions
