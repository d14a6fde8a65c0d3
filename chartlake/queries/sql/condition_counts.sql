SELECT * FROM common_conditions
