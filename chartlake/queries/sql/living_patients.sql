SELECT * FROM patients WHERE NOT coalesce(deceased, false)
