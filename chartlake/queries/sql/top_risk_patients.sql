SELECT patient_id, gender, age, city, state, condition_count FROM heaviest_charts
