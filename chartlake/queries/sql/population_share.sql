SELECT gender, race, ethnicity, state, count(*) AS patient_count,
    round(100 * count(*) / (SELECT count(*) FROM patients), 2) AS percentage
FROM patients GROUP BY 1, 2, 3, 4
