SELECT gender, race, ethnicity, state, count(*) AS patient_count,
    round(100 * count(*) / (SELECT count(*) FROM patients), 2) AS percentage,
    count(*) FILTER (deceased) AS deceased_count, round(avg(age), 1) AS avg_age
FROM aged_patients GROUP BY 1, 2, 3, 4 ORDER BY 5 DESC
