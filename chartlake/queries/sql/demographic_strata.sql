SELECT gender, race, ethnicity, state, count(*) AS patient_count,
    count(*) FILTER (deceased) AS deceased_count, avg(age) AS avg_age
FROM aged_patients GROUP BY ALL
