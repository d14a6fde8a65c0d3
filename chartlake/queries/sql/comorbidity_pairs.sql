WITH counted AS (SELECT *, count(*) OVER (PARTITION BY code) AS holders FROM held_codes)
SELECT a.code AS code_a, b.code AS code_b, count(*) AS pair_patients, a.holders AS patients_a,
    b.holders AS patients_b,
    count(*) * (SELECT count(DISTINCT patient_id) FROM held_codes) / (a.holders * b.holders) AS lift
FROM counted a JOIN counted b ON a.patient_id = b.patient_id AND a.code < b.code
GROUP BY a.code, b.code, a.holders, b.holders HAVING count(*) >= 3
