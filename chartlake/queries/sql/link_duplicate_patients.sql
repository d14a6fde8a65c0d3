WITH RECURSIVE links AS (
    SELECT DISTINCT a.patient_id AS here, b.patient_id AS there
    FROM patients a JOIN patients b USING (birth_date, gender, postal_code)
    WHERE gender <> '' AND postal_code <> ''
),
chains AS (
    SELECT DISTINCT patient_id, patient_id AS here FROM patients
    UNION
    SELECT patient_id, there FROM chains JOIN links USING (here)
)
SELECT patient_id, min(here) AS person_id, count(*) AS id_count FROM chains GROUP BY ALL
