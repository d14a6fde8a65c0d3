SELECT table_name, patient_id, count(*) AS row_count, count(DISTINCT run_id) AS run_count,
    min(loaded_at) AS first_loaded_at,
    CASE WHEN patient_id ^@ 'urn:uuid:' AND patient_id[10:] IN (SELECT patient_id FROM patients)
        THEN 'urn_reference' WHEN patient_id = '' THEN 'empty' ELSE 'unknown_patient' END AS cause
FROM stored ANTI JOIN patients USING (patient_id) GROUP BY table_name, patient_id
