WITH RECURSIVE lineage AS (
    SELECT DISTINCT code, code AS concept_code FROM held_codes
    UNION
    SELECT lineage.code, parent_code
    FROM lineage JOIN code_parents ON code_parents.code = concept_code
)
SELECT concept_code, count(DISTINCT patient_id) AS patient_count,
    count(*) FILTER (code = concept_code) AS direct_patients, count(DISTINCT code) AS code_count
FROM held_codes JOIN lineage USING (code) GROUP BY ALL
