WITH facts AS (
    SELECT 'conditions' AS table_name, code, patient_id, code_display, NULL AS value_unit
    FROM conditions
    UNION ALL
    SELECT 'observations', code, patient_id, code_display, value_unit FROM observations
),
weighed AS (
    SELECT *, count(code_display) OVER (PARTITION BY table_name, code, code_display) AS name_uses,
        count(value_unit) OVER (PARTITION BY table_name, code, value_unit) AS unit_uses
    FROM facts WHERE code IS NOT NULL
)
SELECT table_name, code, count(*) AS row_count, count(DISTINCT patient_id) AS patient_count,
    count(DISTINCT code_display) AS display_count, count(DISTINCT value_unit) AS unit_count,
    first(code_display ORDER BY name_uses DESC, code_display) AS preferred_display,
    first(value_unit ORDER BY unit_uses DESC, value_unit) AS preferred_unit
FROM weighed GROUP BY ALL
