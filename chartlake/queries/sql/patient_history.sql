WITH loads AS (
    SELECT *, json_array(birth_date, gender, race, ethnicity, city, state, postal_code, deceased,
        deceased_date)::VARCHAR AS content
    FROM patients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id, loaded_at
        ORDER BY birth_date DESC, gender DESC, race DESC, ethnicity DESC, city DESC, state DESC,
            postal_code DESC, deceased DESC, deceased_date DESC, run_id DESC)
),
changes AS (
    SELECT * FROM loads
    QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY patient_id ORDER BY loaded_at)
)
SELECT patient_id, (row_number() OVER by_time)::INTEGER AS version,
    * EXCLUDE (patient_id, loaded_at, content),
    loaded_at AS valid_from, lead(loaded_at) OVER by_time AS valid_to
FROM changes WINDOW by_time AS (PARTITION BY patient_id ORDER BY loaded_at)
