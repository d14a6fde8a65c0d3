-- Views that the other files of this folder build on (DuckDB dialect, session time zone UTC).
-- The statements are deliberately naive: they say what a query returns, not how to get it fast.
WITH current_patients AS (
    SELECT * FROM patients
    QUALIFY 1 = row_number() OVER (
        PARTITION BY patient_id
        ORDER BY loaded_at DESC, birth_date DESC, gender DESC, race DESC, ethnicity DESC, city DESC,
            state DESC, postal_code DESC, deceased DESC, deceased_date DESC, run_id DESC)
),
current_conditions AS (
    SELECT * FROM conditions
    QUALIFY 1 = row_number() OVER (
        PARTITION BY condition_id
        ORDER BY loaded_at DESC, patient_id DESC, code DESC, code_display DESC,
            clinical_status DESC, onset_date DESC, abatement_date DESC, run_id DESC)
),
current_observations AS (
    SELECT * FROM observations
    QUALIFY 1 = row_number() OVER (
        PARTITION BY observation_id
        ORDER BY loaded_at DESC, patient_id DESC, code DESC, code_display DESC, category DESC,
            value_quantity DESC, value_unit DESC, value_string DESC, effective_date DESC,
            run_id DESC)
),
current_readings AS (
    SELECT *, value_quantity AS value FROM current_observations
    WHERE isfinite(value_quantity) AND code IS NOT NULL AND effective_date IS NOT NULL
),
aged_patients AS (SELECT *, (2025 - year(birth_date))::INTEGER AS age FROM patients),
active_rows AS (SELECT * FROM conditions WHERE clinical_status = 'active'),
held_codes AS (SELECT DISTINCT patient_id, code FROM active_rows WHERE code IS NOT NULL),
first_onsets AS (
    SELECT patient_id, code, min(onset_date) AS first_onset FROM conditions
    WHERE code IS NOT NULL AND onset_date IS NOT NULL GROUP BY ALL
),
people AS (
    SELECT *, (2025 - year(birth_date))::INTEGER AS age,
        (SELECT count(*) FROM held_codes h WHERE h.patient_id = p.patient_id) AS condition_count
    FROM current_patients p
),
numeric_rows AS (SELECT * FROM observations WHERE isfinite(value_quantity)),
lab_rows AS (SELECT * FROM numeric_rows WHERE category = 'laboratory'),
vital_rows AS (SELECT * FROM numeric_rows WHERE category = 'vital-signs'),
past_year_vitals AS (
    SELECT * FROM observations
    WHERE category = 'vital-signs' AND effective_date >= TIMESTAMPTZ '2024-01-15 00:00:00+00'
),
baselines AS (
    SELECT code, code_display AS baseline_name, value_unit AS baseline_unit, count(*) AS total_obs,
        favg(value_quantity) AS mean_val,
        if(count(DISTINCT value_quantity) = 1, 0, stddev_samp(value_quantity)) AS std_val
    FROM lab_rows GROUP BY ALL HAVING total_obs >= 50
),
scored_labs AS (
    SELECT *, (value_quantity - mean_val) / nullif(std_val, 0) AS z
    FROM lab_rows JOIN baselines USING (code)
),
extreme_labs AS (
    SELECT * FROM scored_labs WHERE abs(z) > 2
    ORDER BY abs(z) DESC, observation_id, baseline_name NULLS FIRST, baseline_unit NULLS FIRST,
        patient_id, code, code_display NULLS FIRST, value_quantity, value_unit NULLS FIRST,
        effective_date NULLS FIRST
    LIMIT 100
),
diagnosed_profiles AS (
    SELECT patient_id, code, code_display, gender, race, age
    FROM active_rows JOIN aged_patients USING (patient_id) GROUP BY ALL
),
common_conditions AS (
    SELECT code, code_display AS condition_name, count(DISTINCT patient_id) AS patient_count,
        avg(age) AS avg_patient_age,
        count(*) FILTER (gender = 'male') AS male_count,
        count(*) FILTER (gender = 'female') AS female_count
    FROM diagnosed_profiles GROUP BY ALL HAVING patient_count >= 10
),
prevalences AS (
    SELECT code, condition_name, patient_count,
        round(100 * patient_count / (SELECT count(*) FROM patients), 2) AS prevalence_pct,
        round(avg_patient_age, 1) AS avg_patient_age, male_count, female_count
    FROM common_conditions
),
burdens AS (
    SELECT patient_id, len(list_distinct(list(code))) AS condition_count,
        list_sort(list_distinct(list(code_display)))[:10] AS conditions
    FROM active_rows GROUP BY ALL
),
vital_peaks AS (
    SELECT patient_id,
        max(value_quantity) FILTER (isfinite(value_quantity) AND code = '8310-5') AS last_temp_c,
        max(value_quantity) FILTER (isfinite(value_quantity) AND code = '8867-4')
            AS last_heart_rate,
        max(value_quantity) FILTER (isfinite(value_quantity) AND code = '8480-6')
            AS last_systolic_bp,
        max(effective_date) AS last_vital_date
    FROM past_year_vitals GROUP BY ALL
),
charts AS (
    SELECT patient_id, gender, age, city, state, burdens.* EXCLUDE (patient_id),
        last_systolic_bp, last_heart_rate, last_vital_date,
        if(condition_count >= 5 AND age >= 65, 'HIGH', if(condition_count >= 3, 'MEDIUM', 'LOW'))
            AS risk_tier,
        deceased
    FROM aged_patients LEFT JOIN burdens USING (patient_id) LEFT JOIN vital_peaks USING (patient_id)
),
heaviest_charts AS (
    SELECT * EXCLUDE (deceased) FROM charts WHERE deceased IS NOT TRUE
    ORDER BY condition_count DESC, age DESC, patient_id, gender NULLS FIRST, city NULLS FIRST,
        state NULLS FIRST
    LIMIT 100
),
stored AS (
    SELECT 'patients' AS table_name, patient_id AS resource_id, patient_id, run_id, loaded_at,
        json_array(birth_date, gender, race, ethnicity, city, state, postal_code, deceased,
            deceased_date)::VARCHAR AS content
    FROM patients
    UNION ALL
    SELECT 'conditions', condition_id, patient_id, run_id, loaded_at,
        json_array(patient_id, code, code_display, clinical_status, onset_date,
            abatement_date)::VARCHAR
    FROM conditions
    UNION ALL
    SELECT 'observations', observation_id, patient_id, run_id, loaded_at,
        json_array(patient_id, code, code_display, category, value_quantity + 0, value_unit,
            value_string, effective_date)::VARCHAR
    FROM observations
),
table_names AS (SELECT unnest(['patients', 'conditions', 'observations']) AS table_name)
