WITH spells AS (
    SELECT patient_id, code, onset_date, coalesce(abatement_date, DATE 'infinity') AS last_day
    FROM current_conditions WHERE code IS NOT NULL AND onset_date <= last_day
),
starts AS (
    SELECT DISTINCT patient_id, code, onset_date AS episode_start FROM spells s
    WHERE NOT EXISTS (
        FROM spells earlier
        WHERE earlier.patient_id = s.patient_id AND earlier.code = s.code
            AND earlier.onset_date < s.onset_date AND earlier.last_day >= s.onset_date)
)
SELECT s.patient_id, s.code,
    (row_number() OVER (PARTITION BY s.patient_id, s.code ORDER BY episode_start))::INTEGER
        AS episode_number,
    episode_start, nullif(max(last_day), DATE 'infinity') AS episode_end, count(*) AS record_count
FROM spells s ASOF JOIN starts e
    ON s.patient_id = e.patient_id AND s.code = e.code AND s.onset_date >= e.episode_start
GROUP BY s.patient_id, s.code, episode_start
