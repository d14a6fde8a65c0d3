WITH memberships AS (
    SELECT patient_id,
        unnest(['all', 'gender', 'race', 'ethnicity', 'state', 'age']) AS dimension,
        unnest(['all', gender, race, ethnicity, state,
            CASE WHEN age >= 65 THEN '65_plus' WHEN age < 65 THEN 'under_65' END]) AS stratum
    FROM people WHERE deceased IS NOT TRUE
),
sized AS (SELECT *, count(*) OVER (PARTITION BY dimension, stratum) AS population FROM memberships)
SELECT code, dimension, stratum, count(*) AS patient_count, population,
    100 * count(*) / population AS prevalence_pct
FROM sized JOIN held_codes USING (patient_id)
GROUP BY code, dimension, stratum, population
