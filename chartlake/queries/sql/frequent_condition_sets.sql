WITH RECURSIVE holdings AS (
    SELECT patient_id, [code] AS codes, (SELECT count(DISTINCT patient_id) FROM held_codes) AS n
    FROM held_codes
    UNION ALL
    SELECT patient_id, list_append(codes, code), n
    FROM holdings JOIN held_codes USING (patient_id) WHERE code > codes[-1]
    QUALIFY count(*) OVER (PARTITION BY codes, code) >= greatest(3, n / 200)
)
SELECT codes, len(codes)::INTEGER AS set_size, count(*) AS patient_count,
    100 * count(*) / n AS support_pct
FROM holdings WHERE len(codes) > 1 GROUP BY codes, n
