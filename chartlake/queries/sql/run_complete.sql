WITH last_words AS (
    SELECT * FROM run_completions
    QUALIFY completion_id = max(completion_id) OVER (PARTITION BY run_id)
)
SELECT * FROM load_runs ANTI JOIN last_words USING (run_id)
UNION ALL BY NAME
SELECT started_at, source_bucket, source_prefix, parameters, last_words.* EXCLUDE (completion_id)
FROM load_runs JOIN last_words USING (run_id)
