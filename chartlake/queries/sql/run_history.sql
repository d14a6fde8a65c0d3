SELECT * EXCLUDE (source_bucket, source_prefix, error_message, parameters),
    date_sub('second', started_at, completed_at) AS duration_seconds
FROM load_runs ORDER BY started_at DESC, run_id LIMIT 10
