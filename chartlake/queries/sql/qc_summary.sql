WITH filled AS (
    SELECT run_id, created_at, observation_date_min, observation_date_max,
        coalesce(COLUMNS('^files_|_count$|_seconds$'), 0)
    FROM run_metrics
)
SELECT run_id, created_at, files_processed, files_failed,
    if(files_processed + files_failed > 0, 100 * files_processed / (files_processed + files_failed),
        0) AS success_rate,
    patients_count, conditions_count, observations_count,
    if(patients_count > 0, conditions_count / patients_count, 0) AS conditions_per_patient,
    if(patients_count > 0, observations_count / patients_count, 0) AS observations_per_patient,
    observation_date_min, observation_date_max, processing_duration_seconds,
    if(processing_duration_seconds > 0,
        (patients_count + conditions_count + observations_count) / processing_duration_seconds,
        0) AS records_per_second
FROM filled
