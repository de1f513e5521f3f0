-- Each dead letter once, with the statistics and flags of an anomaly message.
SELECT *,
    coalesce(device_id, 'unknown_device') AS device_or_unknown,
    coalesce(metric_name, 'unknown_metric') AS metric_or_unknown,
    TRY_CAST(body ->> '$.moving_avg' AS DOUBLE) AS moving_avg,
    TRY_CAST(body ->> '$.moving_stddev' AS DOUBLE) AS moving_stddev,
    TRY_CAST(body ->> '$.z_score' AS DOUBLE) AS z_score,
    TRY_CAST((body -> '$.is_spc_anomaly')::VARCHAR || '' AS BIGINT) AS is_spc_anomaly,
    TRY_CAST((body -> '$.is_z_score_outlier')::VARCHAR || '' AS BIGINT) AS is_z_score_outlier,
    TRY_CAST((body -> '$.is_iforest_anomaly')::VARCHAR || '' AS BIGINT) AS is_iforest_anomaly
FROM decoded_records
WHERE feed = 'dead_letter'
