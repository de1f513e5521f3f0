-- What the sensor job publishes, apart from the forest's flag.
SELECT record_id, win_start, 'output' AS route, device_id AS sensor_id,
    metric_name AS metric_type, event_time, metric_value AS reading, moving_avg, moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl, z_score,
    (z_score > 3.5)::BIGINT AS is_z_score_outlier
FROM stream_scores
WHERE feed = 'sensor'
UNION ALL BY NAME
SELECT record_id, 'dead_letter' AS route FROM sensor_records WHERE NOT is_valid
