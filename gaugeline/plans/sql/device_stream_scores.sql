-- What the routing job decides on, apart from the forest's flag.
SELECT record_id, win_start, event_time, device_id, metric_name, metric_value, moving_avg,
    moving_stddev, z_score, (z_score > 3)::BIGINT AS is_spc_anomaly,
    (z_score > 3.5)::BIGINT AS is_z_score_outlier
FROM stream_scores
WHERE feed = 'device'
