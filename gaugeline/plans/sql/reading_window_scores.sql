SELECT reading_id, win_start, device_id, metric_name, metric_value, moving_avg, moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl, z_score,
    (z_score > 3)::BIGINT AS is_spc_anomaly, (z_score > 3.5)::BIGINT AS is_z_score_outlier
FROM device_scores
