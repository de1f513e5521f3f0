SELECT device_id, event_time, metric_value, moving_avg, moving_avg + 3 * moving_stddev AS ucl,
    moving_avg - 3 * moving_stddev AS lcl, z_score, is_spc_anomaly
FROM current_metrics
WHERE metric_name = 'temperature' AND event_time >= '2023-12-15' AND event_time < '2024-02-15'
