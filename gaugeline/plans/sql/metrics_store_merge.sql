SELECT metric_name, device_id, event_time, metric_value, moving_avg, moving_stddev, z_score,
    is_spc_anomaly, yyyymm, insert_id, versions
FROM current_metrics
