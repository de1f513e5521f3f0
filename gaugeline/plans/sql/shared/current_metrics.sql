-- The last inserted version of each key of the metrics store.
SELECT * REPLACE (is_spc_anomaly::BIGINT AS is_spc_anomaly),
    strftime(event_time, '%Y%m')::INT AS yyyymm,
    count(*) OVER store_key AS versions
FROM sensor_metrics
WINDOW store_key AS (PARTITION BY metric_name, device_id, event_time)
QUALIFY insert_id = max(insert_id) OVER store_key
