SELECT feed, device_id, metric_name, event_time, metric_value, record_id, received_at,
    count(*) OVER reading AS deliveries
FROM decoded_records
WHERE feed IN ('device', 'sensor') AND event_time IS NOT NULL AND device_id IS NOT NULL
    AND metric_name IS NOT NULL AND isfinite(metric_value)
WINDOW reading AS (PARTITION BY feed, device_id, metric_name, event_time)
QUALIFY row_number() OVER (reading ORDER BY received_at DESC, record_id DESC) = 1
