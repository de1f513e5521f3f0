-- Readings with time, device, metric and a finite value.
SELECT *, received_at <= event_time + INTERVAL 10 MINUTE AS is_on_time
FROM device_readings
WHERE event_time IS NOT NULL AND device_id IS NOT NULL AND metric_name IS NOT NULL
    AND isfinite(metric_value)
