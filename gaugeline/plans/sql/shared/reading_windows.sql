-- Every reading that has a time, once for each of the five windows that hold it.
SELECT *,
    CASE WHEN isfinite(metric_value) THEN metric_value END AS finite_value,
    device_id IS NOT NULL AND metric_name IS NOT NULL AND finite_value IS NOT NULL AS is_usable,
    received_at <= event_time + INTERVAL 10 MINUTE AS is_on_time,
    date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS win_start
FROM device_readings
WHERE event_time IS NOT NULL
