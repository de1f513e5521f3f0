WITH centred AS (
    SELECT *, date_trunc('hour', event_time) AS hour,
        median(metric_value) OVER (PARTITION BY device_id, metric_name, hour) AS median_value,
        abs(metric_value - median_value) AS distance
    FROM usable_readings
)
SELECT reading_id, device_id, metric_name, metric_value, median_value,
    median(distance) OVER (PARTITION BY device_id, metric_name, hour) AS mad,
    0.6745 * distance / nullif(mad, 0) AS robust_z
FROM centred
QUALIFY robust_z > 3.5
