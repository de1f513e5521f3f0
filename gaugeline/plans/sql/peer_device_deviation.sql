WITH means AS (
    SELECT metric_name, device_id, date_trunc('hour', event_time) AS hour_start,
        if(min(metric_value) = max(metric_value), min(metric_value), avg(metric_value))
            AS device_avg
    FROM usable_readings
    GROUP BY ALL
)
SELECT *, count(*) OVER other_devices AS peers,
    CASE WHEN peers >= 3 THEN avg(device_avg) OVER other_devices END AS peer_avg,
    CASE
        WHEN peers < 3 THEN NULL
        WHEN min(device_avg) OVER other_devices = max(device_avg) OVER other_devices THEN 0
        ELSE stddev_samp(device_avg) OVER other_devices
    END AS peer_stddev,
    if(peer_stddev = 0, 0, (device_avg - peer_avg) / peer_stddev) AS peer_z,
    if(abs(peer_z) > 3.5, 1, 0)::BIGINT AS is_deviant
FROM means
WINDOW other_devices AS (
    PARTITION BY metric_name, hour_start ORDER BY device_id
    ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW
)
