-- One value per series and instant: the mean of its deliveries.
SELECT device_id, metric_name, event_time,
    if(min(metric_value) = max(metric_value), min(metric_value), avg(metric_value)) AS value
FROM usable_readings
GROUP BY ALL
