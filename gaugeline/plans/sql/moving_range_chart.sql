SELECT reading_id, device_id, metric_name, metric_value, moving_range, center,
    avg(moving_range) OVER (PARTITION BY device_id, metric_name) AS mean_range,
    if(abs(metric_value - center) > 2.66 * mean_range, 1, 0)::BIGINT AS value_signal,
    if(moving_range > 3.267 * mean_range, 1, 0)::BIGINT AS range_signal
FROM series_readings
WHERE sigma > 0
QUALIFY value_signal = 1 OR range_signal = 1
