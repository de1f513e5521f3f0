SELECT device_id, metric_name, win_start, win_start + INTERVAL 5 MINUTE AS win_end,
    count(*) AS sample_count, avg(metric_value) AS moving_avg,
    if(min(metric_value) < max(metric_value), stddev_samp(metric_value), 0) AS moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl
FROM reading_windows
WHERE is_usable
GROUP BY device_id, metric_name, win_start
