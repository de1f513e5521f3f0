SELECT metric_name, win_start, count(*) AS sample_count, avg(metric_value) AS moving_avg,
    if(min(metric_value) < max(metric_value), stddev_samp(metric_value), 0) AS moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl,
    win_start + INTERVAL 15 MINUTE <= max(max(event_time)) OVER () AS is_closed
FROM reading_windows
WHERE is_usable AND is_on_time
GROUP BY metric_name, win_start
