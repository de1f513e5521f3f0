SELECT metric_name, win_start, win_start + INTERVAL 5 MINUTE AS win_end,
    count(finite_value) AS sample_count, avg(finite_value) AS moving_avg,
    if(min(finite_value) < max(finite_value), stddev_samp(finite_value), 0) AS moving_stddev,
    moving_avg + 3 * moving_stddev AS ucl, moving_avg - 3 * moving_stddev AS lcl
FROM reading_windows
GROUP BY metric_name, win_start
