SELECT device_id, metric_name, win_start, count(*) AS sample_count,
    count(*) - count(finite_value) AS nonfinite_count,
    sum(metric_value) / count(*) AS raw_avg,
    if(count(*) = 1, 0, 'NaN'::DOUBLE) AS raw_stddev,
    avg(finite_value) AS finite_avg,
    if(min(finite_value) < max(finite_value), stddev_samp(finite_value), 0) AS finite_stddev
FROM reading_windows
WHERE device_id IS NOT NULL AND metric_name IS NOT NULL AND metric_value IS NOT NULL
GROUP BY device_id, metric_name, win_start
HAVING nonfinite_count > 0
