-- Usable readings scored in the windows of their own series.
SELECT *,
    avg(metric_value) OVER w AS moving_avg,
    coalesce(stddev_samp(metric_value) OVER w, 0)
        * (min(metric_value) OVER w < max(metric_value) OVER w)::INT AS moving_stddev,
    if(moving_stddev = 0, 0, abs(metric_value - moving_avg) / moving_stddev) AS z_score
FROM reading_windows
WHERE is_usable
WINDOW w AS (PARTITION BY device_id, metric_name, win_start)
