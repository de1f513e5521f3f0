WITH pairs AS (
    SELECT *, CASE WHEN is_on_time THEN metric_value END AS old_value
    FROM reading_windows
    WHERE is_usable
)
SELECT device_id, metric_name, win_start, count(old_value) AS old_count, avg(old_value) AS old_avg,
    if(min(old_value) = max(old_value), 0, stddev_samp(old_value)) AS old_stddev,
    count(*) AS new_count, avg(metric_value) AS new_avg,
    if(min(metric_value) = max(metric_value), 0, stddev_samp(metric_value)) AS new_stddev,
    if(old_count = 0, 'inserted', 'updated') AS outcome
FROM pairs
GROUP BY device_id, metric_name, win_start
HAVING new_count > old_count
