WITH pairs AS (
    SELECT a.*, h.event_time AS stored_time, h.metric_value,
        epoch_us(h.event_time) - epoch_us(a.event_time) AS distance
    FROM (SELECT DISTINCT device_id, metric_name, event_time FROM anomaly_alerts) a
    LEFT JOIN finite_history h USING (device_id, metric_name)
)
SELECT device_id, metric_name, event_time,
    count(*) FILTER (distance BETWEEN -300000000 AND -1) AS before_count,
    avg(metric_value) FILTER (distance BETWEEN -300000000 AND -1) AS before_avg,
    count(*) FILTER (distance BETWEEN 1 AND 300000000) AS after_count,
    avg(metric_value) FILTER (distance BETWEEN 1 AND 300000000) AS after_avg,
    max(stored_time) FILTER (distance < 0) AS previous_time,
    arg_max(metric_value, stored_time) FILTER (distance < 0) AS previous_value
FROM pairs
GROUP BY ALL
